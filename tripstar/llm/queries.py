"""Named queries over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

They apply the operators of this subpackage to whole tables with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.chat_format import rotate_perspectives
from tripstar.llm.components import stored
from tripstar.llm.decontamination import contaminated
from tripstar.llm.fill_middle import fill_middle, pack_texts
from tripstar.llm.html_text import extracted_text, train_tree
from tripstar.llm.interpolated_lm import text_likelihoods
from tripstar.llm.jaccard_join import jaccard_components
from tripstar.llm.language_id import learn_languages, predicted_language
from tripstar.llm.line_dedup import drop_shared_lines
from tripstar.llm.line_quality import quality_score, train_quality
from tripstar.llm.merkle_manifest import folded_root, merkle_proofs, proof_digest, row_digest
from tripstar.llm.mixing import mix_sources
from tripstar.llm.quality_rules import WORD, judge
from tripstar.llm.token_files import read_token_index, write_tokens
from tripstar.session import new_work_path
from tripstar.sources.files import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group: five-word shingles, similarity of 0.8 or more."""
    return jaccard_components(spark, _table(spark, tables_dir, "documents"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as counts and a digest."""
    kept = drop_shared_lines(_table(spark, tables_dir, "documents"), min_docs=3, min_chars=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token files under the shared folder and read their index back.

    ``tokenizer_file`` defaults to the 49k word vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        tokenizer = f.read()
    folder = new_work_path(spark, "tokens")
    files = stored(spark, write_tokens(docs, folder, tokenizer, end_id=1, vocabulary=49408), "token-files")
    return read_token_index(spark, folder, files)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids in binary files: its place, length and checksum, read back from them."""
    return token_index(spark, _table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, by a checksum of their ids, is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = train_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the counts behind the quality rules and whether it is kept."""
    return judge(spark, _table(spark, tables_dir, "documents"))


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of the text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    sized = with_size(_table(spark, tables_dir, "documents")).select("doc_id", "source", "size")
    mixed = mix_sources(spark, sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation in chat markup, once from each participant's point of view."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    text = extracted_text(F.col("html"), train_tree(spark))
    return _table(spark, tables_dir, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or a near copy of one, with the items."""
    return contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth, by a checksum of the ids, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = text_likelihoods(spark, _table(spark, tables_dir, "documents").withColumn("train", ~held_out))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, half of them left plain: its form, cuts and digests."""
    return fill_middle(pack_texts(_table(spark, tables_dir, "documents"))).drop("frames")


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked against rows of which a seventh have been changed.

    The change, made to show that proofs notice it, adds one to the length column of the rows whose id has a
    checksum divisible by seven.
    """
    fields = lambda n_chars: ("doc_id", "source", "lang", n_chars, "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = _table(spark, tables_dir, "documents").select(
        F.col("lang").alias("part"), "doc_id", row_digest(*fields("n_chars")).alias("leaf"),
        F.when(changed, row_digest(*fields(F.col("n_chars") + 1))).alias("changed_leaf"),
    )
    proofs = merkle_proofs(spark, leaves).withColumn("folded_root", folded_root(F.coalesce("changed_leaf", "leaf"), "siblings"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("siblings").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents, by a checksum of their ids, is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), learn_languages(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
