"""Build a training corpus from the ``documents`` table of a folder.

``run`` applies STAGES in order. Each stage is written as Parquet to the cluster's shared folder and read
again by the next, so a lost executor never repeats more than one stage. A stage takes
``(spark, docs, tables_dir)`` and handles every row that the one before kept; all but the last return
the columns of ``docs``. Copies and leaks are judged and removed row by row, whether or not a doc_id is
missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.components import stored
from tripstar.llm.decontamination import contaminated
from tripstar.llm.jaccard_join import jaccard_components
from tripstar.llm.line_quality import quality_score, train_quality
from tripstar.llm.mixing import mix_sources
from tripstar.llm.queries import token_index, with_size
from tripstar.operators.joins import broadcast_if_small
from tripstar.sources.files import table_path


def _with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Rows as (doc, _row), where ``_row`` is a key by the row's place in its Parquet file, the same in every scan."""
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = stored(spark, docs, "rows")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(rows.select("_row").distinct()), "_row", "left_anti").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose lines look good, by a model of the folder's labelled documents."""
    weights = train_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality_score(F.col("text"), weights) >= 0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest doc_id."""
    docs = _with_row_key(spark, docs)
    groups = jaccard_components(spark, docs.select(F.col("_row").alias("doc_id"), "doc.text"))
    groups = stored(spark, groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    members = groups.union(groups.select("component_id", "component_id").distinct())
    members = docs.select("_row", "doc.doc_id").join(broadcast_if_small(members), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return _without(docs, stored(spark, members.join(first, "_row", "left_anti").select("_row"), "copies"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item or a near copy of one."""
    docs = _with_row_key(spark, docs)
    leaks = contaminated(docs.select(F.col("_row").alias("doc_id"), "doc.text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, stored(spark, leaks.select(F.col("doc_id").alias("_row")), "leaks"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, up to three times."""
    sized = with_size(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text")).drop("text")
    mixed = mix_sources(spark, sized)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token files; returns each document's place, length and checksum in them."""
    return token_index(spark, docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
