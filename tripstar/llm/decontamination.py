"""Find benchmark items inside documents.

Windows of an item's size are taken where a document's shingles line up with an item's. Each distinct
window gets a 64-bit SimHash; a multi-index over the fingerprints finds all items within a Hamming
radius, since fingerprints that differ in at most r bits are equal in one of r + 1 blocks. An exact
similarity of word shingles then decides. Everything runs on column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import stored
from tripstar.llm.quality_rules import WORD
from tripstar.operators.joins import broadcast_if_small

SHINGLE = 5
#: Words of equal-sized windows that differ in one word of ten flip 9 of 64 bits on average.
RADIUS = 20


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of SHINGLE words in order; a shorter text is one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - SHINGLE))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))


def _fingerprint(words: Column) -> Column:
    """SimHash: each bit is the majority of that bit over the words' hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def of(h: Column) -> Column:
        ones = lambda bit: F.size(F.filter(h, lambda x: F.getbit(x, bit) == 1))
        bits = (F.when(2 * ones(F.lit(bit)) > F.size(h), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0)) for bit in range(64))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return F.element_at(F.transform(F.array(hashes), of), 1)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into radius + 1 blocks, each as (number, bits)."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*(F.struct(F.lit(k).alias("at"), cut(a, b).alias("bits")) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item or a near copy of it: (doc_id, item_id, similarity).

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. The
    similarity is the Jaccard similarity of an item's shingles and a window's, or the weighted one if that
    is larger, where a shingle that k items share weighs 1 / k: a copy may differ more in what the item
    shares with others. Each pair comes once with its best window. Case and white space
    don't matter. NULL and wordless texts match nothing; items of under five words match only whole
    documents that are equal to them. Documents without doc_id are left out; rows that repeat a doc_id
    count as one document.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    unique = items.select("words").distinct().select("words", F.size("words").alias("n"), _shingles(F.col("words")).alias("shingles"))
    lined_up = unique.select("n", F.posexplode("shingles").alias("at", "shingle"))
    held = unique.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
    weights = held.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))

    # Where shingles of a document stand as in an item, the item's window starts. A near copy breaks
    # into one more piece for each four shingles lost, so its largest piece can't be arbitrarily small.
    texts = docs.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    placed = texts.select("doc_id", F.size("words").alias("of"), F.posexplode(_shingles(F.col("words"))).alias("pos", "shingle"))
    hits = placed.join(broadcast_if_small(lined_up.distinct()), "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("of") - F.col("n")))
    size = F.greatest(F.lit(1), F.col("n") - SHINGLE + 1)
    lost = (1 - similarity) * size  # the most that either similarity allows
    starts = hits.groupBy("doc_id", start.alias("start"), "n", (F.col("pos") - F.col("at")).alias("shift")).agg(F.count("*").alias("hits"))
    starts = starts.where(F.col("hits") >= F.floor((size - lost) / (lost / 4 + 3))).select("doc_id", "start", "n").distinct()
    starts = stored(docs.sparkSession, starts, "windows")  # the costly scan runs once
    windows = texts.join(broadcast_if_small(starts), "doc_id").select("doc_id", "n", F.expr("slice(words, start + 1, n)").alias("window"))
    windows = stored(docs.sparkSession, windows, "windows")

    # Copies of a passage are compared once.
    index = lambda df, words: df.withColumn("print", _fingerprint(F.col(words))).withColumn("block", F.explode(_blocks(F.col("print"), RADIUS)))
    left = index(windows.select("n", "window").distinct(), "window").alias("w")
    right = index(unique, "words").alias("i")
    near = (F.col("w.n") == F.col("i.n")) & (F.col("w.block") == F.col("i.block"))
    near &= F.bit_count(F.col("w.print").bitwiseXOR(F.col("i.print"))) <= RADIUS
    pairs = left.join(right, near).select("w.window", "i.words").distinct()

    inside = F.array_distinct(_shingles(F.col("window")))
    compared = pairs.select("window", "words", inside.alias("inside"), F.explode(F.array_distinct(_shingles(F.col("words")))).alias("shingle"))
    compared = compared.join(weights, "shingle").groupBy("window", "words").agg(
        F.sum("weight").alias("item"),
        F.count("*").alias("n_item"),
        F.sum(F.when(F.array_contains("inside", F.col("shingle")), F.col("weight")).otherwise(0.0)).alias("both"),
        F.count_if(F.array_contains("inside", F.col("shingle"))).alias("n_both"),
        F.max(F.size("inside")).alias("n_inside"),
    )
    foreign = F.col("n_inside") - F.col("n_both")
    score = F.greatest(F.col("n_both") / (F.col("n_item") + foreign), F.col("both") / (F.col("item") + foreign))
    found = compared.select("window", "words", score.alias("similarity")).where(F.col("similarity") >= similarity)
    matched = windows.join(found, "window").groupBy("doc_id", "words").agg(F.max("similarity").alias("similarity"))
    return matched.join(items, "words").groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
