"""Mix sources to target sizes by systematic sampling.

Within a source every document expects target / size copies. The documents stand in order of size,
their expected copies are summed up from the first to each one, and after adding one random offset a
document comes out once for every whole number that its sum crosses. Neighbours in size share the
rounding, so a source's words come close to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.components import stored
from tripstar.operators.joins import broadcast_if_small

#: No source grows beyond this many times its size.
MOST_COPIES = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of (source, source_size): weights 1, 2, 3 repeat over the sources by code point, NULL last.

    The targets share the total size by weight. A source stops at MOST_COPIES times its size and the
    others share what it leaves, which fixes one level per weight: sources are filled in the order in
    which they reach their cap, and the level is where all sources together make up the total.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    ranked = ranked.withColumn("cap", (MOST_COPIES * F.col("source_size")).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # the first source that stays below its cap sets the level for all after it; theirs are never higher
    levels = ranked.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    target = F.when(F.col("free"), F.least("cap", common * F.col("weight"))).otherwise(F.col("cap"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to ``docs``, which needs doc_id, source and a long ``size``.

    Columns of these three names are replaced, all others pass through. ``copies`` is how often the mix
    takes the row, 0 to MOST_COPIES; the same input and ``seed`` give the same mix. Repeated rows take
    part one by one. Rows of size 0 may be taken or not; a source without words has the target 0.
    """
    docs = docs.drop("source_size", "target", "copies")
    order = ["source", "size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    # The id counts up within each range partition, so a row's rank needs only the partitions' counts.
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(spark, placed, "mix-order")
    part = F.shiftright("_place", 33)
    parts = placed.groupBy("source", part.alias("_part")).agg(F.count("*").alias("n"), F.min("_place").alias("_first"), F.sum("size").alias("size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "_part", "_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    same = F.col("p.source").eqNullSafe(F.col("t.source"))
    parts = parts.alias("p").join(targets.alias("t"), same).select("p.*", "t.source_size", "t.target")

    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.shiftright("d._place", 33) == F.col("p._part"))
    rows = placed.alias("d").join(broadcast_if_small(parts).alias("p"), same)
    rank = F.col("_place") - F.col("_first") + F.col("_before")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # a multiple of 2**-20, which stays exact when whole expected copies are added
    offset = F.pmod(F.xxhash64(F.col("d.source"), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(offset + (rank + 1) * each) - F.floor(offset + rank * each)
    return rows.select(*(F.col(f"d.`{c}`") for c in docs.columns), "source_size", "target", copies.cast("int").alias("copies"))
