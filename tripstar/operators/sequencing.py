"""Order-dependent numbering without funnelling rows through one task.

A window with no PARTITION BY, or one partitioned by a column with two or three values (a vendor),
sorts everything in one or a few tasks. Instead the rows are range-partitioned on the full order
(Spark samples the keys, so a hot day or vendor is split across many partitions), each partition
is sorted and tagged with its partition index and a position, and a small per-partition summary
(at most one row per partition and group) supplies the offsets that turn local positions into
global ones. The tagged rows are written once as a Parquet table in the shared folder: the
positions stay fixed, a lost executor's work is read back instead of resampled, and the summary
reads only the few columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.joins import broadcast_if_small
from tripstar.session import new_work_path, shuffle_partitions

_PART, _POS = "_seq_part", "_seq_pos"


def _sort_key(c, nulls_last: bool = True) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def _tag_in_order(df: DataFrame, order: list[Column], num_partitions: int | None, keep: list[str], bucketed: bool = False) -> DataFrame:
    # Without an explicit count the range shuffle uses the session's shuffle partitions and
    # adaptive execution merges adjacent small ranges, which keeps every range contiguous in order.
    spark = df.sparkSession
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    # Columns that only serve the order are not stored.
    tagged = tagged.select(*keep, _PART, _POS)
    # Fix the partition/position assignment and cut the lineage: the offsets below are computed
    # from these exact rows, and any recomputation reads them back from the shared folder.
    path = new_work_path(spark, "ordered-rows")
    if not bucketed:
        tagged.write.parquet(path)
        return spark.read.parquet(path)
    # Bucketed by the partition index (each writing task holds one index, so writes one bucket
    # file): a later window over a partition reads its rows together, with no second shuffle.
    buckets = num_partitions or shuffle_partitions(spark)
    name = "tripstar_ordered_" + path.rsplit("-", 1)[-1]
    tagged.write.bucketBy(buckets, _PART).sortBy(_POS).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and ``rows`` keeps reading them by bucket
    return rows


def number_rows(df: DataFrame, order_by: list, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N without gaps over the whole frame, in ``order_by`` order
    (ascending, NULLs last). Rows equal in every order column take their ids in either order."""
    order = [_sort_key(c) for c in order_by]
    tagged = _tag_in_order(df, order, num_partitions, df.columns)
    # One row per partition: the broadcast side is bounded by the partition count.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    before = F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(_PART, "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    ident = (F.col("_before") + (F.col(_POS) - F.col("_first")) + 1).cast("long")
    return numbered.select(*df.columns, ident.alias(id_col))


def sequence_within_group(
    df: DataFrame,
    group_col: str,
    order_by: list,
    seq_col: str | None = "rn",
    lag_of: str | None = None,
    lag_col: str = "prev",
    num_partitions: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Per group (NULL is one group), ``seq_col`` = position 1, 2, ... in ``order_by`` order
    (ascending, NULLs last) and, when ``lag_of`` is given, ``lag_col`` = that column's value on the
    group's preceding row (NULL on its first row). ``keep`` names the columns of ``df`` to return (all by default).

    Equivalent to ``row_number()`` / ``lag()`` over ``Window.partitionBy(group).orderBy(...)``, but
    a group holding most rows is spread over many tasks instead of one.
    """
    keep = df.columns if keep is None else keep
    stored = list(dict.fromkeys([*keep, group_col, *([lag_of] if lag_of else [])]))
    group_key = F.col(group_col)
    order = [_sort_key(group_key), *[_sort_key(c) for c in order_by]]
    tagged = _tag_in_order(df, order, num_partitions, stored, bucketed=lag_of is not None)

    # Rows of one group are contiguous inside a partition. Summarise each (partition, group) run:
    # its size, first position and (for the lag) the value on its last row.
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")]
    if lag_of is not None:
        aggs.append(F.max_by(F.col(lag_of), F.col(_POS)).alias("_last_value"))
    runs = tagged.groupBy(_PART, group_key.alias("_grp")).agg(*aggs)
    by_group = Window.partitionBy("_grp").orderBy(_PART)
    cols = [_PART, "_grp", "_first"]
    cols.append(F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    if lag_of is not None:
        # The value a run's first row sees: the last value of the group's previous run.
        cols.append(F.lag("_last_value").over(by_group).alias("_carry"))
    # Computed from the stored rows, so the size check and the join see the same small table.
    offsets = broadcast_if_small(runs.select(*cols))

    out = tagged
    if lag_of is not None:
        # Inside a partition the preceding row is the previous position; the stored rows are
        # bucketed by partition index, so this window needs no shuffle.
        in_part = Window.partitionBy(_PART).orderBy(_POS)
        out = out.withColumn("_local_prev", F.lag(lag_of).over(in_part))
    # The run table has at most (partitions + groups - 1) rows; it is broadcast when that is small.
    out = out.join(
        offsets,
        (out[_PART] == offsets[_PART]) & group_key.eqNullSafe(offsets["_grp"]),
    )
    result = [out[c] for c in keep]
    if seq_col is not None:
        result.append((F.col("_before") + (out[_POS] - F.col("_first")) + 1).cast("long").alias(seq_col))
    if lag_of is not None:
        first_of_run = out[_POS] == F.col("_first")
        result.append(F.when(first_of_run, F.col("_carry")).otherwise(F.col("_local_prev")).alias(lag_col))
    return out.select(*result)


def rank_within_group(df: DataFrame, group_col: str, value_col: str, rank_col: str, num_partitions: int | None = None) -> DataFrame:
    """``rank_col`` = 1 + number of rows of the same group (NULL is one group) with a strictly
    larger ``value_col`` (NULL ranks as largest): ``rank()`` over
    ``Window.partitionBy(group).orderBy(value.desc_nulls_first())``, without sorting a hot group in
    one task.

    Rows are range-partitioned on (group, value); equal keys always land in the same partition,
    so every row of the group in an earlier partition has a larger value. The rank is that count
    plus the rank inside the partition, whose window reads the rows bucketed by partition index.
    """
    group_key, value = F.col(group_col), F.col(value_col)
    order = [_sort_key(group_key), value.desc_nulls_first()]
    tagged = _tag_in_order(df, order, num_partitions, df.columns, bucketed=True)
    runs = tagged.groupBy(_PART, group_key.alias("_grp")).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy("_grp").orderBy(_PART)
    before = F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = broadcast_if_small(runs.select(_PART, "_grp", before.alias("_before")))
    local = F.rank().over(Window.partitionBy(_PART, group_col).orderBy(value.desc_nulls_first()))
    ranked = tagged.withColumn("_local_rank", local)
    out = ranked.join(offsets, (ranked[_PART] == offsets[_PART]) & ranked[group_col].eqNullSafe(offsets["_grp"]))
    return out.select(*[out[c] for c in df.columns], (F.col("_before") + F.col("_local_rank")).cast("long").alias(rank_col))


def dense_rank_within(df: DataFrame, partition_col: str, value_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """``rank_col`` = dense rank of ``value_col`` within ``partition_col`` (NULL is one partition).

    Ranks the distinct (partition, value) pairs, which is far fewer rows than the input and stays
    small per partition even for a hot day, then joins the ranks back.
    """
    value = F.col(value_col)
    distinct_pairs = df.select(partition_col, value_col).distinct()
    ordering = value.desc_nulls_first() if descending else value.asc_nulls_last()
    ranked = distinct_pairs.withColumn(
        rank_col, F.dense_rank().over(Window.partitionBy(partition_col).orderBy(ordering)).cast("long")
    ).withColumnsRenamed({partition_col: "_rk_part", value_col: "_rk_value"})
    cond = df[partition_col].eqNullSafe(ranked["_rk_part"]) & df[value_col].eqNullSafe(ranked["_rk_value"])
    return df.join(ranked, cond, "left").drop("_rk_part", "_rk_value")
