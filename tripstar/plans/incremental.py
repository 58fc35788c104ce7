"""Incremental loads: high-water-mark appends and merges of redelivered trips by trip key.

Plain Parquet tables cannot be updated in place, and a table being read must not be overwritten;
merges therefore write new copies and leave their input untouched. The trip key contains the
pickup time, so every row with a given key falls in one pickup month: a merged table can be kept
month by month, each merge writing a new version of only the months its rows touch
(``v<version>/pickup_month=YYYY-MM``). The current table is, for every month, its newest complete
version, and the initial table for months never touched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import stg_trips
from tripstar.operators.joins import null_safe_join_condition
from tripstar.operators.star import fact_trips
from tripstar.schema import TRIP_KEY_COLUMNS, TRIPS_COLUMNS
from tripstar.sources.files import hadoop_fs, list_parquet_files, path_exists


def append_incremental(df: DataFrame, target: str, column: str) -> int:
    """Append the rows of ``df`` whose ``column`` is above the target's maximum.

    A missing or empty target is a first run and receives everything. The rule suits data that
    only grows in ``column``; a row numbered below the stored maximum is not loaded. Returns the
    maximum the filter used (``None`` on a first run).
    """
    spark = df.sparkSession
    high = None
    if path_exists(spark, target) and list_parquet_files(spark, target):
        high = spark.read.parquet(target).agg(F.max(column)).first()[0]
    rows = df if high is None else df.where(F.col(column) > F.lit(high))
    rows.write.mode("append").parquet(target)
    return high


def grow_fact_trips(trips: DataFrame, target: str) -> int:
    """Number the valid trips of ``trips`` afresh and append those numbered above the stored
    maximum ``trip_id``. Late trips shift the numbering, so for late data rebuild the fact or
    merge by key instead."""
    return append_incremental(fact_trips(stg_trips(trips)), target, "trip_id")


def _with_redelivered_at(df: DataFrame) -> DataFrame:
    if "redelivered_at" in df.columns:
        return df.select(*TRIPS_COLUMNS, F.col("redelivered_at").cast("timestamp_ntz").alias("redelivered_at"))
    return df.select(*TRIPS_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("redelivered_at"))


def upsert_by_key(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge redelivered rows into a trip table by trip key (NULL equals NULL).

    Per key the newest redelivery wins (latest ``redelivered_at``, then largest ``source_row_id``),
    also against a redelivery already merged earlier, so an older row never replaces a newer one.
    Original rows (``redelivered_at`` NULL) whose key has a winner are dropped; the rest stay,
    duplicates included. Merging the same updates twice gives the same table.
    """
    base = _with_redelivered_at(target)
    incoming = _with_redelivered_at(updates)
    candidates = base.where(F.col("redelivered_at").isNotNull()).unionByName(incoming)
    newest = Window.partitionBy(*TRIP_KEY_COLUMNS).orderBy(
        F.col("redelivered_at").desc_nulls_last(), F.col("source_row_id").desc_nulls_last()
    )
    winners = candidates.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
    keys = winners.select(*[F.col(c).alias(f"_k_{c}") for c in TRIP_KEY_COLUMNS])
    originals = base.where(F.col("redelivered_at").isNull())
    cond = null_safe_join_condition(originals, keys, [(c, f"_k_{c}") for c in TRIP_KEY_COLUMNS])
    untouched = originals.join(keys, cond, "left_anti")
    return untouched.unionByName(winners)


def merge_into_copy(spark: SparkSession, current_path: str, updates: DataFrame, new_path: str) -> DataFrame:
    """Write ``upsert_by_key(current, updates)`` to the staged copy ``new_path`` and return it.

    The table being read (``current_path``) is never overwritten; the caller switches readers to
    ``new_path`` once the write has succeeded.
    """
    if new_path.rstrip("/") == current_path.rstrip("/"):
        raise ValueError("a merge must write to a new path, not over the table it reads")
    merged = upsert_by_key(spark.read.parquet(current_path), updates)
    merged.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


_VERSION = re.compile(r"^v(\d{12})$")
MONTH_COLUMN = "pickup_month"
# The month of a row whose pickup time is missing.
NO_MONTH = "none"


def pickup_month(df: DataFrame):
    """'YYYY-MM' of the pickup time, or ``NO_MONTH``: the merge partition of a trip key."""
    return F.coalesce(F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM"), F.lit(NO_MONTH))


def version_path(table_root: str, version: int) -> str:
    """Folder of one version of a month-versioned table."""
    return f"{table_root.rstrip('/')}/v{version:012d}"


def month_sources(spark: SparkSession, table_root: str, before: int | None = None) -> dict[str, str]:
    """For each month rewritten so far, the folder of its newest complete version (one whose
    version carries a ``_SUCCESS`` marker), considering only versions below ``before``. Two
    listings (by glob), however many versions exist."""
    fs, root = hadoop_fs(spark, table_root)
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    base = table_root.rstrip("/")

    def version_of(path) -> int | None:
        m = _VERSION.match(path.getName())
        return int(m.group(1)) if m else None

    complete = set()
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/v*/_SUCCESS")) or []:
        n = version_of(status.getPath().getParent())
        if n is not None and (before is None or n < before):
            complete.add(n)
    latest: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/v*/{MONTH_COLUMN}=*")) or []:
        folder = status.getPath()
        n = version_of(folder.getParent())
        if n in complete:
            month = folder.getName().split("=", 1)[1]
            if month not in latest or latest[month][0] < n:
                latest[month] = (n, folder.toString())
    return {month: path for month, (_, path) in latest.items()}


def _month_filter(months):
    # Pickup-time ranges rather than a derived month, so the scan skips row groups of other months.
    conds = []
    for month in months:
        if month == NO_MONTH:
            conds.append(F.col("tpep_pickup_datetime").isNull())
            continue
        year, mon = int(month[:4]), int(month[5:])
        nxt = f"{year + (mon == 12):04d}-{(mon % 12) + 1:02d}"
        start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{nxt}-01 00:00:00").cast("timestamp_ntz")
        conds.append((F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def current_table(
    spark: SparkSession, initial_table: str, table_root: str, months: list[str] | None = None, before: int | None = None, merged_times=("redelivered_at",)
) -> DataFrame:
    """The merged table (optionally only ``months``): each rewritten month from its newest
    version, every other month from the initial table.

    ``merged_times`` are the timestamps that merges add. Where the initial table doesn't store them they
    are NULL, and a filter for rows that have one doesn't read it."""
    sources = month_sources(spark, table_root, before)
    wanted = None if months is None else set(months)
    initial = spark.read.parquet(initial_table)
    initial = initial.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in merged_times if c not in initial.columns})
    columns = initial.columns
    untouched = initial
    if wanted is not None:
        untouched = untouched.where(_month_filter(sorted(wanted - set(sources))))
    elif sources:
        # A NULL pickup is in no dated month: count it as outside (false, not NULL).
        untouched = untouched.where(~F.coalesce(_month_filter(sorted(sources)), F.lit(False)))
    paths = [path for month, path in sorted(sources.items()) if wanted is None or month in wanted]
    out = untouched.select(*columns)
    if paths:
        # Every rewritten month in one scan.
        out = out.unionByName(spark.read.parquet(*paths).select(*columns))
    return out


def touched_months(updates: DataFrame) -> list[str]:
    """The pickup months of ``updates``; their number is bounded by the months in the data."""
    return [r[0] for r in updates.select(pickup_month(updates).alias("m")).distinct().collect()]


def merge_months(
    spark: SparkSession, updates: DataFrame, version: int, initial_table: str, table_root: str, merge=upsert_by_key, merged_times=("redelivered_at",)
) -> None:
    """Merge ``updates`` into the months they touch, written as version ``version`` (rewriting
    that version's folder if it exists, so a repeated merge with the same version is idempotent).

    ``merge`` takes the current rows of those months and the updates, and gives the new rows.
    ``merged_times``: see ``current_table``."""
    months = touched_months(updates)
    if not months:
        return
    current = current_table(spark, initial_table, table_root, months=months, before=version, merged_times=merged_times)
    merged = merge(current, updates)
    (
        merged.withColumn(MONTH_COLUMN, pickup_month(merged))
        .hint("rebalance", MONTH_COLUMN)  # few files a month, large months split
        .write.mode("overwrite")
        .partitionBy(MONTH_COLUMN)
        .parquet(version_path(table_root, version))
    )


def read_merged(spark: SparkSession, table_root: str, initial_table: str) -> DataFrame:
    """The current month-versioned merged table."""
    return current_table(spark, initial_table, table_root)


def compact(spark: SparkSession, table_root: str, initial_table: str, new_initial: str) -> DataFrame:
    """Write the current merged table to ``new_initial`` as one plain table and return it.

    Month versions accumulate as batches arrive; a stream restarted with ``new_initial`` as its
    initial table, a fresh ``table_root`` and a fresh checkpoint starts from one folder again. The
    old folders stay untouched until the operator removes them.
    """
    if new_initial.rstrip("/") in (initial_table.rstrip("/"), table_root.rstrip("/")):
        raise ValueError("compaction must write to a new path")
    current_table(spark, initial_table, table_root).write.parquet(new_initial)
    return spark.read.parquet(new_initial)
