"""The trip fact stored so that a question about one zone and some days reads few of its files.

Rows lie along a space-filling curve over pickup zone and day, each measured by its share of the trips, so
every file covers a small rectangle of both, also where one zone has most trips. An index with the range of
each file names the files that a selection has to open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import stg_trips
from tripstar.operators.joins import broadcast_if_small

#: Bits of each of the two coordinates.
_BITS = 10


def _coordinate(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Where each value of ``key`` stands among all rows, from 0 to 2**_BITS - 1 (NULL first)."""
    counts = rows.groupBy(key.alias(f"{name}_key")).agg(F.count("*").alias("n"))
    in_order = Window.orderBy(f"{name}_key").rowsBetween(Window.unboundedPreceding, 0)  # few zones, few days
    before, everywhere = F.sum("n").over(in_order) - F.col("n"), F.sum("n").over(Window.partitionBy())
    return broadcast_if_small(counts.select(f"{name}_key", F.floor(before * (1 << _BITS) / everywhere).cast("int").alias(name)))


def _interleaved(x: Column, y: Column) -> Column:
    """The bits of both numbers in turns, which puts near points near each other."""
    bit = lambda c, i, at: F.shiftleft(F.shiftright(c, i).bitwiseAND(1), at)
    found = F.lit(0)
    for i in range(_BITS):
        found = found + bit(x, i, 2 * i + 1) + bit(y, i, 2 * i)
    return found


def store_clustered_fact(trips: DataFrame, path: str, files: int) -> None:
    """Store the valid trips in about ``files`` files under the new folder ``path``, with their index."""
    rows = stg_trips(trips, keep=())
    day = F.to_date("pickup_time")
    zones, days = _coordinate(rows, F.col("pickup_loc_id"), "x"), _coordinate(rows, day, "y")
    placed = rows.join(zones, F.col("pickup_loc_id").eqNullSafe(F.col("x_key"))).join(days, day == F.col("y_key"))
    order = [_interleaved(F.col("x"), F.col("y")), F.col("pickup_loc_id"), F.col("pickup_time"), F.col("source_row_id")]
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order[1:]).select(*rows.columns).write.parquet(f"{path}/rows")

    ranges = [f(c).alias(f"{n}_{c}") for c in ("pickup_loc_id", "pickup_time") for n, f in (("min", F.min), ("max", F.max))]
    stored = trips.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    index = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ranges, F.count("*").alias("rows"))
    index.coalesce(1).write.parquet(f"{path}/index")


def files_to_open(spark: SparkSession, path: str, zone: int | None = None, days: tuple[dt.date, dt.date] | None = None) -> list[str]:
    """The files that can hold pickups in ``zone`` and from the first to the last of ``days``."""
    index = spark.read.parquet(f"{path}/index")
    if zone is not None:
        index = index.where(F.lit(zone).between(F.col("min_pickup_loc_id"), F.col("max_pickup_loc_id")))
    if days:
        index = index.where((F.to_date("min_pickup_time") <= days[1]) & (F.to_date("max_pickup_time") >= days[0]))
    return [r.file for r in index.select("file").collect()]


def read_clustered_fact(spark: SparkSession, path: str, zone: int | None = None, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The stored trips, or those with pickup in one zone and from the first to the last of ``days``."""
    rows = spark.read.schema(spark.read.parquet(f"{path}/rows").schema)
    if zone is None and days is None:
        return rows.parquet(f"{path}/rows")
    files = files_to_open(spark, path, zone, days)
    found = rows.parquet(*files) if files else rows.parquet(f"{path}/rows").limit(0)
    if zone is not None:
        found = found.where(F.col("pickup_loc_id") == zone)
    return found.where(F.to_date("pickup_time").between(*days)) if days else found
