"""Trips that were probably recorded twice: equal vendor and zones, and nearly the same times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAME = ["VendorID", "PULocationID", "DOLocationID"]
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _microseconds(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(time))


def near_trip_copies(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of rows whose pickups and whose dropoffs each lie at most ``seconds`` apart.

    Vendor and both zones must be equal (NULL equals NULL); rows without one of the times have no copies.
    Each pair appears once, the smaller ``source_row_id`` first, with both gaps in seconds and whether the
    totals are equal.

    Both times are cut into buckets as long as the largest gap, so partners lie in equal or neighbouring
    buckets and meet in an equality join on zones and buckets. Only a busy minute between the same two zones
    fills a bucket, and adaptive execution splits a large one.
    """
    width = seconds * 1_000_000
    rows = trips.select(
        "source_row_id", *SAME, "total_amount", _microseconds("tpep_pickup_datetime").alias("pickup"), _microseconds("tpep_dropoff_datetime").alias("dropoff")
    ).where("pickup is not null and dropoff is not null")
    bucket = lambda time: ((F.col(time) - F.pmod(F.col(time), F.lit(width))) / width).cast("long")
    a = rows.select("*", bucket("pickup").alias("p"), bucket("dropoff").alias("d")).alias("a")
    # the row with the earlier pickup bucket looks for the other one, so no pair is found twice
    b = rows.select("*", bucket("dropoff").alias("own_d"), F.explode(F.array(bucket("pickup"), bucket("pickup") - 1)).alias("p"))
    b = b.select("*", (F.col("p") == bucket("pickup")).alias("same_bucket"), F.explode(F.array(*(F.col("own_d") + k for k in (-1, 0, 1)))).alias("d")).alias("b")

    x, y = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    meet = (x("p") == y("p")) & (x("d") == y("d"))
    for c in SAME:
        meet = meet & x(c).eqNullSafe(y(c))
    gap = lambda time: F.abs(x(time) - y(time))
    once = ~y("same_bucket") | (x("source_row_id") < y("source_row_id"))
    return a.join(b, meet & once & (gap("pickup") <= width) & (gap("dropoff") <= width)).select(
        F.least(x("source_row_id"), y("source_row_id")).alias("first_row_id"),
        F.greatest(x("source_row_id"), y("source_row_id")).alias("second_row_id"),
        (gap("pickup") / F.lit(1e6)).alias("pickup_gap_seconds"),
        (gap("dropoff") / F.lit(1e6)).alias("dropoff_gap_seconds"),
        x("total_amount").eqNullSafe(y("total_amount")).alias("same_total"),
    )
