"""Different drivers over any span of days, from one stored sketch per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_strict

#: Logarithm of a sketch's size: 64K buckets, at most 32 KB a day, keep the standard error below half a percent.
SKETCH_SIZE = 16


def daily_drivers(trips: DataFrame) -> DataFrame:
    """(trip_date, drivers): a sketch of the drivers with a valid trip on each date of pickup."""
    rows = clean_strict(trips).where("driver_id is not null")
    return rows.groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date")).agg(F.hll_sketch_agg("driver_id", SKETCH_SIZE).alias("drivers"))


def active_drivers(daily: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each date, the number of different drivers in the calendar days up to it, one column a span."""
    day = F.unix_date("trip_date")
    count = lambda days: F.hll_sketch_estimate(F.hll_union_agg("drivers").over(Window.orderBy(day).rangeBetween(1 - days, 0)))
    # one row a day, so the window is small however many trips there are
    return daily.select("trip_date", *(count(days).cast("double").alias(f"drivers_{days}d") for days in spans))


def drivers_between(daily: DataFrame, first: dt.date, last: dt.date) -> float:
    """The number of different drivers from one date to another, both included."""
    found = daily.where(F.col("trip_date").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("drivers"))).first()[0]
    return float(found or 0)
