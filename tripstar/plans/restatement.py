"""Restating stored daily metrics after trips of past days have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import day_start
from tripstar.operators.cleaning import clean_basic
from tripstar.operators.joins import broadcast_if_small
from tripstar.operators.marts import daily_metrics

METRICS = ["total_trips", "avg_trip_distance", "avg_fare_amount"]


def restate_daily_metrics(stored: DataFrame, trips: DataFrame, redelivered: DataFrame, restated: str) -> DataFrame:
    """Recompute the days that ``redelivered`` touches, and report their old and new metrics.

    ``trips`` is the trip table with the redeliveries merged in; a redelivery never moves a trip to another
    day. The daily table is written anew to ``restated``: touched days from the trips (a day left without
    clean trips is gone), all others as ``stored`` has them. The report has one row per touched day,
    changed or not; a NULL pickup time is a day of its own.
    """
    days = broadcast_if_small(redelivered.select(day_start("tpep_pickup_datetime").alias("day")).distinct())
    touched = F.col("trip_date").eqNullSafe(F.col("day"))
    fresh = daily_metrics(clean_basic(trips).join(days, day_start("tpep_pickup_datetime").eqNullSafe(F.col("day")), "left_semi"))
    stored.join(days, touched, "left_anti").select("trip_date", *METRICS).union(fresh).write.parquet(restated)

    now = trips.sparkSession.read.schema(fresh.schema).parquet(restated)
    report = days
    for age, table in (("old", stored), ("new", now)):
        values = table.select(F.col("trip_date").alias(age), *(F.col(c).alias(f"{age}_{c}") for c in METRICS))
        report = report.join(values, F.col("day").eqNullSafe(F.col(age)), "left").fillna(0, [f"{age}_total_trips"])
    return report.select(F.col("day").alias("trip_date"), *(f"{age}_{c}" for c in METRICS for age in ("old", "new")))
