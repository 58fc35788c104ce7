"""Reports over the clean trip table: payment mix, hourly distance, top tip per day, hourly
pickups per location and their peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.columns import day_start, exact_mean, hour_start
from tripstar.operators.ordering import sort_result
from tripstar.schema import TRIPS_COLUMNS, VENDOR_ORDER_COLUMNS


def trips_by_payment_type(clean: DataFrame) -> DataFrame:
    """``total_trips`` per payment type (NULL is a type), largest first."""
    counts = clean.groupBy("payment_type").agg(F.count(F.lit(1)).alias("total_trips"))
    return sort_result(counts, "-total_trips", "payment_type")


def hourly_avg_distance(clean: DataFrame) -> DataFrame:
    """``avg_dist`` per clock hour of pickup (a timestamp: the same hour of two days is two rows)."""
    hours = clean.groupBy(hour_start("tpep_pickup_datetime").alias("hour"))
    return sort_result(hours.agg(exact_mean("trip_distance").alias("avg_dist")), "hour")


def top_tip_per_day(clean: DataFrame) -> DataFrame:
    """Exactly one trip per pickup day: the largest tip (a NULL tip counts as largest), ties to the
    earliest pickup, then dropoff, then the other trip columns, then the row id. Adds ``rn`` = 1.

    ``row_number() = 1`` lets Spark keep only each task's best row per day before the shuffle.
    """
    order = [F.col("tip_amount").desc_nulls_first()]
    order += [F.col(c).asc_nulls_last() for c in VENDOR_ORDER_COLUMNS if c != "tip_amount"]
    order.append(F.col("source_row_id").asc_nulls_last())
    w = Window.partitionBy(day_start("tpep_pickup_datetime")).orderBy(*order)
    ranked = clean.select(*TRIPS_COLUMNS, F.row_number().over(w).alias("rn"))
    return ranked.where(F.col("rn") == 1).select(*TRIPS_COLUMNS, F.col("rn").cast("long").alias("rn"))


def location_hour_counts(clean: DataFrame) -> DataFrame:
    """``trip_count`` per (pickup location id, hour of day), dates pooled; no join."""
    return clean.groupBy(
        F.col("PULocationID").alias("zone_id"), F.hour("tpep_pickup_datetime").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def peak_hours_by_location(counts: DataFrame) -> DataFrame:
    """For each location id every hour whose count equals the location's maximum (ties kept)."""
    w = Window.partitionBy("zone_id")
    peaks = counts.withColumn("_max", F.max("trip_count").over(w)).where(F.col("trip_count") == F.col("_max"))
    return sort_result(peaks.select("zone_id", "hour_of_day", "trip_count"), "zone_id", "hour_of_day")
