"""Zone analytics over the star join: daily revenue, rolling averages, driver ranking, peak hours.

Zones group by their exact text, so ids sharing a name merge and look-alike names stay apart.
Revenue sums are exact decimal sums reported as doubles, so ranks and ties do not depend on the
order rows arrive in. Every aggregate is partial before its shuffle, so the hot airport zone is
pre-reduced on each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.columns import exact_mean, exact_sum
from tripstar.operators.sequencing import rank_within_group


def daily_zone_revenue(star: DataFrame) -> DataFrame:
    """``total_revenue`` per (pickup date, zone)."""
    return star.groupBy("date", "zone").agg(exact_sum("total_amount").alias("total_revenue"))


def rolling_7d_revenue_by_zone(daily: DataFrame) -> DataFrame:
    """Adds ``rolling_7d_avg_revenue``: mean revenue of the row and up to six earlier rows of the
    zone by date. Days without trips are not filled, so seven rows may span more than a week."""
    w = Window.partitionBy("zone").orderBy("date").rowsBetween(-6, 0)
    return daily.select("date", "zone", "total_revenue", exact_mean("total_revenue", w).alias("rolling_7d_avg_revenue"))


def zone_driver_revenue(zoned: DataFrame) -> DataFrame:
    """``total_revenue`` per (zone, driver_id); a NULL driver is one driver."""
    return zoned.groupBy("zone", "driver_id").agg(exact_sum("total_amount").alias("total_revenue"))


def driver_ranking_by_zone(revenue: DataFrame) -> DataFrame:
    """Every driver of a zone ranked by revenue, highest first; ties share a rank and the next
    rank skips. Driver counts grow with the data and one zone (the airport) sees nearly every
    driver, so the ranking is range-partitioned rather than sorted per zone in one task."""
    ranked = rank_within_group(revenue.select("zone", "driver_id", "total_revenue"), "zone", "total_revenue", "revenue_rank")
    return ranked.select("zone", "driver_id", "total_revenue", "revenue_rank")


def zone_hour_counts(star: DataFrame) -> DataFrame:
    """``trip_count`` per (zone, hour of day), all dates pooled."""
    return star.groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("trip_count"))


def peak_hour_by_zone(counts: DataFrame) -> DataFrame:
    """One row per zone: the hour with most trips, the earliest hour on ties."""
    w = Window.partitionBy("zone").orderBy(F.col("trip_count").desc(), F.col("hour").asc_nulls_last())
    ranked = counts.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).select("zone", F.col("hour").alias("peak_hour"), "trip_count")


def zone_pair_flows(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per (pickup zone, dropoff zone) of valid trips, both ends looked up
    like the pickup zone of ``trips_with_zone``: NULL ids drop out, unknown ids form the NULL zone,
    an id stored twice counts under both of its zones. Both lookups are broadcast after a size
    check, so no trip row is shuffled before the partial aggregate."""
    from tripstar.operators.joins import broadcast_if_small

    lookup = broadcast_if_small(zones.select("location_id", "zone"))
    pu = lookup.select(F.col("location_id").alias("_pu_id"), F.col("zone").alias("pickup_zone"))
    do = lookup.select(F.col("location_id").alias("_do_id"), F.col("zone").alias("dropoff_zone"))
    rows = stg.where(F.col("pickup_loc_id").isNotNull() & F.col("dropoff_loc_id").isNotNull())
    rows = rows.join(pu, rows["pickup_loc_id"] == pu["_pu_id"], "left")
    rows = rows.join(do, rows["dropoff_loc_id"] == do["_do_id"], "left")
    return rows.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )
