"""What zones usually need: hours far from it, and a forecast for the coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import hour_start
from tripstar.operators.cleaning import clean_strict

FILE_MONTH = r"(\d{4}-\d{2})"


def unusual_zone_hours(trips: DataFrame, least: float = 4.0) -> DataFrame:
    """Zone hours whose pickups deviate from the zone's median for that weekday and hour by ``least`` or more.

    The period runs from the first to the last month named in ``source_file``; pickups outside it and without
    zone id don't count. Hours without pickups do, so outages show as well. The deviation is the difference
    over the root of the expected number plus one. Trips are counted before the missing hours are filled in,
    so those rows grow with zones and hours only.
    """
    first, last = trips.select(F.regexp_extract("source_file", FILE_MONTH, 1).alias("m")).where("m <> ''").agg(F.min("m"), F.max("m")).first()
    start, end = (F.lit(f"{m or '1970-01'}-01").cast("date") for m in (first, last))
    hours = F.sequence(start.cast("timestamp_ntz"), F.add_months(end, 1).cast("timestamp_ntz") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))

    hour = hour_start("tpep_pickup_datetime")
    valid = clean_strict(trips).where(F.col("PULocationID").isNotNull() & (hour >= start) & (hour < F.add_months(end, 1)))
    counts = valid.groupBy(F.col("PULocationID").alias("location_id"), hour.alias("hour_start")).agg(F.count("*").alias("trip_count"))
    # a zero for every hour of each zone, which only adds to the sums
    zeros = counts.select("location_id").distinct().select("location_id", F.explode(hours).alias("hour_start"), F.lit(0).cast("long").alias("trip_count"))
    counts = counts.unionByName(zeros).groupBy("location_id", "hour_start").agg(F.sum("trip_count").alias("trip_count"))

    slot = [F.dayofweek("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")]
    usual = counts.groupBy("location_id", *slot).agg(F.median("trip_count").alias("expected"), F.collect_list(F.struct("hour_start", "trip_count")).alias("hours"))
    found = usual.select("location_id", "expected", F.inline("hours"))
    found = found.withColumn("deviation", (F.col("trip_count") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
    return found.where(F.abs("deviation") >= least).select("location_id", "hour_start", "trip_count", "expected", "deviation")


def forecast_zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Expected pickups of every zone in each hour of the last delivered month, from earlier files alone.

    The forecast is the zone's mean number of pickups at that weekday and hour, over all days from the first
    file's month up to the month forecast. Returns (location_id, hour_start, expected_trips) for every zone of
    the lookup, 0 for zones never seen.
    """
    months = trips.select("source_file", F.concat(F.regexp_extract("source_file", FILE_MONTH, 1), F.lit("-01")).try_cast("date").alias("month"))
    first, target, last_file = months.agg(F.min("month"), F.max_by("month", "source_file"), F.max("source_file")).first()
    start, end = F.lit(first).cast("date"), F.lit(target).cast("date")
    day = F.to_date("tpep_pickup_datetime")
    known = clean_strict(trips).where((F.col("source_file") < last_file) & F.col("PULocationID").isNotNull() & (day >= start) & (day < end))
    slot = lambda time: [F.dayofweek(time).alias("weekday"), F.hour(time).alias("hour")]
    counts = known.groupBy(F.col("PULocationID").alias("location_id"), *slot("tpep_pickup_datetime")).agg(F.count("*").alias("n"))

    spark = trips.sparkSession
    hours = lambda a, b: F.sequence(a.cast("timestamp_ntz"), b.cast("timestamp_ntz") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    slots = spark.range(1).where(start < end).select(F.explode(hours(start, end)).alias("t")).groupBy(*slot("t")).agg(F.count("*").alias("times"))
    wanted = zones.where("location_id is not null").select("location_id").distinct().where(end.isNotNull())
    wanted = wanted.select("location_id", F.explode(hours(end, F.add_months(end, 1))).alias("hour_start"))
    found = wanted.select("*", *slot("hour_start")).join(F.broadcast(slots), ["weekday", "hour"], "left").join(counts, ["location_id", "weekday", "hour"], "left")
    return found.select("location_id", "hour_start", F.coalesce(F.col("n") / F.col("times"), F.lit(0.0)).alias("expected_trips"))
