"""How the fleet was used: trips running at the same time, and waits between a driver's trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_strict, stg_trips

TRIP = ["driver_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def daily_peak_load(trips: DataFrame) -> DataFrame:
    """The most valid trips running at one moment of each date: (date, peak_trips, peak_from, peak_minutes).

    Copies of a trip count once, and a trip that starts the moment another ends doesn't run beside it. Starts
    and ends are summed by moment before they are put in order, so a day has no more rows than seconds, and
    the number running at midnight comes from a table with one row a day.
    """
    rows = clean_strict(trips).select(*TRIP).distinct()
    event = lambda time, change: F.struct(F.col(time).alias("at"), F.lit(change).cast("long").alias("change"))
    events = rows.select(F.inline(F.array(event(TRIP[2], 1), event(TRIP[3], -1))))
    span = rows.agg(F.min(F.to_date(TRIP[2])).alias("first"), F.max(F.to_date(TRIP[3])).alias("last")).where("first is not null")
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("at")).select(F.col("at").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    moments = events.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("date", F.to_date("at"))

    days = moments.groupBy("date").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("date", F.coalesce(before, F.lit(0)).alias("at_midnight"))
    in_day = Window.partitionBy("date").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_day), F.date_add("date", 1).cast("timestamp_ntz"))
    levels = moments.join(days, "date").select(
        "date", "at", (F.col("at_midnight") + F.sum("change").over(in_day)).alias("running"), F.timestamp_diff("MICROSECOND", F.col("at"), until).alias("length")
    )
    levels = levels.where("running > 0").groupBy("date", "running").agg(F.min("at").alias("from"), F.sum("length").alias("length"))
    peak = levels.groupBy("date").agg(F.max(F.struct("running", "from", "length")).alias("peak"))
    return peak.select("date", F.col("peak.running").alias("peak_trips"), F.col("peak.from").alias("peak_from"), (F.col("peak.length") / F.lit(6e7)).alias("peak_minutes"))


def waits_after_dropoff(trips: DataFrame, hours: int = 4) -> DataFrame:
    """Waits of drivers for their next passenger, by zone of the dropoff before.

    A wait lasts until the driver's next pickup, at most ``hours``. Returns dropoff_loc_id, total_waits,
    median_wait_minutes and same_zone_share, the share of next pickups in the zone of the dropoff.

    A driver's time is cut into blocks of ``hours``, and pickups are also put into the block before their own,
    so each block is followed by itself, however many trips are filed under one driver.
    """
    size = hours * 3_600_000_000
    micros = lambda c: F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col(c))
    rows = stg_trips(trips).where("driver_id is not null")
    rows = rows.select("driver_id", "source_row_id", "pickup_loc_id", "dropoff_loc_id", micros("pickup_time").alias("pickup"), micros("dropoff_time").alias("dropoff"))
    block = lambda c: F.col(c) - F.pmod(F.col(c), F.lit(size))
    nothing = F.lit(None).cast("long")
    start = lambda b: F.struct(b.alias("block"), F.col("pickup").alias("at"), F.struct(F.col("pickup").alias("at"), F.col("pickup_loc_id").alias("zone")).alias("next"), nothing.alias("zone"), F.lit(0).alias("is_end"))
    end = F.struct(block("dropoff").alias("block"), F.col("dropoff").alias("at"), F.lit(None).cast("struct<at: bigint, zone: bigint>").alias("next"), F.col("dropoff_loc_id").alias("zone"), F.lit(1).alias("is_end"))
    events = rows.select("driver_id", "source_row_id", F.inline(F.array(start(block("pickup")), start(block("pickup") - size), end)))
    # backwards in time, the last pickup seen is the next one
    backwards = Window.partitionBy("driver_id", "block").orderBy(F.desc("at"), "is_end", F.desc("source_row_id")).rowsBetween(Window.unboundedPreceding, 0)
    waits = events.withColumn("next", F.last("next", ignorenulls=True).over(backwards)).where("is_end = 1")
    waits = waits.withColumn("wait", F.col("next.at") - F.col("at")).where(F.col("wait") <= size)
    return waits.groupBy(F.col("zone").alias("dropoff_loc_id")).agg(
        F.count("*").alias("total_waits"),
        (F.median("wait") / F.lit(6e7)).alias("median_wait_minutes"),
        F.avg(F.coalesce(F.col("next.zone") == F.col("zone"), F.lit(False)).cast("int")).alias("same_zone_share"),
    )
