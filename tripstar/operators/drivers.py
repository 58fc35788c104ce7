"""What drivers did: their shifts, and trips recorded while another trip of the driver was running.

Both follow a driver's trips in order of time. The running values are kept within a driver's day, and a
small table with one row per driver and day carries them over from earlier days. So an id that a large
share of all trips is filed under still spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.columns import HUGE, duration_minutes
from tripstar.operators.cleaning import clean_strict
from tripstar.operators.joins import null_safe_join_condition

_DAY = ["driver_id", "day"]
_BEFORE = (Window.unboundedPreceding, -1)


def _driver_trips(trips: DataFrame, *more: str) -> DataFrame:
    named = {"tpep_pickup_datetime": "pickup_time", "tpep_dropoff_datetime": "dropoff_time"}
    return clean_strict(trips).where("driver_id is not null").withColumnsRenamed(named).select("driver_id", "pickup_time", "dropoff_time", *more)


def _with_earlier_days(rows: DataFrame, how, **columns: str) -> DataFrame:
    """Add ``how`` (a sum or maximum) of columns over all earlier days of each row's driver, NULL for none."""
    days = rows.groupBy(*_DAY).agg(*(how(c).alias(name) for name, c in columns.items()))
    earlier = Window.partitionBy("driver_id").orderBy("day").rowsBetween(*_BEFORE)
    return rows.join(days.select(*_DAY, *(how(name).over(earlier).alias(name) for name in columns)), _DAY)


def driver_shifts(trips: DataFrame, break_hours: int = 4) -> DataFrame:
    """Shifts of each driver, from valid trips with a driver.

    A trip opens a shift when it starts more than ``break_hours`` after every earlier trip has ended.
    Returns driver_id, shift_start, shift_end, total_trips (re-sent copies count), total_revenue,
    occupied_minutes (time with a trip running, overlapping trips counted once) and revenue_per_hour.
    """
    rows = _driver_trips(trips, "total_amount").withColumn("day", F.to_date("pickup_time"))
    rows = _with_earlier_days(rows, F.max, busy_until="dropoff_time")
    in_order = Window.partitionBy(*_DAY).orderBy("pickup_time", "dropoff_time")
    rows = rows.withColumn("busy_until", F.greatest("busy_until", F.max("dropoff_time").over(in_order.rowsBetween(*_BEFORE))))

    opens = F.col("busy_until").isNull() | (F.col("pickup_time") > F.col("busy_until") + F.make_dt_interval(hours=F.lit(break_hours)))
    opened = F.max(F.when(opens, F.col("pickup_time"))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    added = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", F.greatest("pickup_time", "busy_until"), F.col("dropoff_time")))
    amount = F.col("total_amount")
    # A day has few parts of shifts; the first may go on from an earlier day and then has no start yet.
    parts = rows.select("*", opened.alias("opened"), added.alias("added")).groupBy(*_DAY, "opened").agg(
        F.max("dropoff_time").alias("end"),
        F.count("*").alias("n"),
        F.sum(F.when(amount < HUGE, amount.cast("decimal(34,12)"))).alias("exact"),
        F.sum(F.when(amount >= HUGE, amount)).alias("huge"),
        F.sum("added").alias("busy"),
    )
    so_far = Window.partitionBy("driver_id").orderBy("day", F.col("opened").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = parts.withColumn("shift_start", F.max("opened").over(so_far)).groupBy("driver_id", "shift_start").agg(
        F.max("end").alias("shift_end"),
        F.sum("n").alias("total_trips"),
        (F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("huge"), F.lit(0.0))).alias("total_revenue"),
        (F.sum("busy") / F.lit(60_000_000.0)).alias("occupied_minutes"),
    )
    hours = duration_minutes("shift_start", "shift_end") / 60
    return shifts.withColumn("revenue_per_hour", F.col("total_revenue") / hours)


def overlapping_driver_trips(trips: DataFrame) -> DataFrame:
    """Valid trips during which the same driver had another one running, with the number of such others.

    Rows that agree in driver, vendor, times and zones are copies of one trip: they count once, and each
    is listed. A trip may start at the moment another ends. No pairs are built: a trip overlaps all
    trips that started before its end, less those that ended by its start, less itself.
    """
    key = ["driver_id", "pickup_time", "dropoff_time", "VendorID", "PULocationID", "DOLocationID"]
    rows = _driver_trips(trips, *key[3:], "source_row_id")
    starts = F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = F.struct(F.col("dropoff_time").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    events = rows.select(*key).distinct().select(*key, F.inline(F.array(starts, ends))).withColumn("day", F.to_date("at"))
    events = _with_earlier_days(events, F.sum, started_before="started", ended_before="ended")
    # at one moment, ends come before starts
    before = Window.partitionBy(*_DAY).orderBy("at", "started").rowsBetween(*_BEFORE)
    running = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0))
    counted = events.select(*key, F.when(F.col("ended") == 1, running("started")).otherwise(-running("ended")).alias("n"))
    overlaps = counted.groupBy(*key).agg((F.sum("n") - 1).alias("overlapping_trips")).where("overlapping_trips > 0")
    overlaps = overlaps.withColumnsRenamed({c: f"_{c}" for c in key})
    same = null_safe_join_condition(rows, overlaps, [(c, f"_{c}") for c in key])
    return rows.join(overlaps, same).select("source_row_id", "driver_id", "pickup_time", "dropoff_time", "overlapping_trips")
