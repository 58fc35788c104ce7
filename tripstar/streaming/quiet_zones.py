"""Quiet spells of zones, kept up to date while trip files stream in.

What is stored are busy periods: stretches of a zone's pickups without a gap of more than the given hours.
They are few, and they merge in any order, so a file that arrives late splits or ends the spells it falls
into however old they are. Each batch writes them anew under its number, from the version before it, so a
batch repeated after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.columns import hour_start
from tripstar.operators.cleaning import clean_strict
from tripstar.operators.demand import FILE_MONTH
from tripstar.streaming.daily_metrics import newest_version
from tripstar.streaming.file_ingest import trip_file_stream

_PERIODS = "location_id long, first timestamp_ntz, last timestamp_ntz"


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def pickup_periods(trips: DataFrame) -> DataFrame:
    """First and last pickup per zone and clock hour, of valid trips from their file's month or the one before."""
    month = F.concat(F.regexp_extract("source_file", FILE_MONTH, 1), F.lit("-01")).try_cast("date")
    own = F.trunc("tpep_pickup_datetime", "month")
    rows = clean_strict(trips).where(F.col("PULocationID").isNotNull() & ((own == month) | (own == F.add_months(month, -1))))
    time = F.col("tpep_pickup_datetime")
    hourly = rows.groupBy(F.col("PULocationID").alias("location_id"), hour_start(time).alias("hour")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    return hourly.drop("hour")


def merge_periods(periods: DataFrame, hours: float) -> DataFrame:
    """Join a zone's periods that overlap or lie at most ``hours`` apart."""
    in_order = Window.partitionBy("location_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    periods = periods.withColumn("opens", F.coalesce(_hours_between(before, F.col("first")) > hours, F.lit(True)).cast("int"))
    periods = periods.withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy("location_id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def stream_quiet_zones(spark: SparkSession, landing: str, target: str, checkpoint: str, hours: float = 6, files_per_batch: int | None = None) -> None:
    """Consume every file of ``landing`` not seen before, updating the busy periods at ``target``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        known, found = newest_version(spark, target, before=batch_id), pickup_periods(batch)
        if known:
            found = found.unionByName(spark.read.schema(_PERIODS).parquet(known))
        merge_periods(found, hours).write.mode("overwrite").parquet(f"{target.rstrip('/')}/v{batch_id:012d}")

    stream = trip_file_stream(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(update)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_quiet_zones(spark: SparkSession, target: str, hours: float = 6) -> DataFrame:
    """Spells of more than ``hours`` without pickup: (location_id, quiet_from, quiet_until, quiet_hours).

    A spell that no pickup has ended lasts until the latest pickup of any zone. Time before a zone's first
    pickup is no spell. ``hours`` is that of the stream, or more.
    """
    known = newest_version(spark, target)
    periods = spark.read.schema(_PERIODS).parquet(known) if known else spark.createDataFrame([], _PERIODS)
    latest = F.lit(periods.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    following = F.lead("first").over(Window.partitionBy("location_id").orderBy("first"))
    spells = periods.select("location_id", F.col("last").alias("quiet_from"), following.alias("quiet_until"))
    length = _hours_between(F.col("quiet_from"), F.coalesce("quiet_until", latest))
    return spells.withColumn("quiet_hours", length).where(F.col("quiet_hours") > hours)
