"""Keep the daily trip metrics current while trip files stream in.

The running counts and exact sums per day live in the streaming state (checkpointed), so a late
row updates its own day however late it arrives, and a restart resumes from the last committed
batch. After each batch the whole daily table (one row per day) is written as a new version
folder named by the batch id; readers take the newest complete version, so a failure in the middle
of a write never leaves them a half-written table, and a replayed batch rewrites its own folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.columns import day_start, exact_mean
from tripstar.operators.cleaning import clean_basic
from tripstar.sources.files import hadoop_fs
from tripstar.streaming.file_ingest import trip_file_stream

_VERSION = re.compile(r"^v(\d{12})$")


def stream_daily_metrics(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Consume every file of ``landing`` not seen before, updating the daily table at ``target``."""
    rows = clean_basic(trip_file_stream(spark, landing, files_per_batch=files_per_batch))
    daily = rows.groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
    )

    def write_current(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every day; the version folder is rewritten whole on replay.
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/v{batch_id:012d}")

    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(write_current)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def newest_version(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """The newest complete version folder under ``target``, optionally of those numbered below ``before``."""
    fs, _ = hadoop_fs(spark, target)
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/v*/_SUCCESS")) or []:
        folder = status.getPath().getParent()
        m = _VERSION.match(folder.getName())
        if m and (before is None or int(m.group(1)) < before):
            done.append((int(m.group(1)), folder.toString()))
    return max(done)[1] if done else None


def read_daily_metrics(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete daily table written by ``stream_daily_metrics``."""
    newest = newest_version(spark, target)
    if newest is None:
        raise FileNotFoundError(f"no complete daily table under {target}")
    return spark.read.parquet(newest)
