"""Append each new trip file of a landing folder, basic-cleaned, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.operators.cleaning import clean_basic
from tripstar.schema import TRIPS_SCHEMA


def trip_file_stream(spark: SparkSession, landing: str, schema: T.StructType = TRIPS_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """The ``*.parquet`` files of ``landing`` as a stream, read with one declared schema.

    A file is read whatever its modification time, so a late copy of an old file is not skipped.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Clean and append every file of ``landing`` not consumed before, then stop.

    The checkpoint records consumed files and the Parquet sink's log records committed batches, so
    a restart after a stop neither loads a file twice nor skips one; files that land later are
    picked up by the next run.
    """
    rows = clean_basic(trip_file_stream(spark, landing, files_per_batch=files_per_batch))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
