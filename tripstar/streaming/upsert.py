"""Merge redelivered trips into the trip table continuously, as they stream in.

Each micro-batch is merged month by month (``tripstar.plans.incremental.merge_months``): it reads
only the pickup months its rows touch and writes them as a new version named by the batch id.
Nothing is overwritten in place: a batch replayed after a failure rewrites its own version folder
from the same predecessors, and the merge keeps the newest redelivery per key across batches, so
an older row arriving late never replaces a newer one. A batch of recent corrections rewrites a
few months, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans.incremental import compact, merge_months, month_sources, read_merged
from tripstar.schema import REDELIVERIES_SCHEMA
from tripstar.streaming.file_ingest import trip_file_stream

__all__ = ["compact", "month_sources", "read_latest", "stream_upsert_redeliveries"]


def stream_upsert_redeliveries(
    spark: SparkSession, landing: str, initial_table: str, table_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Merge every redelivery file of ``landing`` not consumed before into the table rooted at
    ``table_root`` (starting from ``initial_table``), then stop."""
    stream = trip_file_stream(spark, landing, schema=REDELIVERIES_SCHEMA, files_per_batch=files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_months(spark, batch, batch_id, initial_table, table_root)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest(spark: SparkSession, table_root: str, initial_table: str) -> DataFrame:
    """The current merged table."""
    return read_merged(spark, table_root, initial_table)
