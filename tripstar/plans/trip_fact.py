"""A trip fact kept by trip key, so that late and corrected trips are neither missed nor stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_strict

KEY = ["vendor_id", "pickup_loc_id", "dropoff_loc_id", "pickup_time_id", "dropoff_time_id"]
#: What decides between rows of one key, strongest first, then what they say of the trip.
VERSION = ["redelivered_at", "source_row_id"]
MEASURES = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]


def _fact_rows(trips: DataFrame) -> DataFrame:
    redelivered = F.col("redelivered_at") if "redelivered_at" in trips.columns else F.lit(None)
    return clean_strict(trips).select(
        "source_row_id",
        F.col("VendorID").alias("vendor_id"),
        F.col("PULocationID").alias("pickup_loc_id"),
        F.col("DOLocationID").alias("dropoff_loc_id"),
        F.col("tpep_pickup_datetime").alias("pickup_time_id"),
        F.col("tpep_dropoff_datetime").alias("dropoff_time_id"),
        F.bround("passenger_count").cast("int").alias("passenger_count"),
        "trip_distance",
        "fare_amount",
        "total_amount",
        redelivered.cast("timestamp_ntz").alias("redelivered_at"),
    )


def merge_trip_fact(trips: DataFrame, stored: str | None, merged: str) -> DataFrame:
    """Merge the valid rows of ``trips`` into the fact at ``stored`` and write it to the new path ``merged``.

    Each trip key (NULL equals NULL) keeps one row: a redelivery before an original row, then the latest
    ``redelivered_at``, then the largest ``source_row_id``. An invalid correction changes nothing, and
    neither does merging the same rows again. Without a stored fact, or with an empty one, this is the
    first load. The stored fact stays as it is, so a failed run can simply be repeated.
    """
    rows = _fact_rows(trips)
    columns = rows.columns
    if stored is not None:
        rows = trips.sparkSession.read.schema(rows.schema).parquet(stored).unionByName(rows)
    # The largest struct wins, and NULL is the smallest value; copies of a key meet before the shuffle.
    newest = rows.groupBy(*KEY).agg(F.max(F.struct(*VERSION, *MEASURES)).alias("newest"))
    newest.select(*KEY, "newest.*").select(*columns).write.parquet(merged)
    return trips.sparkSession.read.schema(rows.schema).parquet(merged)
