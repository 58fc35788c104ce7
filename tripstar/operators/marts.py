"""Daily marts and the per-trip features behind them.

The vendor sequence and previous fare are order-dependent per vendor; with only two or three
vendors a plain ``PARTITION BY vendor`` window would sort everything in two or three tasks, so they
run through ``sequencing.sequence_within_group``. The daily fare rank ranks distinct (day, fare)
pairs rather than sorting each day's trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import day_start, exact_mean, exact_sum
from tripstar.functions.rules import MART_RULES, all_rules
from tripstar.operators.ordering import sort_result
from tripstar.operators.sequencing import dense_rank_within, sequence_within_group
from tripstar.schema import VENDOR_ORDER_COLUMNS

# Order of a vendor's trips; the row id makes fully equal rows (re-sent copies) deterministic.
VENDOR_ORDER = VENDOR_ORDER_COLUMNS + ["source_row_id"]

MEASURES = ["trip_distance", "fare_amount", "tip_amount"]


def daily_metrics(clean: DataFrame) -> DataFrame:
    """Per ``trip_date`` (pickup at midnight; NULL pickups are one day): ``total_trips``,
    ``avg_trip_distance`` and ``avg_fare_amount`` (means over non-NULL values), sorted by day."""
    days = clean.groupBy(day_start("tpep_pickup_datetime").alias("trip_date"))
    out = days.agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
    )
    return sort_result(out, "trip_date")


def mart_input(clean: DataFrame) -> DataFrame:
    """Clean trips the summary mart accepts (distance > 0, fare >= 0, passengers >= 0)."""
    return clean.where(all_rules(MART_RULES))


def _with_vendor_sequence(mart_rows: DataFrame, keep: list[str], seq: bool, lag: bool) -> DataFrame:
    return sequence_within_group(
        mart_rows.select("source_row_id", *VENDOR_ORDER_COLUMNS),
        "VendorID",
        VENDOR_ORDER,
        seq_col="rn" if seq else None,
        lag_of="fare_amount" if lag else None,
        lag_col="prev_fare_amount",
        keep=keep,
    )


def vendor_trip_sequence(mart_rows: DataFrame) -> DataFrame:
    """``rn``: each trip's position 1..n within its vendor by pickup time (NULL vendor is a group)."""
    seq = _with_vendor_sequence(mart_rows, ["source_row_id", "VendorID"], seq=True, lag=False)
    return seq.select("source_row_id", F.col("VendorID").alias("vendor_id"), "rn")


def previous_fare(mart_rows: DataFrame) -> DataFrame:
    """``prev_fare_amount``: the fare of the same vendor's preceding trip, across day boundaries."""
    seq = _with_vendor_sequence(mart_rows, ["source_row_id", "VendorID"], seq=False, lag=True)
    return seq.select("source_row_id", F.col("VendorID").alias("vendor_id"), "prev_fare_amount")


def daily_fare_rank(mart_rows: DataFrame) -> DataFrame:
    """``fare_rank``: dense rank of the fare within the pickup day, highest first."""
    rows = mart_rows.select("source_row_id", day_start("tpep_pickup_datetime").alias("trip_date"), "fare_amount")
    return dense_rank_within(rows, "trip_date", "fare_amount", "fare_rank")


def trip_features(mart_rows: DataFrame) -> DataFrame:
    """Per-trip features: day, hour, fare per mile, passengers with 0 for NULL, vendor sequence
    ``rn``, daily ``fare_rank`` and the vendor's ``prev_fare_amount``."""
    seq = _with_vendor_sequence(
        mart_rows, ["source_row_id", "VendorID", "tpep_pickup_datetime", "passenger_count", *MEASURES], seq=True, lag=True
    )
    features = seq.select(
        "source_row_id",
        F.col("VendorID").alias("vendor_id"),
        day_start("tpep_pickup_datetime").alias("trip_date"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.when(F.col("trip_distance") > 0, F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"),
        F.coalesce(F.col("passenger_count"), F.lit(0.0)).alias("passenger_count_clean"),
        "rn",
        "prev_fare_amount",
        "fare_amount",
        "trip_distance",
        "tip_amount",
    )
    ranked = dense_rank_within(features, "trip_date", "fare_amount", "fare_rank")
    return ranked


def summary_rows(mart_rows: DataFrame) -> DataFrame:
    """The per-trip columns the daily summary needs: day, vendor, distance, fare, tip and the
    vendor's previous fare (no sequence number or fare rank, which the summary does not use)."""
    seq = _with_vendor_sequence(mart_rows, ["VendorID", "tpep_pickup_datetime", *MEASURES], seq=False, lag=True)
    return seq.select(
        F.col("VendorID").alias("vendor_id"),
        day_start("tpep_pickup_datetime").alias("trip_date"),
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "prev_fare_amount",
    )


def daily_trip_summary(features: DataFrame) -> DataFrame:
    """Per ``trip_date``: counts, sums, means, extremes, distinct vendors and ``last_fare_amount``
    (the largest previous fare of the day's trips), sorted by day. ``features`` is
    ``summary_rows`` or ``trip_features`` of the mart's trips."""
    out = features.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("trip_distance").alias("total_distance"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        exact_mean("fare_amount").alias("avg_fare_amount"),
        exact_sum("fare_amount").alias("total_fare"),
        exact_mean("tip_amount").alias("avg_tip"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
        F.count_distinct("vendor_id").alias("unique_vendors"),
        F.max("prev_fare_amount").alias("last_fare_amount"),
    )
    return sort_result(out, "trip_date")
