"""Cleaning and staging of trip rows.

Three rule sets exist and stay separate: ``strict`` (the monthly loader and the star schema),
``basic`` (the directory loaders and the clean trip table) and ``mart`` (the daily summary mart).
Each is one conjunctive filter, which Catalyst pushes to the Parquet scan where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.columns import day_start, duration_minutes
from tripstar.functions.rules import BASIC_RULES, MART_RULES, STRICT_RULES, all_rules, failed_rule_names, rules
from tripstar.operators.text_values import read_value, unreadable
from tripstar.schema import TRIP_COLUMNS, TRIP_TYPES


def clean_strict(trips: DataFrame) -> DataFrame:
    """Trips passing the seven strict rules: distance > 0, passengers >= 1, fare >= 0, total >= 0,
    both times present, dropoff strictly after pickup. NULL or NaN fails. Columns unchanged."""
    return trips.where(all_rules(STRICT_RULES))


def clean_basic(trips: DataFrame) -> DataFrame:
    """Trips with positive distance and passenger count; negative fares and missing times survive."""
    return trips.where(all_rules(BASIC_RULES))


def clean_for_mart(trips: DataFrame) -> DataFrame:
    """Trips the daily summary mart accepts: distance > 0, fare >= 0, passengers >= 0."""
    return trips.where(all_rules(MART_RULES))


def rejected_trips(trips: DataFrame, key_columns=("source_row_id", "source_file")) -> DataFrame:
    """Rows the strict loader drops, with ``failed_rules``: the names of every strict rule broken.

    Together with ``clean_strict`` they make up the input exactly.
    """
    failed = failed_rule_names(STRICT_RULES)
    return (
        trips.select(*key_columns, failed.alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
    )


def cleaning_counts(trips: DataFrame) -> DataFrame:
    """One row per rule set: rows before (``original_rows``) and after (``cleaned_rows``) cleaning.

    All three counts come from a single scan and a single global aggregate.
    """
    sets = [STRICT_RULES, BASIC_RULES, MART_RULES]
    agg = trips.agg(
        F.count(F.lit(1)).alias("original_rows"),
        *[F.count_if(all_rules(s)).alias(f"kept_{s}") for s in sets],
    )
    stacked = ", ".join(f"'{s}', kept_{s}" for s in sets)
    return agg.selectExpr(f"stack({len(sets)}, {stacked}) as (rule_set, cleaned_rows)", "original_rows").select(
        "rule_set", "original_rows", F.col("cleaned_rows").cast("long").alias("cleaned_rows")
    )


def rejected_rule_counts(trips: DataFrame) -> DataFrame:
    """One row per strict rule, in rule order: ``n_rows`` = trips breaking it (a trip breaking
    several rules counts under each). One scan and one global aggregate."""
    named = rules(STRICT_RULES)
    agg = trips.agg(*[F.count_if(~cond).alias(f"r{i}") for i, (_, cond) in enumerate(named)])
    stacked = ", ".join(f"{i}, '{name}', r{i}" for i, (name, _) in enumerate(named))
    out = agg.selectExpr(f"stack({len(named)}, {stacked}) as (position, rule, n_rows)")
    return out.select("rule", F.col("n_rows").cast("long").alias("n_rows")).orderBy(out["position"])


def rejected_rows_by_file(trips: DataFrame) -> DataFrame:
    """Per delivered file and rule set (strict, basic, mart): ``original_rows`` and
    ``rejected_rows``, to flag a bad delivery before it is loaded. One scan, one aggregate with
    partial counts before its shuffle."""
    sets = [STRICT_RULES, BASIC_RULES, MART_RULES]
    per_file = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("original_rows"),
        *[F.count_if(~all_rules(s)).alias(f"rejected_{s}") for s in sets],
    )
    stacked = ", ".join(f"'{s}', rejected_{s}" for s in sets)
    out = per_file.selectExpr("source_file", f"stack({len(sets)}, {stacked}) as (rule_set, rejected_rows)", "original_rows")
    return out.select("source_file", "rule_set", "original_rows", F.col("rejected_rows").cast("long").alias("rejected_rows"))


def trip_duration(trips: DataFrame) -> DataFrame:
    """Adds ``trip_duration_minutes``: dropoff minus pickup in fractional, signed minutes."""
    return trips.withColumn(
        "trip_duration_minutes", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def _staged_columns(keep=()) -> list:
    return [
        F.col("PULocationID").alias("pickup_loc_id"),
        F.col("DOLocationID").alias("dropoff_loc_id"),
        F.col("tpep_pickup_datetime").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").alias("dropoff_time"),
        # Whole after the strict filter; a fractional count rounds half to even.
        F.bround("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        F.col("fare_amount"),
        F.col("total_amount"),
        *[F.col(c) for c in keep],
    ]


def stg_trips(trips: DataFrame, keep=("driver_id",), carry_row_id: bool = True) -> DataFrame:
    """Valid trips renamed and typed for the star schema.

    ``pickup_loc_id``/``dropoff_loc_id`` (ids unchecked: NULL and unknown stay), ``pickup_time``/
    ``dropoff_time``, integer ``passenger_count``, distance, fare, total, plus ``keep`` columns.
    """
    lead = [F.col("source_row_id")] if carry_row_id else []
    return clean_strict(trips).select(*lead, *_staged_columns(keep))


def parse_text_trips(raw: DataFrame) -> DataFrame:
    """Type an all-text trip table: '' is NULL, times read 'YYYY-MM-DD HH:MM:SS', numbers read as
    doubles and integer columns accept '2' and '2.0' alike. Unparseable text is an error.

    Every row is validated in a filter of its own before any cleaning rule can drop it, whatever
    the session's ANSI setting, so a malformed value never turns into a silently rejected NULL.
    """
    types = {c: TRIP_TYPES.get(c, T.StringType()) for c in raw.columns}
    faults = [F.when(unreadable(c, kind), F.concat(F.lit(f"{c}='"), F.col(c), F.lit("'"))) for c, kind in types.items()]
    problem = F.concat(F.lit("unparseable trip text: "), F.concat_ws(", ", *faults))
    valid = raw.where(F.when(F.coalesce(*faults).isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(F.lit(True)))
    return valid.select(*(read_value(c, kind).alias(c) for c, kind in types.items()))


def stg_trips_from_text(raw: DataFrame, keep=("driver_id",)) -> DataFrame:
    """Valid trips staged from the all-text landing table (repeated input rows stay repeated)."""
    typed = parse_text_trips(raw.select(*[c for c in TRIP_COLUMNS if c in raw.columns]))
    return stg_trips(typed, keep=keep, carry_row_id=False)


def stg_yellow_trips(clean: DataFrame) -> DataFrame:
    """The clean trip table staged for the daily marts, with ``trip_date`` = pickup at midnight."""
    return clean.select(
        "source_row_id",
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "payment_type",
        day_start("tpep_pickup_datetime").alias("trip_date"),
    )


def trip_days(clean: DataFrame) -> DataFrame:
    """Pickup and dropoff day (midnight timestamps) of each trip, one row per trip, not distinct."""
    return clean.select(
        "source_row_id",
        day_start("tpep_pickup_datetime").alias("pickup_day"),
        day_start("tpep_dropoff_datetime").alias("dropoff_day"),
    )


__all__ = [
    "BASIC_RULES",
    "MART_RULES",
    "STRICT_RULES",
    "clean_basic",
    "clean_for_mart",
    "clean_strict",
    "cleaning_counts",
    "parse_text_trips",
    "rejected_trips",
    "rules",
    "stg_trips",
    "stg_trips_from_text",
    "stg_yellow_trips",
    "trip_days",
    "trip_duration",
]
