"""Delivery audits: late rows, re-sent copies, doubly loaded text rows, changed redeliveries, what became
of every delivered row, and zone names shared by several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import exact_sum
from tripstar.functions.rules import STRICT_RULES, all_rules
from tripstar.operators.joins import null_safe_join_condition
from tripstar.schema import TRIP_COLUMNS, TRIP_KEY_COLUMNS

_FILE_MONTH = r"yellow_tripdata_(\d{4})-(\d{2})"


def late_arriving_trips(trips: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month named by their file, with ``months_off`` =
    pickup month minus file month (negative when the pickup is earlier). NULL pickups are skipped."""
    pickup = F.col("tpep_pickup_datetime")
    file_year = F.regexp_extract("source_file", _FILE_MONTH, 1).cast("int")
    file_month = F.regexp_extract("source_file", _FILE_MONTH, 2).cast("int")
    off = (F.year(pickup) * 12 + F.month(pickup)) - (file_year * 12 + file_month)
    return (
        trips.where(pickup.isNotNull())
        .select("source_row_id", "source_file", "tpep_pickup_datetime", off.cast("int").alias("months_off"))
        .where(F.col("months_off") != 0)
    )


def resent_trip_copies(trips: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in their file and every trip column (NULL equals NULL, NaN
    equals NaN): ``first_row_id`` = smallest row id, ``copies`` = group size.

    Grouping by every column would keep whole rows in memory, nearly one for each trip. So rows are first
    counted by a hash of their columns, and only those whose hash repeats are compared column by column.
    """
    columns = ["source_file", *TRIP_COLUMNS]
    hashed = trips.withColumn("_row_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2).select("_row_hash")
    # The trips stream past the few repeated hashes without a sort. Dealt out anew, these leave Spark free to
    # split the task of a hash that very many rows share.
    repeated = repeated.hint("rebalance").hint("shuffle_hash")
    groups = hashed.join(repeated, "_row_hash", "left_semi").groupBy(*columns).agg(
        F.min("source_row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_row_id", "copies")


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows of a text table stored two or more times, compared exactly, with ``copies``."""
    columns = raw.columns
    groups = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def changed_redelivered_trips(trips: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Pairs of a redelivered row and a loaded trip with the same trip key (NULL equals NULL) whose
    fare, tip or total differ (a NULL and a number differ), with old and new amounts."""
    t = trips.select(
        F.col("source_row_id").alias("trip_row_id"),
        *[F.col(c).alias(f"t_{c}") for c in TRIP_KEY_COLUMNS],
        F.col("fare_amount").alias("old_fare"),
        F.col("tip_amount").alias("old_tip"),
        F.col("total_amount").alias("old_total"),
    )
    r = redeliveries.select(
        F.col("source_row_id").alias("redelivery_row_id"),
        "redelivered_at",
        *[F.col(c).alias(f"r_{c}") for c in TRIP_KEY_COLUMNS],
        F.col("fare_amount").alias("new_fare"),
        F.col("tip_amount").alias("new_tip"),
        F.col("total_amount").alias("new_total"),
    )
    cond = null_safe_join_condition(r, t, [(f"r_{c}", f"t_{c}") for c in TRIP_KEY_COLUMNS])
    pairs = r.join(t, cond, "inner")
    changed = (
        ~F.col("old_fare").eqNullSafe(F.col("new_fare"))
        | ~F.col("old_tip").eqNullSafe(F.col("new_tip"))
        | ~F.col("old_total").eqNullSafe(F.col("new_total"))
    )
    return pairs.where(changed).select(
        "redelivery_row_id",
        "trip_row_id",
        "redelivered_at",
        "old_fare",
        "new_fare",
        "old_tip",
        "new_tip",
        "old_total",
        "new_total",
    )


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone texts (compared exactly) carried by two or more distinct location ids, with ``n_ids``."""
    named = zones.where(F.col("zone").isNotNull())
    counts = named.groupBy("zone").agg(F.count_distinct("location_id").alias("n_ids"))
    return counts.where(F.col("n_ids") >= 2)


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """How many late rows each delivered file carries, per month offset (``months_off``)."""
    late = late_arriving_trips(trips)
    return late.groupBy("source_file", "months_off").agg(F.count(F.lit(1)).alias("n_rows"))


def redelivery_kinds(trips: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Counts of redelivered rows per file and kind: ``correction`` (its trip key matches loaded
    trips and some differ in fare, tip or total), ``resend`` (it matches and every match carries
    the same amounts) or ``new`` (no loaded trip has its key). NULL equals NULL throughout.

    Loaded trips are first reduced to one row per key (count and the smallest and largest amount
    triple), partially on every map task, so a key shared by many trips never multiplies rows.
    """
    amounts = F.struct("fare_amount", "tip_amount", "total_amount")
    per_key = trips.groupBy(*TRIP_KEY_COLUMNS).agg(F.min(amounts).alias("_lo"), F.max(amounts).alias("_hi"))
    per_key = per_key.select(*[F.col(c).alias(f"_k_{c}") for c in TRIP_KEY_COLUMNS], "_lo", "_hi")
    cond = null_safe_join_condition(redeliveries, per_key, [(c, f"_k_{c}") for c in TRIP_KEY_COLUMNS])
    joined = redeliveries.join(per_key, cond, "left")

    def same(side: str):
        return (
            F.col(f"{side}.fare_amount").eqNullSafe(F.col("fare_amount"))
            & F.col(f"{side}.tip_amount").eqNullSafe(F.col("tip_amount"))
            & F.col(f"{side}.total_amount").eqNullSafe(F.col("total_amount"))
        )

    kind = (
        F.when(F.col("_lo").isNull(), F.lit("new"))
        .when(same("_lo") & same("_hi"), F.lit("resend"))
        .otherwise(F.lit("correction"))
    )
    return joined.groupBy("source_file", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n_rows"))


def reconcile_fact_load(trips: DataFrame, redeliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of every delivered row once the fact kept by trip key holds both tables.

    Per source_table and source_file: delivered_rows, rejected_rows (not valid), loaded_rows (in the
    fact), superseded_rows (valid, but the fact holds another row of their trip) and loaded_amount, the
    exact total_amount of the loaded rows. A fact row is told by its row id and whether it was redelivered.
    """
    columns = ["source_row_id", "source_file", "total_amount", all_rules(STRICT_RULES).alias("valid")]
    rows = trips.select(F.lit("trips").alias("source_table"), *columns).union(
        redeliveries.select(F.lit("trip_redeliveries").alias("source_table"), *columns)
    )
    held = fact.select(
        F.when(F.col("redelivered_at").isNull(), "trips").otherwise("trip_redeliveries").alias("source_table"), "source_row_id", F.lit(True).alias("loaded")
    )
    loaded = F.col("loaded").isNotNull()
    return rows.join(held, ["source_table", "source_row_id"], "left").groupBy("source_table", "source_file").agg(
        F.count("*").alias("delivered_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"),
        F.count_if(F.col("valid") & ~loaded).alias("superseded_rows"),
        F.count_if(loaded).alias("loaded_rows"),
        F.coalesce(exact_sum(F.when(loaded, F.col("total_amount"))), F.lit(0.0)).alias("loaded_amount"),
    )
