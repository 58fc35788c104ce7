"""Declarative data checks. Each check returns its offending rows and passes when there are none;
``quality_report`` runs the project's ten checks and reports failures per check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.joins import broadcast_if_small


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with ``n_rows``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with ``n_rows``; NULL is not flagged."""
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return outside.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    rows = child.where(F.col(column).isNotNull())
    return rows.join(broadcast_if_small(keys), rows[column] == keys["_parent_key"], "left_anti")


def _failures(table: str, counts: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """One row per check from one row of counts, whose columns are in the order of ``checks``."""
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), F.col(n).cast("long").alias("failures"))
        for n, (column, check) in zip(counts.columns, checks, strict=True)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _key_failures(table: str, df: DataFrame, column: str) -> DataFrame:
    """The unique and not_null checks of a key column, from its values' counts."""
    counts = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated")
    missing = F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("missing")
    return _failures(table, counts.agg(repeated, missing), [(column, "unique"), (column, "not_null")])


def quality_report(clean: DataFrame, stg: DataFrame, zones: DataFrame, dim_locations_table: DataFrame, dim_time_table: DataFrame, fact: DataFrame) -> DataFrame:
    """The ten checks as one table: ``table_name, column_name, check_name, failures, passed``.

    not_null counts NULL rows; accepted_values and unique count distinct offending values;
    relationships counts orphan rows. Checks on one relation share a single aggregate pass.
    """
    vendor = F.col("VendorID")
    clean_agg = clean.agg(
        F.count_if(vendor.isNull()).alias("vendor_null"),
        F.count_distinct(F.when(~vendor.isin(1, 2), vendor)).alias("vendor_values"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("pickup_null"),
    )
    stg_null = stg.agg(F.count_if(F.col("pickup_loc_id").isNull()))
    orphans = check_relationships(stg, "pickup_loc_id", zones, "location_id").agg(F.count(F.lit(1)))
    parts = [
        _failures("yellow_trips_clean", clean_agg, [("VendorID", "not_null"), ("VendorID", "accepted_values"), ("tpep_pickup_datetime", "not_null")]),
        _failures("stg_trips", stg_null.toDF("n"), [("pickup_loc_id", "not_null")]),
        _failures("stg_trips", orphans.toDF("n"), [("pickup_loc_id", "relationships")]),
        _key_failures("dim_locations", dim_locations_table, "location_id"),
        _key_failures("dim_time", dim_time_table, "time_id"),
        _failures("fact_trips", fact.agg(F.count_if(F.col("trip_id").isNull())).toDF("n"), [("trip_id", "not_null")]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
