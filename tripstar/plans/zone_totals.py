"""Stored zone totals that follow corrections of past trips without being computed anew.

Redelivered trips change few rows. Those rows count as minus one trip in their old form and plus one in
their new form, and only the sums of these changes are added to the stored totals. Totals are kept by month
of pickup; a merge writes a new version of the months that changed and leaves all others untouched.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.cleaning import stg_trips
from tripstar.operators.joins import broadcast_if_small, null_safe_join_condition
from tripstar.operators.star import trips_with_time_and_zone
from tripstar.plans.incremental import MONTH_COLUMN, current_table, merge_months, month_sources, touched_months, upsert_by_key, version_path
from tripstar.schema import TRIP_KEY_COLUMNS
from tripstar.session import new_work_path
from tripstar.sources.sinks import materialize_table

#: The totals that are kept, by what each one groups.
TOTALS = {"daily": "date date, zone string", "drivers": "zone string, driver_id long", "hours": "zone string, hour int"}
#: Amounts are summed exactly; those from ``ENDLESS`` up count as infinite, and infinite ones are only counted.
ENDLESS = 1e15
_SUMS = {"total_trips": "long", "revenue": "decimal(38,12)", "infinite": "long"}


def _schema(name: str) -> str:
    return f"month string, {TOTALS[name]}, " + ", ".join(f"{c} {kind}" for c, kind in _SUMS.items())


def _keys(name: str) -> list[str]:
    return [field.split()[0] for field in TOTALS[name].split(", ")]


def _signed(trips: DataFrame, zones: DataFrame, sign: int) -> DataFrame:
    """Valid trips in their pickup zones, each as one trip more or less."""
    rows, amount = trips_with_time_and_zone(stg_trips(trips), zones), F.col("total_amount")
    endless = amount >= ENDLESS
    return rows.select(
        F.date_format("date", "yyyy-MM").alias("month"), "date", "hour", "zone", "driver_id",
        F.lit(sign).cast("long").alias("total_trips"),
        (F.when(endless, 0.0).otherwise(amount).cast("decimal(27,12)") * F.lit(Decimal(sign))).cast("decimal(28,12)").alias("revenue"),
        (endless.cast("long") * sign).alias("infinite"),
    )


def _summed(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("month", *_keys(name)).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()))


def _read(spark: SparkSession, root: str, name: str, months: set[str] | None = None, before: int | None = None) -> DataFrame:
    sources = month_sources(spark, f"{root}/{name}", before)
    paths = [path for month, path in sources.items() if months is None or month in months]
    return spark.read.schema(_schema(name)).parquet(*paths) if paths else spark.createDataFrame([], _schema(name))


def _write(totals: DataFrame, root: str, name: str, version: int) -> None:
    by_month = totals.withColumn(MONTH_COLUMN, F.col("month")).hint("rebalance", MONTH_COLUMN)
    by_month.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(version_path(f"{root}/{name}", version))


def _fold(changes: DataFrame, root: str, version: int) -> None:
    """Add changes to the stored totals, as a new version of the months in which any total changes."""
    for name in TOTALS:
        moved = _summed(changes, name).where(" or ".join(f"{c} <> 0" for c in _SUMS))
        months = {r[0] for r in moved.select("month").distinct().collect()}
        # A total without trips stays as a row of zeros, so that a month can lose its last trip.
        _write(_summed(_read(changes.sparkSession, root, name, months, before=version).unionByName(moved), name), root, name, version)


def store_zone_totals(trips: DataFrame, zones: DataFrame, root: str) -> None:
    """Store the totals of all valid trips in the new folder ``root``, as version 0."""
    rows = _signed(trips, zones, 1)
    for name in TOTALS:
        # Nothing is stored yet that the sums would have to be added to, so each total takes one pass over the trips.
        _write(_summed(rows, name), root, name, 0)


def merge_with_totals(spark: SparkSession, redelivered: DataFrame, zones: DataFrame, version: int, trips: str, merged: str, totals: str) -> None:
    """Merge redelivered trips into the trip table and carry the changes over to the totals.

    ``trips`` is the table first loaded and ``merged`` the folder of its merged months (see
    ``merge_months``). Versions count up from 1; a failed merge is repeated under its number, which gives
    the same tables. Redeliveries merged before change nothing. ``zones`` must be the lookup that the totals
    were stored with.
    """
    current = current_table(spark, trips, merged, months=touched_months(redelivered), before=version)
    keys = broadcast_if_small(redelivered.select(*(F.col(c).alias(f"_k_{c}") for c in TRIP_KEY_COLUMNS)).distinct())
    old = current.join(keys, null_safe_join_condition(current, keys, [(c, f"_k_{c}") for c in TRIP_KEY_COLUMNS]), "left_semi")
    old = materialize_table(old, new_work_path(spark, "trips-to-change"))
    changes = _signed(old, zones, -1).unionByName(_signed(upsert_by_key(old, redelivered), zones, 1))
    _fold(materialize_table(changes, new_work_path(spark, "total-changes")), totals, version)
    merge_months(spark, redelivered, version, trips, merged)


def read_zone_totals(spark: SparkSession, root: str, name: str = "daily") -> DataFrame:
    """Current totals: ``daily`` per date and zone, ``drivers`` per zone and driver, ``hours`` per zone and hour of day.

    Returns the keys, ``total_trips`` and ``total_revenue``; keys without trips have no row.
    """
    sums = _read(spark, root, name).groupBy(*_keys(name)).agg(*(F.sum(c).alias(c) for c in _SUMS)).where("total_trips > 0")
    revenue = F.when(F.col("infinite") > 0, float("inf")).otherwise(F.col("revenue").cast("double"))
    return sums.select(*_keys(name), "total_trips", revenue.alias("total_revenue"))
