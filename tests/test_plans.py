"""Physical plans: no Python UDF, filters reach the scan, no single-task window over trips."""

from __future__ import annotations

import pytest
from conftest import data_dir

from tripstar.plans import queries

ALL = [
    "clean_strict", "daily_metrics", "daily_trip_summary", "trip_features", "top_tip_per_day",
    "rolling_7d_revenue_by_zone", "driver_ranking_by_zone", "peak_hour_by_zone", "changed_redelivered_trips",
    "quality_report", "resent_trip_copies", "previous_fare", "vendor_trip_sequence", "daily_fare_rank",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL)
def test_no_python_udf(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


@pytest.mark.parametrize("name", ["clean_strict", "daily_metrics", "zone_driver_revenue"])
def test_cleaning_rules_reach_the_scan(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(trip_distance), GreaterThan(trip_distance,0.0)" in text


def test_projection_is_pruned(spark):
    text = plan_text(queries.trips_by_payment_type(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<passenger_count:double,trip_distance:double,payment_type:bigint>" in text


@pytest.mark.parametrize("name", ["vendor_trip_sequence", "previous_fare", "trip_features"])
def test_vendor_order_is_not_a_vendor_window(spark, name):
    # A naive plan would sort each vendor's trips in one task: Window [row_number()/lag ... vendor].
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "row_number()" not in text
    assert "lag(" not in text or "_seq_part" in text


def test_fact_numbering_uses_no_global_window(spark):
    from tripstar.operators.cleaning import stg_trips
    from tripstar.operators.star import fact_trips
    from tripstar.plans.tables import trips

    text = plan_text(fact_trips(stg_trips(trips(spark, data_dir("sf0.001")))))
    assert "row_number()" not in text


def test_top_tip_keeps_one_row_per_task_and_day_before_shuffle(spark):
    text = plan_text(queries.top_tip_per_day(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_lookup_is_broadcast(spark):
    text = plan_text(queries.zone_driver_revenue(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_previous_fare_window_reuses_the_stored_layout(spark):
    text = plan_text(queries.previous_fare(spark, data_dir("sf0.001")))
    assert "Bucketed: true" in text
    assert "Exchange hashpartitioning(_seq_part" not in text
