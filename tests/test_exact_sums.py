"""Exact sums and means, and reports whose results are worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import edge_trips

from tripstar.functions.columns import exact_mean, exact_sum
from tripstar.operators import cleaning, marts, quality, reports


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([0.00123], 0.00123, 0.00123),
        ([0.000001, 0.000002, None], 0.000003, 0.0000015),
        ([1e15, 0.25, 0.5], 1e15 + 0.75, (1e15 + 0.75) / 3),
        ([1e15, 0.1, -1e15], 0.1, 0.1 / 3),
        ([0.1] * 10, 1.0, 0.1),
        ([1e300, 1.0], 1e300, 5e299),
        ([float("inf"), 1.0], float("inf"), float("inf")),
        ([None], None, None),
    ],
)
def test_exact_sum_and_mean(spark, values, total, mean):
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert tuple(rows.agg(exact_sum("x"), exact_mean("x")).first()) == (total, mean)


def test_daily_metrics(spark):
    got = [tuple(r) for r in marts.daily_metrics(edge_trips(spark, rows=[1, 2, 3, 4, 16])).collect()]
    day = lambda d: dt.datetime(2022, 1, d)
    assert got == [(day(2), 3, 11 / 3, 50 / 3), (day(3), 1, 2.0, 10.0), (None, 1, 1.0, 5.0)]


def test_payment_types_and_hours(spark):
    trips = edge_trips(spark, rows=[1, 2, 3, 4, 6])
    assert [tuple(r) for r in reports.trips_by_payment_type(trips).collect()][0] == (1, 3)
    hours = {r[0]: r[1] for r in reports.hourly_avg_distance(trips).collect()}
    assert hours[dt.datetime(2022, 1, 2, 9)] == 4.5 and len(hours) == 4


def test_days_of_each_trip(spark):
    rows = [r.asDict() for r in cleaning.trip_days(edge_trips(spark, rows=[5])).collect()]
    assert len(rows) == 1 and {dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 4)} <= set(rows[0].values())


def test_checks_of_one_column(spark):
    trips = edge_trips(spark, rows=[1, 6, 7])
    assert [r.source_row_id for r in quality.check_not_null(trips, "VendorID").collect()] == [7]
    assert [tuple(r) for r in quality.check_accepted_values(trips, "VendorID", [1, 2]).collect()] == [(6, 1)]


def test_numbering_leaves_no_table(spark):
    before = {t.name for t in spark.catalog.listTables()}
    previous = {r.source_row_id: r.prev_fare_amount for r in marts.previous_fare(edge_trips(spark, rows=[1, 2, 3, 4, 5])).collect()}
    assert previous == {1: None, 2: 10.0, 4: 20.0, 3: None, 5: 20.0}
    assert {t.name for t in spark.catalog.listTables()} == before
