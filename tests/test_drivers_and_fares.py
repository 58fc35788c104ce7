"""Shifts, overlapping trips and fare quotes. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fixtures import edge_trips, trip_row

from tripstar.operators.drivers import driver_shifts, overlapping_driver_trips
from tripstar.operators.fares import learn_fares, quote_fares
from tripstar.schema import TRIPS_SCHEMA


def _trips(spark, *rows, fare=10.0):
    """Trips as (row id, driver, pickup, dropoff, pickup zone, total)."""
    made = [trip_row((i, 1, start, end, 1.0, 2.0, zone, 5, 1, fare, 0.0, total, driver)) for i, driver, start, end, zone, total in rows]
    return spark.createDataFrame(made, TRIPS_SCHEMA)


def _at(text):
    return dt.datetime.strptime(f"2022-{text}", "%Y-%m-%d %H:%M")


def test_shifts_cross_midnight_and_count_overlaps_once(spark):
    trips = _trips(
        spark,
        (1, 7, "01-01 20:00:00", "01-01 21:00:00", 1, 0.1),
        (2, 7, "01-01 20:30:00", "01-01 21:30:00", 1, 0.2),  # overlaps the first
        (3, 7, "01-01 23:00:00", "01-02 02:00:00", 1, 30.0),
        (4, 7, "01-02 01:00:00", "01-02 01:30:00", 1, 5.0),  # inside the third, on the next day
        (5, 7, "01-02 06:00:00", "01-02 07:00:00", 1, 10.0),  # exactly the break after the third
        (6, 7, "01-02 11:00:01", "01-02 12:00:01", 1, 20.0),  # a second more than the break
        (7, 7, "01-02 11:00:01", "01-02 12:00:01", 1, 20.0),  # re-sent copy
        (8, None, "01-02 11:00:00", "01-02 12:00:00", 1, 20.0),
        (9, 8, "01-02 11:00:00", "01-02 11:30:00", 1, 20.0),
    )
    got = {(r.driver_id, r.shift_start): r for r in driver_shifts(trips).collect()}
    assert len(got) == 3
    long = got[7, _at("01-01 20:00")]
    assert (long.shift_end, long.total_trips, long.total_revenue, long.occupied_minutes) == (_at("01-02 07:00"), 5, 45.3, 330.0)
    assert long.revenue_per_hour == 45.3 / 11
    short = got[7, _at("01-02 11:00").replace(second=1)]
    assert (short.total_trips, short.total_revenue, short.occupied_minutes, short.revenue_per_hour) == (2, 40.0, 60.0, 40.0)
    assert got[8, _at("01-02 11:00")].revenue_per_hour == 40.0
    assert driver_shifts(trips.limit(0)).count() == 0


def test_overlapping_trips_count_different_others(spark):
    trips = _trips(
        spark,
        (1, 7, "01-01 22:00:00", "01-02 03:00:00", 1, 1.0),
        (2, 7, "01-02 01:00:00", "01-02 02:00:00", 1, 1.0),
        (3, 7, "01-02 01:00:00", "01-02 02:00:00", 1, 1.0),  # copy of the second
        (4, 7, "01-02 01:00:00", "01-02 02:00:00", None, 1.0),  # another zone, so another trip
        (5, 7, "01-02 03:00:00", "01-02 04:00:00", 1, 1.0),  # starts as the first ends
        (6, 8, "01-02 01:00:00", "01-02 02:00:00", 1, 1.0),
    )
    got = sorted((r.source_row_id, r.overlapping_trips) for r in overlapping_driver_trips(trips).collect())
    assert got == [(1, 2), (2, 2), (3, 2), (4, 2)]


def test_quotes_lean_on_the_zone_where_a_pair_is_rare(spark):
    rows = [(i, 1, "01-02 08:00:00", "01-02 09:00:00", 1, 30.0) for i in range(300)]
    learned = _trips(spark, *rows, fare=30.0).union(_trips(spark, *[(i, 1, "01-02 08:00:00", "01-02 09:00:00", 2, 9.0) for i in range(500)], fare=10.0))
    new = _trips(spark, *[(k, 1, "02-02 08:00:00", "02-02 09:00:00", zone, 9.0) for k, zone in enumerate([1, 2, 3, None])], fare=1.0)
    got = {r.source_row_id: r.quoted_fare for r in quote_fares(new, learn_fares(learned)).collect()}
    # (300 * 30 + 100 * 10) / 400 = 25 for the zone, then (300 * 30 + 100 * 25) / 400 for the pair
    assert got == {0: 28.75, 1: 10.0, 2: 10.0, 3: 10.0}
    none = quote_fares(edge_trips(spark, rows=[1]), learn_fares(learned.limit(0))).collect()
    assert [r.quoted_fare for r in none] == [0.0]
