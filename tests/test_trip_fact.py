"""The trip fact kept by trip key. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import edge_trips
from pyspark.sql import functions as F

from tripstar.plans.trip_fact import merge_trip_fact


def _redelivered(trips, row_id: int, day: int, **changes):
    out = trips.withColumn("source_row_id", F.lit(row_id).cast("long")).withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, day)).cast("timestamp_ntz"))
    return out.withColumns({c: F.lit(v) for c, v in changes.items()})


def _fares(fact):
    return sorted((r.source_row_id, r.fare_amount) for r in fact.collect())


def test_late_and_corrected_trips_appear_once(spark, work_dir):
    path = lambda n: os.path.join(work_dir, str(n))
    first = merge_trip_fact(edge_trips(spark, rows=[1, 2, 8, 9]), None, path(1))
    assert _fares(first) == [(1, 10.0), (2, 20.0), (8, 8.0)]

    arrived = _redelivered(edge_trips(spark, rows=[1]), 101, 1, fare_amount=11.0)
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[1]), 100, 2, fare_amount=12.0))  # newer, smaller id
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[2]), 102, 3, fare_amount=-1.0))  # not valid
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[8]), 103, 3, fare_amount=9.0))  # NULL zone in its key
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[4]), 104, 3))  # late: never delivered before
    want = [(2, 20.0), (100, 12.0), (103, 9.0), (104, 10.0)]
    assert _fares(merge_trip_fact(arrived, path(1), path(2))) == want
    assert _fares(merge_trip_fact(arrived, path(2), path(3))) == want
    assert _fares(merge_trip_fact(edge_trips(spark, rows=[1, 2, 8, 9]), path(3), path(4))) == want


def test_empty_fact_is_a_first_load(spark, work_dir):
    empty, full = os.path.join(work_dir, "empty"), os.path.join(work_dir, "full")
    assert merge_trip_fact(edge_trips(spark, rows=[9]), None, empty).count() == 0
    assert _fares(merge_trip_fact(edge_trips(spark, rows=[1]), empty, full)) == [(1, 10.0)]
