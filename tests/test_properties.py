"""Properties on generated trips: the rules equal a plain-Python reading of them, the rule sets
nest, numbering is exactly 1..N, and results do not depend on the partition count."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripstar.operators import cleaning, marts, star
from tripstar.schema import TRIP_COLUMNS, TRIPS_SCHEMA

# Generated values mix the awkward cases: NULL, NaN, zero, negatives and fractions.
_numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-2.0, -0.5, 0.0, 0.5, 1.0, 2.0, 9.0]))
_times = st.one_of(st.none(), st.integers(min_value=0, max_value=6).map(lambda h: dt.datetime(2023, 5, 1, h)))
_row = st.tuples(_numbers, _numbers, _numbers, _numbers, _times, _times, st.one_of(st.none(), st.sampled_from([1, 2, 6])))


def _frame(spark, rows):
    out = []
    for i, (dist, pax, fare, total, pu, do, vendor) in enumerate(rows):
        values = {c: None for c in TRIP_COLUMNS}
        values.update(
            trip_distance=dist, passenger_count=pax, fare_amount=fare, total_amount=total,
            tpep_pickup_datetime=pu, tpep_dropoff_datetime=do, VendorID=vendor, PULocationID=1, DOLocationID=2,
        )
        out.append((i, "yellow_tripdata_2023-05.parquet", *[values[c] for c in TRIP_COLUMNS]))
    return spark.createDataFrame(out, TRIPS_SCHEMA)


def _num(x, ok):
    return x is not None and not math.isnan(x) and ok(x)


def _strict(r):
    dist, pax, fare, total, pu, do, _ = r
    return (
        _num(dist, lambda v: v > 0) and _num(pax, lambda v: v >= 1) and _num(fare, lambda v: v >= 0)
        and _num(total, lambda v: v >= 0) and pu is not None and do is not None and do > pu
    )


def _basic(r):
    return _num(r[0], lambda v: v > 0) and _num(r[1], lambda v: v > 0)


def _mart(r):
    return _num(r[0], lambda v: v > 0) and _num(r[2], lambda v: v >= 0) and _num(r[1], lambda v: v >= 0)


def _ids(df):
    return sorted(r[0] for r in df.select("source_row_id").collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=25))
def test_rules_equal_their_plain_reading(spark, rows):
    trips = _frame(spark, rows)
    assert _ids(cleaning.clean_strict(trips)) == [i for i, r in enumerate(rows) if _strict(r)]
    assert _ids(cleaning.clean_basic(trips)) == [i for i, r in enumerate(rows) if _basic(r)]
    assert _ids(cleaning.clean_for_mart(trips)) == [i for i, r in enumerate(rows) if _mart(r)]
    rejected = set(_ids(cleaning.rejected_trips(trips)))
    assert rejected == {i for i, r in enumerate(rows) if not _strict(r)}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=30))
def test_fact_numbers_staging_exactly(spark, rows):
    stg = cleaning.stg_trips(_frame(spark, rows))
    ids = sorted(r.trip_id for r in star.fact_trips(stg).collect())
    assert ids == list(range(1, stg.count() + 1))


def test_results_do_not_depend_on_partition_count(spark):
    from compare import rows_of
    from conftest import data_dir

    from tripstar.plans import tables

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            mart = marts.mart_input(cleaning.clean_basic(tables.trips(spark, data_dir("sf0.001"))))
            summary = marts.daily_trip_summary(marts.summary_rows(mart))
            results.append(rows_of(summary.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
