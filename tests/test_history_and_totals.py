"""Trip history, near copies and maintained totals. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from compare import rows_of
from conftest import data_dir
from fixtures import counted, edge_trips, edge_zones
from pyspark.sql import functions as F

from tripstar.operators.near_copies import near_trip_copies
from tripstar.plans import tables
from tripstar.plans.incremental import month_sources, read_merged, upsert_by_key
from tripstar.plans.trip_history import add_versions, load_versions, read_history, revenue_as_known, start_history, trips_as_of
from tripstar.plans.zone_totals import TOTALS, merge_with_totals, read_zone_totals, store_zone_totals


def _redelivered(spark, *changes):
    """Rows of the edge trips sent again, as (row, new row id, day of March, fare)."""
    parts = [
        edge_trips(spark, rows=[row]).withColumns({"source_row_id": F.lit(i).cast("long"), "fare_amount": F.lit(fare), "total_amount": F.lit(fare), "redelivered_at": F.lit(dt.datetime(2022, 3, day)).cast("timestamp_ntz")})
        for row, i, day, fare in changes
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_history_is_the_same_for_any_order_of_loads(spark, work_dir):
    trips = edge_trips(spark, rows=[1, 2, 8, 16])
    sent = [(1, 101, 2, 11.0), (1, 102, 5, 12.0), (1, 103, 5, 13.0), (8, 104, 3, 9.0), (16, 105, 4, 6.0), (4, 106, 3, 10.0)]
    histories = []
    for k, loads in enumerate([[sent], [sent[3:], sent[:3]], [[sent[1]], [sent[2], sent[5]], sent]]):
        started, root = f"{work_dir}/start{k}", f"{work_dir}/history{k}"
        start_history(trips, started)
        for number, load in enumerate(loads):
            load_versions(spark, _redelivered(spark, *load), number, started, root)
        histories.append(read_history(spark, started, root))
    first = rows_of(histories[0].collect())
    assert sum(first.values()) == 9 and all(rows_of(h.collect()) == first for h in histories[1:])
    spans = {r.source_row_id: (r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in histories[0].collect()}
    assert spans == {1: (None, 2), 2: (None, None), 8: (None, 3), 16: (None, 4), 101: (2, 5), 103: (5, None), 104: (3, None), 105: (4, None), 106: (3, None)}


def test_past_tables_equal_merges_up_to_that_moment(spark, work_dir):
    folder = data_dir("sf0.001")
    trips, redelivered = tables.trips(spark, folder), tables.redeliveries(spark, folder)
    start_history(trips, f"{work_dir}/start")
    load_versions(spark, redelivered, 0, f"{work_dir}/start", f"{work_dir}/history")
    history = read_history(spark, f"{work_dir}/start", f"{work_dir}/history")
    for moment in (dt.datetime(2022, 1, 1), dt.datetime(2023, 6, 20, 12), dt.datetime(2030, 1, 1)):
        merged = upsert_by_key(trips, redelivered.where(F.col("redelivered_at") <= F.lit(moment).cast("timestamp_ntz")))
        assert rows_of(trips_as_of(history, moment).collect()) == rows_of(merged.drop("redelivered_at").collect())


def test_a_load_reads_the_history_once_for_each_kind_of_row(spark, work_dir):
    sent = [(1, 101, 2, 11.0), (1, 102, 5, 12.0), (16, 103, 4, 6.0)]
    start_history(edge_trips(spark, rows=[1, 2, 16]), f"{work_dir}/start")
    load_versions(spark, _redelivered(spark, *sent[1:]), 0, f"{work_dir}/start", f"{work_dir}/history")
    history, seen = read_history(spark, f"{work_dir}/start", f"{work_dir}/history").withColumnRenamed("valid_from", "redelivered_at"), spark.sparkContext.accumulator(0)
    found = add_versions(counted(history, seen), _redelivered(spark, sent[0])).collect()
    assert seen.value == 2 * history.count()
    # an older redelivery that comes later ends the delivered trip earlier, and itself at the newer one; a pickup time is missing in row 16
    spans = {r.source_row_id: (r.redelivered_at and r.redelivered_at.day, r.valid_to and r.valid_to.day) for r in found}
    assert spans == {1: (None, 2), 2: (None, None), 16: (None, 4), 101: (2, 5), 102: (5, None), 103: (4, None)}


def test_a_history_started_with_version_times_can_be_continued(spark, work_dir):
    trips, never = edge_trips(spark, rows=[1, 2, 16]), F.lit(None).cast("timestamp_ntz")
    start_history(trips, f"{work_dir}/start0")
    trips.withColumns({"redelivered_at": never, "valid_to": never}).write.parquet(f"{work_dir}/start1")
    found = []
    for k in (0, 1):
        for number, load in enumerate([(1, 101, 5, 11.0), (1, 102, 2, 12.0)]):
            load_versions(spark, _redelivered(spark, load), number, f"{work_dir}/start{k}", f"{work_dir}/history{k}")
        found.append(rows_of(read_history(spark, f"{work_dir}/start{k}", f"{work_dir}/history{k}").collect()))
    assert found[0] == found[1] and sum(found[0].values()) == 5


def test_figures_as_known_take_one_pass_over_the_history(spark, work_dir):
    never, name = F.lit(None).cast("timestamp_ntz"), "yellow_tripdata_2022-{}.parquet".format
    # a file whose only trip is invalid, one whose name has no month, and one that is only known from a redelivery
    trips = edge_trips(spark, rows=[1, 2]).unionByName(edge_trips(spark, rows=[9]).withColumn("source_file", F.lit(name("02")))).unionByName(edge_trips(spark, rows=[3]).withColumn("source_file", F.lit("extra.parquet")))
    start_history(trips, f"{work_dir}/start")
    sent = _redelivered(spark, (1, 101, 2, 11.0), (2, 102, 3, -1.0)).unionByName(_redelivered(spark, (4, 103, 3, 5.0)).withColumn("source_file", F.lit(name("03"))))
    load_versions(spark, sent, 0, f"{work_dir}/start", f"{work_dir}/history")
    history, seen = read_history(spark, f"{work_dir}/start", f"{work_dir}/history"), spark.sparkContext.accumulator(0)
    found = {(r.source_file, r.as_of.month): (r.total_trips, r.total_revenue) for r in revenue_as_known(counted(history, seen)).collect()}
    assert seen.value == history.count() == 7
    assert found == {(name("01"), 2): (2, 36.0), (name("01"), 3): (2, 36.0), (name("01"), 4): (1, 11.0), (name("02"), 3): (0, 0.0), (name("02"), 4): (0, 0.0)}
    unchanged = trips.withColumns({"valid_from": never, "valid_to": never})
    assert revenue_as_known(unchanged).isEmpty() and revenue_as_known(unchanged.limit(0)).isEmpty()


def test_near_copies_in_a_busy_minute(spark):
    r = random.Random(2)
    start = dt.datetime(1969, 12, 31, 23, 59)
    base = edge_trips(spark, rows=[1]).drop("source_row_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID", "total_amount")
    rows = [(i, start + dt.timedelta(seconds=r.randrange(240)), start + dt.timedelta(seconds=600 + r.randrange(240), microseconds=r.choice([0, 1])), r.choice([None, 1]), r.choice([None, 1.0, float("nan")])) for i in range(150)]
    rows += [(900, None, start, 1, 1.0), (901, None, start, 1, 1.0)]
    times = spark.createDataFrame(rows, "source_row_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, VendorID long, total_amount double")
    found = near_trip_copies(times.join(base))
    want = {
        (a[0], b[0], abs((a[1] - b[1]).total_seconds()), abs((a[2] - b[2]).total_seconds()), str(a[4]) == str(b[4]))
        for a in rows for b in rows
        if a[0] < b[0] < 900 and a[3] == b[3] and abs(a[1] - b[1]) <= dt.timedelta(seconds=60) and abs(a[2] - b[2]) <= dt.timedelta(seconds=60)
    }
    got = [tuple(x) for x in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_totals_follow_corrections(spark, work_dir):
    zones, initial = edge_zones(spark), f"{work_dir}/trips"
    edge_trips(spark).write.parquet(initial)
    # a changed fare, a trip made invalid, a trip never sent before, one of an unknown zone, and an endless amount
    sent = [(1, 101, 2, 11.5), (6, 102, 2, -1.0), (7, 103, 3, 9.5), (5, 104, 3, float("inf")), (5, 105, 4, 7.0), (1, 106, 4, 11.5)]
    results = []
    for k, loads in enumerate([[sent], [sent[3:], sent[:3], sent]]):
        merged, totals = f"{work_dir}/merged{k}", f"{work_dir}/totals{k}"
        store_zone_totals(spark.read.parquet(initial), zones, totals)
        for version, load in enumerate(loads, 1):
            merge_with_totals(spark, _redelivered(spark, *load), zones, version, initial, merged, totals)
        now = read_merged(spark, merged, initial)
        store_zone_totals(now, zones, f"{work_dir}/full{k}")
        for name in ("daily", "drivers", "hours"):
            found = rows_of(read_zone_totals(spark, totals, name).collect())
            assert found == rows_of(read_zone_totals(spark, f"{work_dir}/full{k}", name).collect())
            results.append((name, found))
    assert results[:3] == results[3:]
    # the last load of the second run repeats rows merged before, so no month has a version of it
    assert not any("v000000000003" in path for path in month_sources(spark, f"{totals}/daily").values())


def test_first_totals_take_one_pass_over_the_trips_each(spark, work_dir):
    trips, seen = edge_trips(spark), spark.sparkContext.accumulator(0)
    store_zone_totals(counted(trips, seen), edge_zones(spark, extra=[(2, "North", None, "Yellow")]), f"{work_dir}/totals")
    assert seen.value == len(TOTALS) * trips.count()
    # Location 2 has two lookup rows, one without a zone name, and location 9 has none; the trip without a location counts nowhere.
    found = {(r.date.isoformat(), r.zone): (r.total_trips, r.total_revenue) for r in read_zone_totals(spark, f"{work_dir}/totals").collect()}
    assert found == {
        ("2022-01-02", "Alpha"): (2, 36.0), ("2022-01-02", "Beta"): (1, 24.0), ("2022-01-02", None): (1, 24.0), ("2022-01-03", "Alpha"): (1, 12.0),
        ("2022-01-03", "Beta"): (1, 36.0), ("2022-02-01", "Alpha"): (1, 0.0), ("2022-02-01", None): (1, 9.0),
    }


def test_totals_without_any_valid_trip_are_empty(spark, work_dir):
    store_zone_totals(edge_trips(spark, rows=[9, 16]), edge_zones(spark), f"{work_dir}/totals")
    assert all(read_zone_totals(spark, f"{work_dir}/totals", name).isEmpty() for name in TOTALS)
