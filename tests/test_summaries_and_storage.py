"""Stored summaries against exact results, quiet zones from a stream, and the share of files a selection opens."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import duck_connection, rows_of
from conftest import data_dir
from fixtures import edge_trips
from pyspark.sql import functions as F

from tripstar.functions.columns import hour_start
from tripstar.operators.cleaning import clean_strict
from tripstar.operators.demand import forecast_zone_demand
from tripstar.operators.driver_counts import active_drivers, daily_drivers, drivers_between
from tripstar.operators.value_drift import delivery_drift, summarize_values
from tripstar.plans import clustered_fact, reference_sql, tables
from tripstar.streaming.quiet_zones import read_quiet_zones, stream_quiet_zones


def test_drivers_of_any_span(spark):
    r = random.Random(1)
    start = dt.datetime(2022, 1, 1)
    rows = [(start + dt.timedelta(days=r.choice([0, 1, 2, 9, 40]), seconds=r.randrange(86400)), r.randrange(60_000)) for _ in range(100_000)]
    base = edge_trips(spark, rows=[1]).drop("tpep_pickup_datetime", "tpep_dropoff_datetime", "driver_id")
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, driver_id long").join(F.broadcast(base))
    daily = daily_drivers(trips.withColumn("tpep_dropoff_datetime", F.col("tpep_pickup_datetime") + F.expr("interval 9 minutes")))
    drivers = defaultdict(set)
    for time, driver in rows:
        drivers[time.date()].add(driver)
    exact = lambda first, last: len(set().union(*(d for day, d in drivers.items() if first <= day <= last)))
    close = lambda got, first, last: abs(got - exact(first, last)) <= 0.02 * exact(first, last)
    found = active_drivers(daily).collect()
    assert {x.trip_date for x in found} == set(drivers)
    for x in found:
        assert all(close(x[f"drivers_{n}d"], x.trip_date - dt.timedelta(days=n - 1), x.trip_date) for n in (1, 7, 30))
    assert close(drivers_between(daily, dt.date(2022, 1, 2), dt.date(2022, 2, 20)), dt.date(2022, 1, 2), dt.date(2022, 2, 20))
    assert drivers_between(daily, dt.date(2021, 1, 1), dt.date(2021, 1, 2)) == 0


def test_drift_against_all_values(spark):
    r = np.random.default_rng(5)
    files = {"a": r.normal(10, 3, 30_000), "b": r.normal(10, 3, 20_000), "c": np.full(9_000, 52.0), "d": np.array([]), "e": r.choice([5.0, 7.5], 11_000)}
    rows = [(name, float(v)) for name, values in files.items() for v in values] + [("d", None), ("d", float("nan")), ("a", None)]
    trips = spark.createDataFrame(rows, "source_file string, fare_amount double")
    found = {x.source_file: x for x in delivery_drift(summarize_values(trips, ("fare_amount",))).collect()}
    assert found["a"].drift is None and found["d"].drift is None and found["d"].median is None
    before = np.array([])
    for name, values in files.items():
        assert found[name].value_count == len(values)
        if len(values):
            assert (values < found[name].median).mean() <= 0.505 and (values > found[name].median).mean() <= 0.505
        if len(values) and len(before):
            at = np.concatenate([values, before])
            share = lambda side: np.searchsorted(np.sort(side), at, "right") / len(side)
            assert abs(found[name].drift - np.abs(share(values) - share(before)).max()) <= 0.005
        before = np.concatenate([before, values])


def test_quiet_zones_for_any_order_of_files(spark, work_dir):
    folder = data_dir("sf0.001")
    want = rows_of(duck_connection(folder).sql(reference_sql.load("quiet_zones")).fetchall())
    assert want
    trips = tables.trips(spark, folder)
    for order in ("asc", "desc"):
        landing, target, checkpoint = (f"{work_dir}/{order}-{n}" for n in ("landing", "periods", "checkpoint"))
        early = (F.col("source_file") < "yellow_tripdata_2023-06") == (order == "asc")
        for half in (early, ~early):  # the stream stops and starts again between the two halves
            trips.where(half).repartition(2, "source_file").write.mode("append").parquet(landing)
            stream_quiet_zones(spark, landing, target, checkpoint, files_per_batch=1)
        assert rows_of(read_quiet_zones(spark, target).collect()) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_month_before(spark, scale):
    trips, zones = tables.trips(spark, data_dir(scale)), tables.zones(spark, data_dir(scale))
    last = F.col("source_file") == "yellow_tripdata_2023-12.parquet"
    valid = clean_strict(trips).where("PULocationID is not null").select("PULocationID", hour_start("tpep_pickup_datetime").alias("hour"), last.alias("last")).collect()
    actual, before = (Counter((x.PULocationID, x.hour) for x in valid if x.last == wanted) for wanted in (True, False))
    found = forecast_zone_demand(trips, zones).collect()
    assert len(found) == len({(x.location_id, x.hour_start) for x in found}) == 265 * 24 * 31
    error = lambda guess: np.mean([(guess(x) - actual[x.location_id, x.hour_start]) ** 2 for x in found])
    assert error(lambda x: x.expected_trips) <= 0.6 * error(lambda x: before[x.location_id, x.hour_start - dt.timedelta(days=35)])
    # what the last file holds changes nothing
    changed = forecast_zone_demand(trips.where(~last | (F.col("source_row_id") % 50 == 0)), zones)
    assert rows_of(changed.collect()) == rows_of(found)


def test_selections_open_few_files(spark, work_dir):
    trips = tables.trips(spark, data_dir("sf0.01"))
    clustered_fact.store_clustered_fact(trips, work_dir, files=120)
    rows = clustered_fact.read_clustered_fact(spark, work_dir).select("source_row_id", "pickup_loc_id", F.to_date("pickup_time").alias("day")).collect()
    index = spark.read.parquet(f"{work_dir}/index").collect()
    assert len(index) >= 100 and sum(x.rows for x in index) == len(rows)

    zones = {x.pickup_loc_id for x in rows if x.pickup_loc_id is not None}
    weeks = {x.day - dt.timedelta(days=x.day.weekday()) for x in rows}
    in_zone = {z: {x.file for x in index if x.min_pickup_loc_id is not None and x.min_pickup_loc_id <= z <= x.max_pickup_loc_id} for z in zones}
    in_week = {w: {x.file for x in index if x.min_pickup_time.date() <= w + dt.timedelta(days=6) and x.max_pickup_time.date() >= w} for w in weeks}
    share = lambda found: np.mean([len(f) for f in found]) / len(index)
    shares = share(in_zone.values()), share(in_week.values()), share([a & b for a in in_zone.values() for b in in_week.values()])
    assert shares[0] <= 0.4 and shares[1] <= 0.4 and shares[2] <= 0.1, shares

    week = dt.date(2023, 3, 6), dt.date(2023, 3, 12)
    assert set(clustered_fact.files_to_open(spark, work_dir, 132, week)) == in_zone[132] & in_week[week[0]]
    for zone, days in ((132, week), (132, None), (None, week), (-5, None)):
        found = clustered_fact.read_clustered_fact(spark, work_dir, zone, days)
        want = sorted(x.source_row_id for x in rows if (zone is None or x.pickup_loc_id == zone) and (days is None or days[0] <= x.day <= days[1]))
        assert sorted(x.source_row_id for x in found.collect()) == want
