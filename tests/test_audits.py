"""Delivery audits, staging and reports against results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from fixtures import EDGE_ROWS, edge_trips, edge_zones, trip_row
from pyspark.sql import functions as F

from tripstar.operators import audit, cleaning, marts, star, zones
from tripstar.operators.cleaning import stg_trips, stg_yellow_trips
from tripstar.plans.restatement import restate_daily_metrics
from tripstar.plans.incremental import upsert_by_key
from tripstar.plans.trip_fact import merge_trip_fact
from tripstar.schema import RAW_TEXT_SCHEMA, TRIPS_SCHEMA

JANUARY, FEBRUARY = (f"yellow_tripdata_2022-{m}.parquet" for m in ("01", "02"))


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def _redelivered(trips, row_id, **changes):
    out = trips.withColumn("source_row_id", F.lit(row_id).cast("long")).withColumn("source_file", F.lit(FEBRUARY))
    out = out.withColumns({c: F.lit(v).cast(out.schema[c].dataType) for c, v in changes.items()})
    return out.withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))


def test_late_rows(spark):
    trips = edge_trips(spark, rows=[1, 6, 7, 16])  # all in January's file; one has no pickup time
    assert _rows(audit.late_arriving_trips(trips), "source_row_id", "months_off") == [(6, 1), (7, 1)]
    assert _rows(audit.late_rows_by_file(trips)) == [(JANUARY, 1, 2)]


def test_repeated_rows(spark):
    first, other = EDGE_ROWS[0], EDGE_ROWS[9]  # the other has a NaN distance
    made = [trip_row((n, *row[1:])) for n, row in ((5, first), (3, first), (4, other), (9, other), (7, EDGE_ROWS[1]))]
    made.append(trip_row((1, *first[1:]), source_file=FEBRUARY))
    assert _rows(audit.resent_trip_copies(spark.createDataFrame(made, TRIPS_SCHEMA))) == [(3, 2), (4, 2)]

    text = [[v if c == "VendorID" else None for c in RAW_TEXT_SCHEMA.names] for v in ("1", "1", "1 ", None, None, None)]
    found = audit.duplicate_raw_rows(spark.createDataFrame(text, RAW_TEXT_SCHEMA))
    assert _rows(found, "VendorID", "copies") == [("1", 2), (None, 3)]


def test_redeliveries(spark, work_dir):
    trips = edge_trips(spark, rows=[1, 2, 4, 8, 9])
    arrived = _redelivered(edge_trips(spark, rows=[1]), 101, fare_amount=11.0)
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[2]), 102))  # as it was
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[4]), 103, tip_amount=1.0, fare_amount=-1.0))  # tip was NULL; no valid fare
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[5]), 104))  # new
    changed = audit.changed_redelivered_trips(trips, arrived)
    assert _rows(changed, "redelivery_row_id", "trip_row_id", "old_fare", "new_fare", "old_tip", "new_tip") == [
        (101, 1, 10.0, 11.0, 2.0, 2.0), (103, 4, 10.0, -1.0, None, 1.0)
    ]
    assert _rows(audit.redelivery_kinds(trips, arrived), "kind", "n_rows") == [("correction", 2), ("new", 1), ("resend", 1)]

    merge_trip_fact(trips, None, f"{work_dir}/first")
    fact = merge_trip_fact(arrived, f"{work_dir}/first", f"{work_dir}/second")
    # Rows 1 and 2 are superseded, 9 has no distance, 4 and 8 stay; of the redelivered rows 103 is not valid.
    assert _rows(audit.reconcile_fact_load(trips, arrived, fact)) == [
        ("trip_redeliveries", FEBRUARY, 4, 1, 0, 3, 72.0), ("trips", JANUARY, 5, 1, 2, 2, 20.0)
    ]


def test_restated_days(spark, work_dir):
    trips = edge_trips(spark, rows=[1, 2, 4, 6, 16])
    arrived = _redelivered(edge_trips(spark, rows=[1]), 101, fare_amount=16.0)
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[4]), 102, trip_distance=0.0))  # leaves its day empty
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[16]), 103, fare_amount=7.0))  # no pickup time
    arrived = arrived.union(_redelivered(edge_trips(spark, rows=[9]), 104))  # new, but not clean
    marts.daily_metrics(cleaning.clean_basic(trips)).write.parquet(f"{work_dir}/old")
    merged = upsert_by_key(trips, arrived)
    report = restate_daily_metrics(spark.read.parquet(f"{work_dir}/old"), merged, arrived, f"{work_dir}/new")
    day = lambda month, n: dt.datetime(2022, month, n)
    assert _rows(report, "trip_date", "old_total_trips", "new_total_trips", "old_avg_fare_amount", "new_avg_fare_amount") == sorted(
        [(day(1, 2), 2, 2, 15.0, 18.0), (day(1, 3), 1, 0, 10.0, None), (day(2, 2), 0, 0, None, None), (None, 1, 1, 5.0, 7.0)], key=str
    )
    assert _rows(spark.read.parquet(f"{work_dir}/new")) == _rows(marts.daily_metrics(cleaning.clean_basic(merged)))


def test_rejected_rows(spark):
    trips = edge_trips(spark, rows=[1, 9, 10, 11, 14, 16, 18])
    counts = {r.rule: r.n_rows for r in cleaning.rejected_rule_counts(trips).collect()}
    assert counts == {
        "trip_distance": 2, "passenger_count": 1, "fare_amount": 1, "total_amount": 0, "pickup_present": 1, "dropoff_present": 0, "dropoff_after_pickup": 1
    }
    assert _rows(cleaning.rejected_rows_by_file(trips), "rule_set", "rejected_rows") == [("basic", 3), ("mart", 3), ("strict", 6)]


def test_zone_reports(spark):
    lookup = edge_zones(spark, extra=[(5, "South", None, None), (6, "South", None, None)])
    assert _rows(audit.shared_zone_names(lookup)) == [("Beta", 2)]
    assert _rows(star.load_zone_lookup(lookup)) == _rows(lookup)
    flows = zones.zone_pair_flows(stg_trips(edge_trips(spark, rows=[1, 2, 4, 7, 8])), lookup)
    # Zones 2 and 3 are both Beta; zone 9 is unknown; row 8 has no pickup zone.
    assert _rows(flows) == sorted([("Alpha", "Beta", 3, 48.0), (None, "Alpha", 1, 9.0)], key=str)


def test_staged_trips_keep_rows_without_a_date(spark):
    staged = stg_yellow_trips(edge_trips(spark, rows=[5, 16]))
    assert _rows(staged, "source_row_id", "trip_date", "fare_amount") == [(16, None, 5.0), (5, dt.datetime(2022, 1, 3), 30.0)]


def test_only_rows_with_a_repeated_hash_are_grouped_by_all_columns(spark):
    first, rows = edge_trips(spark, rows=[1]), None
    # Hashes skip NULLs, so the first two rows share theirs and are still no copies.
    for n, (extra, tax) in enumerate([(0.5, None), (None, 0.5), (float("nan"), 1.0), (float("nan"), 1.0), (0.0, 1.0), (-0.0, 1.0)], 1):
        row = first.withColumns({"source_row_id": F.lit(n).cast("long"), "extra": F.lit(extra).cast("double"), "mta_tax": F.lit(tax).cast("double")})
        rows = row if rows is None else rows.union(row)
    found = audit.resent_trip_copies(rows)
    assert _rows(found) == [(3, 2), (5, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [source_file") < plan.index("Join LeftSemi") < plan.index("Aggregate [_row_hash")
