"""High-water-mark appends and merges by trip key."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import edge_trips
from pyspark.sql import functions as F

from tripstar.plans.incremental import append_incremental, grow_fact_trips, merge_into_copy, upsert_by_key

VALID = list(range(1, 9))


def test_fact_grows_by_high_water_mark(spark, work_dir):
    target = os.path.join(work_dir, "fact")
    grow_fact_trips(edge_trips(spark, rows=[1, 2, 3, 4, 5]), target)
    assert spark.read.parquet(target).count() == 5
    grow_fact_trips(edge_trips(spark, rows=VALID), target)
    assert spark.read.parquet(target).count() == 8
    grow_fact_trips(edge_trips(spark, rows=VALID), target)
    assert spark.read.parquet(target).count() == 8


def test_empty_target_is_a_first_run(spark, work_dir):
    target = os.path.join(work_dir, "fact")
    empty = spark.createDataFrame([], "trip_id long")
    empty.write.parquet(target)
    append_incremental(spark.range(1, 4).withColumnRenamed("id", "trip_id"), target, "trip_id")
    assert spark.read.parquet(target).count() == 3


def test_empty_target_folder_is_a_first_run(spark, work_dir):
    target = os.path.join(work_dir, "fact")
    os.makedirs(target)
    grow_fact_trips(edge_trips(spark, rows=VALID), target)
    assert spark.read.parquet(target).count() == 8


def test_late_trip_shifts_numbering(spark, work_dir):
    # The documented limit of the high-water rule: a late trip is missed, the newest loaded twice.
    target = os.path.join(work_dir, "fact")
    grow_fact_trips(edge_trips(spark, rows=[2, 3, 4, 5, 6, 7, 8]), target)
    grow_fact_trips(edge_trips(spark, rows=VALID), target)
    fact = spark.read.parquet(target)
    assert fact.count() == 8
    first_pickup = dt.datetime(2022, 1, 2, 8, 0)
    assert fact.where(F.col("pickup_time_id") == F.lit(first_pickup)).count() == 0
    assert fact.groupBy("pickup_time_id", "dropoff_time_id").count().where("count = 2").count() == 1


def test_merge_replaces_corrected_trips(spark, work_dir):
    current = os.path.join(work_dir, "trips")
    edge_trips(spark, rows=VALID).write.parquet(current)
    fix = edge_trips(spark, rows=[2]).withColumn("fare_amount", F.lit(21.0)).withColumn("source_row_id", F.lit(102).cast("long"))
    fix = fix.withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    merged = merge_into_copy(spark, current, fix, os.path.join(work_dir, "trips-1"))
    assert merged.count() == 8
    row = merged.where("source_row_id = 102").collect()[0]
    assert row.fare_amount == 21.0 and row.redelivered_at == dt.datetime(2022, 3, 1)
    assert merged.where("source_row_id = 2").count() == 0
    again = merge_into_copy(spark, os.path.join(work_dir, "trips-1"), fix, os.path.join(work_dir, "trips-2"))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_newest_redelivery_wins_across_merges(spark):
    base = edge_trips(spark, rows=[1, 7])
    def fix(row_id, fare, day):
        return (
            edge_trips(spark, rows=[7])
            .withColumn("source_row_id", F.lit(row_id).cast("long"))
            .withColumn("fare_amount", F.lit(fare))
            .withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, day)).cast("timestamp_ntz"))
        )
    newer, older, tie_high = fix(900, 9.5, 10), fix(901, 8.5, 5), fix(902, 7.5, 10)
    step1 = upsert_by_key(base, newer)
    step2 = upsert_by_key(step1, older)
    got = {r.source_row_id: r.fare_amount for r in step2.collect()}
    assert got == {1: 10.0, 900: 9.5}
    step3 = upsert_by_key(step2, tie_high)
    assert {r.source_row_id for r in step3.collect()} == {1, 902}


def test_new_trip_is_inserted_and_key_duplicates_stay(spark):
    base = edge_trips(spark, rows=[1, 3]).unionByName(edge_trips(spark, rows=[1])).withColumn("source_row_id", F.monotonically_increasing_id())
    new = edge_trips(spark, rows=[5]).withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    merged = upsert_by_key(base, new)
    assert merged.count() == 4
    assert merged.where(F.col("redelivered_at").isNotNull()).count() == 1


def test_month_local_merge_equals_full_merge(spark, work_dir):
    from tripstar.plans.incremental import merge_months, month_sources, read_merged

    initial = os.path.join(work_dir, "trips")
    edge_trips(spark).write.parquet(initial)
    fix = edge_trips(spark, rows=[2, 16]).withColumn("fare_amount", F.lit(99.0))
    fix = fix.withColumn("source_row_id", F.col("source_row_id") + 1000).withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    root = os.path.join(work_dir, "merged")
    merge_months(spark, fix, 0, initial, root)
    # Row 2 is a January pickup, row 16 has no pickup time: only those two months are rewritten.
    assert sorted(month_sources(spark, root)) == ["2022-01", "none"]
    got = read_merged(spark, root, initial)
    want = upsert_by_key(spark.read.parquet(initial), fix)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    merge_months(spark, fix, 1, initial, root)
    again = read_merged(spark, root, initial)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
