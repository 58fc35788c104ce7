"""Streaming jobs stop and restart without loading a file twice or skipping one."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import edge_trips
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_basic
from tripstar.operators.marts import daily_metrics
from tripstar.plans.incremental import upsert_by_key
from tripstar.streaming.daily_metrics import read_daily_metrics, stream_daily_metrics
from tripstar.streaming.file_ingest import ingest_new_files
from tripstar.streaming.upsert import read_latest, stream_upsert_redeliveries


def _drop_file(df, folder, name):
    tmp = os.path.join(folder, "..", f".staging-{name}")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_file_is_ingested_once(spark, work_dir):
    landing, target, ckpt = (os.path.join(work_dir, n) for n in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    trips = edge_trips(spark)
    _drop_file(trips.where("source_row_id <= 6"), landing, "yellow_tripdata_2022-01.parquet")
    ingest_new_files(spark, landing, target, ckpt)
    ingest_new_files(spark, landing, target, ckpt)
    assert spark.read.parquet(target).count() == 6
    _drop_file(trips.where("source_row_id > 6"), landing, "yellow_tripdata_2022-02.parquet")
    ingest_new_files(spark, landing, target, ckpt)
    _same(spark.read.parquet(target), clean_basic(trips))


def test_daily_metrics_stream_equals_batch(spark, work_dir):
    landing, target, ckpt = (os.path.join(work_dir, n) for n in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    trips = edge_trips(spark)
    # The second file holds a late row for an early day.
    _drop_file(trips.where("source_row_id not in (2, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18)"), landing, "a.parquet")
    stream_daily_metrics(spark, landing, target, ckpt)
    _drop_file(trips.where("source_row_id in (2, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18)"), landing, "b.parquet")
    stream_daily_metrics(spark, landing, target, ckpt)
    stream_daily_metrics(spark, landing, target, ckpt)
    _same(read_daily_metrics(spark, target), daily_metrics(clean_basic(trips)))


def test_streamed_merge_equals_batch_merge(spark, work_dir):
    landing, root, ckpt, initial = (os.path.join(work_dir, n) for n in ("landing", "versions", "ckpt", "initial"))
    os.makedirs(landing)
    edge_trips(spark, rows=list(range(1, 9))).write.parquet(initial)

    def fix(row_id, base_row, fare, day):
        return (
            edge_trips(spark, rows=[base_row])
            .withColumn("source_row_id", F.lit(row_id).cast("long"))
            .withColumn("fare_amount", F.lit(fare))
            .withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, day)).cast("timestamp_ntz"))
        )

    newer = fix(900, 7, 9.5, 10).unionByName(fix(903, 5, 31.0, 2))
    older = fix(901, 7, 8.5, 5).unionByName(fix(904, 2, 22.0, 1))
    # The newer correction arrives first; the older one must not overwrite it.
    _drop_file(newer, landing, "r1.parquet")
    stream_upsert_redeliveries(spark, landing, initial, root, ckpt)
    _drop_file(older, landing, "r2.parquet")
    stream_upsert_redeliveries(spark, landing, initial, root, ckpt)
    stream_upsert_redeliveries(spark, landing, initial, root, ckpt)
    got = read_latest(spark, root, initial)
    want = upsert_by_key(spark.read.parquet(initial), newer.unionByName(older))
    _same(got, want)
    assert {r.source_row_id for r in got.where(F.col("redelivered_at").isNotNull()).collect()} == {900, 903, 904}


def test_streamed_merge_rewrites_only_touched_months(spark, work_dir):
    from tripstar.streaming.upsert import month_sources

    landing, root, ckpt, initial = (os.path.join(work_dir, n) for n in ("landing", "versions", "ckpt", "initial"))
    os.makedirs(landing)
    edge_trips(spark, rows=list(range(1, 9))).write.parquet(initial)
    fix = (
        edge_trips(spark, rows=[6])
        .withColumn("source_row_id", F.lit(906).cast("long"))
        .withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    )
    _drop_file(fix, landing, "r1.parquet")
    stream_upsert_redeliveries(spark, landing, initial, root, ckpt)
    assert sorted(month_sources(spark, root)) == ["2022-02"]
    merged = read_latest(spark, root, initial)
    assert merged.count() == 8
    assert {r.source_row_id for r in merged.collect()} == {1, 2, 3, 4, 5, 7, 8, 906}


def test_compaction_keeps_the_merged_rows(spark, work_dir):
    from tripstar.streaming.upsert import compact

    landing, root, ckpt, initial = (os.path.join(work_dir, n) for n in ("landing", "versions", "ckpt", "initial"))
    os.makedirs(landing)
    edge_trips(spark, rows=list(range(1, 9))).write.parquet(initial)
    fix = (
        edge_trips(spark, rows=[2])
        .withColumn("source_row_id", F.lit(902).cast("long"))
        .withColumn("redelivered_at", F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    )
    _drop_file(fix, landing, "r1.parquet")
    stream_upsert_redeliveries(spark, landing, initial, root, ckpt)
    compacted = compact(spark, root, initial, os.path.join(work_dir, "initial-2"))
    _same(compacted, read_latest(spark, root, initial))
    assert compacted.count() == 8
