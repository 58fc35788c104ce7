"""Delivered files as vendors send them: other spellings, extra columns, no row ids, late arrivals."""

import os
import time

import pytest
from pyspark.sql import functions as F
from tripstar.schema import REDELIVERIES_SCHEMA, TRIPS_SCHEMA
from tripstar.streaming.daily_metrics import read_daily_metrics, stream_daily_metrics
from tripstar.streaming.file_ingest import ingest_new_files
from tripstar.streaming.upsert import read_latest, stream_upsert_redeliveries


def write_file(spark, folder, name, rows, schema=TRIPS_SCHEMA, columns=()):
    """One made-up delivery; every row is a valid trip that differs in its distance."""
    times = {"tpep_pickup_datetime": "2022-01-02 08:00:00", "tpep_dropoff_datetime": "2022-01-02 08:10:00"}
    fixed = {"passenger_count": 1, "fare_amount": 5, "total_amount": 6, "VendorID": 1, "PULocationID": 1, "DOLocationID": 2} | times
    value = lambda f: F.col("id") if f.name in ("trip_distance", "source_row_id") else F.lit(fixed.get(f.name))
    df = spark.range(rows[0], rows[1]).coalesce(1).select("id", *[value(f).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = df.withColumn("source_file", F.lit(name))
    if "redelivered_at" in df.columns:
        df = df.withColumn("redelivered_at", F.lit("2022-03-01 00:00:00").cast("timestamp_ntz"))
    df.select(*(columns or schema.names)).write.parquet(f"{folder}-{name}")
    part = next(p for p in os.listdir(f"{folder}-{name}") if p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}-{name}/{part}", f"{folder}/{name}")


@pytest.mark.parametrize("kind", ["append", "metrics", "merge"])
def test_streams_read_a_late_file_with_an_old_date(spark, work_dir, kind):
    folder, target, checkpoint = f"{work_dir}/landing", f"{work_dir}/out", f"{work_dir}/progress"
    schema = REDELIVERIES_SCHEMA if kind == "merge" else TRIPS_SCHEMA
    initial = f"{work_dir}/initial"
    spark.createDataFrame([], TRIPS_SCHEMA).write.parquet(initial)
    for name, rows, days in (("a.parquet", (1, 5), 0), ("b.parquet", (5, 9), 10)):
        write_file(spark, folder, name, rows, schema)
        os.utime(f"{folder}/{name}", (time.time() - days * 86400,) * 2)
        if kind == "append":
            ingest_new_files(spark, folder, target, checkpoint)
        elif kind == "metrics":
            stream_daily_metrics(spark, folder, target, checkpoint)
        else:
            stream_upsert_redeliveries(spark, folder, initial, target, checkpoint)
    if kind == "append":
        assert spark.read.parquet(target).count() == 8
    elif kind == "metrics":
        assert [x[1] for x in read_daily_metrics(spark, target).collect()] == [8]
    else:  # all made-up rows share one trip key, so the merged table holds the last one
        assert [x.source_row_id for x in read_latest(spark, target, initial).collect()] == [8]
