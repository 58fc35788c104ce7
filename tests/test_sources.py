"""Sources and sinks: CSV round trips, landing folders with drift, month loads and reloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import edge_trips
from pyspark.sql import functions as F
from tripstar.schema import TRIPS_SCHEMA
from tripstar.sources.csv_exchange import csv_round_trip, load_csv, write_csv
from tripstar.sources.files import months_between, scan_directory, scan_month
from tripstar.sources.sinks import overwrite_months


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_awkward_values(spark, work_dir):
    # Made-up rows with commas, quotes, line breaks, spaces, non-ASCII text, NaN, -0.0 and microseconds.
    rows = [
        (1, 'a,"b"', 1.5, dt.datetime(2023, 1, 1, 0, 0, 0, 123456), "é ü 東京"),
        (2, "", float("nan"), None, " padded "),
        (3, None, -0.0, dt.datetime(2023, 1, 1), "two\nlines"),
        (4, "NaN", 1e-7, dt.datetime(2099, 12, 31, 23, 59, 59, 999999), None),
        (5, ",", 1.0e17, dt.datetime(2002, 1, 1, 1, 1, 1, 1), ""),
    ]
    df = spark.createDataFrame(rows, "id long, s string, x double, t timestamp_ntz, u string")
    back = csv_round_trip(df, os.path.join(work_dir, "csv"))
    assert back.schema == df.schema
    got = {r.id: r for r in back.collect()}
    assert got[1].s == 'a,"b"' and got[1].t == dt.datetime(2023, 1, 1, 0, 0, 0, 123456) and got[1].u == "é ü 東京"
    assert got[2].s == "" and got[2].t is None and got[2].x != got[2].x and got[2].u == " padded "
    assert got[3].s is None and str(got[3].x) == "-0.0" and got[3].u == "two\nlines"
    assert got[4].s == "NaN" and got[4].x == 1e-7 and got[4].u is None
    assert got[5].s == "," and got[5].x == 1.0e17 and got[5].u == ""


def test_large_csv_file_is_read_by_several_tasks(spark, work_dir):
    # Made-up rows that quote commas and quotes; the second table adds one value with a line break.
    rows = spark.range(20_000).coalesce(1).selectExpr("id", "concat('a,\"', id, '\" ') as s", "if(id % 3 = 0, null, if(id % 3 = 1, '', 'é')) as u")
    broken = rows.withColumn("u", F.when(F.col("id") == 7, "two\rlines").otherwise(F.col("u")))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        for name, df, split in (("single", rows, True), ("broken", broken, False)):
            back = csv_round_trip(df, os.path.join(work_dir, name))
            assert (back.select(F.spark_partition_id()).distinct().count() > 1) == split
            _same(back, df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("values", [["a", None, "", "  ", "b"], ["a", "b"], []])
def test_csv_of_one_column_keeps_blank_values(spark, work_dir, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    path = os.path.join(work_dir, "csv")
    write_csv(df, path)
    kept = [v for v in values if v is not None]  # a lone NULL is an empty line, which is no row
    assert sorted(r.s for r in load_csv(spark, path, ["s"]).collect()) == sorted(kept)


def test_csv_has_no_header(spark, work_dir):
    path = os.path.join(work_dir, "csv")
    write_csv(edge_trips(spark, rows=[1]), path)
    text = load_csv(spark, path, list(TRIPS_SCHEMA.names))
    assert text.count() == 1 and text.collect()[0].source_row_id == "1"


def _write_month(spark, df, folder, month):
    # One single-file month named like a delivery.
    tmp = os.path.join(folder, f".tmp-{month}")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"yellow_tripdata_{month}.parquet"))


def test_directory_skips_other_files_and_absorbs_type_drift(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    trips = edge_trips(spark, rows=[1, 2, 3])
    _write_month(spark, trips.where("source_row_id = 1"), landing, "2022-01")
    as_long = trips.where("source_row_id > 1").withColumn("passenger_count", F.col("passenger_count").cast("long"))
    _write_month(spark, as_long, landing, "2022-02")
    with open(os.path.join(landing, "notes.txt"), "w") as f:
        f.write("not a trip file")
    got = scan_directory(spark, landing)
    assert got.schema == TRIPS_SCHEMA
    _same(got, trips)


def test_month_selection_and_missing_month(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    trips = edge_trips(spark)
    _write_month(spark, trips.where("source_row_id <= 9"), landing, "2022-01")
    _write_month(spark, trips.where("source_row_id > 9"), landing, "2022-02")
    january = scan_month(spark, landing, "2022-01")
    assert january.select("source_month").distinct().collect()[0][0] == "2022-01"
    assert january.count() == 9
    with pytest.raises(FileNotFoundError):
        scan_month(spark, landing, "2022-03")
    assert months_between("2022-11", "2023-02") == ["2022-11", "2022-12", "2023-01", "2023-02"]


def test_months_are_written_without_a_sort(spark, work_dir):
    rows = spark.range(40, numPartitions=1).selectExpr("id", "concat('2022-0', id % 3 + 1) AS source_month")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert overwrite_months(rows, work_dir, ["2022-01", "2022-02", "2022-03"]) == {"2022-01": 14, "2022-02": 13, "2022-03": 13}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = next(p for i in reversed(range(runs.size())) if "CollectMetrics" in (p := runs.apply(i).physicalPlanDescription()))
    assert work_dir in plan and "Sort" not in plan


def test_month_file_with_other_stored_types_reads_into_the_declared_schema(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    os.makedirs(landing)
    trips = edge_trips(spark, rows=[1, 2, 3])
    as_long = trips.withColumn("passenger_count", F.col("passenger_count").cast("long")).withColumn("VendorID", F.col("VendorID").cast("int"))
    _write_month(spark, as_long, landing, "2022-05")
    got = scan_month(spark, landing, "2022-05")
    assert got.schema["passenger_count"].dataType.simpleString() == "double"
    assert got.schema["VendorID"].dataType.simpleString() == "bigint"
    _same(got.drop("source_month"), trips)
