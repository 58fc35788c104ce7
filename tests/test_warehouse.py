"""The warehouse build stores every model once, in dependency order, with consistent contents."""

from __future__ import annotations

import os

from fixtures import edge_trips, edge_zones
from pyspark.sql import functions as F

from tripstar.plans.warehouse import BUILD_ORDER, build_warehouse


def test_build_stores_every_model(spark, work_dir):
    root = os.path.join(work_dir, "wh")
    summary = {r.model: (r.position, r.rows) for r in build_warehouse(edge_trips(spark), edge_zones(spark), root).collect()}
    assert [m for m, _ in sorted(summary.items(), key=lambda kv: kv[1][0])] == BUILD_ORDER
    assert summary["stg_trips"][1] == 8
    assert summary["fact_trips"][1] == 8
    assert summary["dim_time"][1] == 15
    assert summary["yellow_trips_clean"][1] == 14
    assert summary["quality_report"][1] == 10
    for model in BUILD_ORDER:
        assert os.path.isdir(os.path.join(root, model))
    fact = spark.read.parquet(os.path.join(root, "fact_trips"))
    dim_time = spark.read.parquet(os.path.join(root, "dim_time"))
    # Every fact time key is found in the stored time dimension.
    orphans = fact.join(dim_time, fact["pickup_time_id"] == dim_time["time_id"], "left_anti")
    assert orphans.count() == 0
    report = spark.read.parquet(os.path.join(root, "quality_report"))
    # The five failures of the valid rows, plus the clean table's trip without a pickup time.
    failing = {(r.table_name, r.column_name, r.check_name) for r in report.where(~F.col("passed")).collect()}
    assert len(failing) == 6 and ("yellow_trips_clean", "tpep_pickup_datetime", "not_null") in failing
