"""The input tables of a tables folder, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.schema import RAW_TEXT_SCHEMA
from tripstar.sources.files import read_redeliveries, read_trips, read_zones, scan_parquet, table_path


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "trips"))


def redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_redeliveries(spark, table_path(tables_dir, "trip_redeliveries"))


def raw_trip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, "raw_trip_text"), RAW_TEXT_SCHEMA)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, table_path(tables_dir, "taxi_zones"))
