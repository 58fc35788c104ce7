"""Parquet sources: single files, landing folders of monthly files, and named tables.

A landing folder holds one Parquet file per delivered month, named
``yellow_tripdata_YYYY-MM.parquet``. Reads always carry a declared schema, so a file whose
physical types drift (an int64 count in one month, a double in the next) is read into the same
types or fails loudly, never silently re-typed.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.schema import REDELIVERIES_SCHEMA, TRIPS_SCHEMA, ZONES_SCHEMA

MONTH_FILE_PATTERN = "yellow_tripdata_{month}.parquet"
# Where a delivered file lacks these columns, the file itself tells them.
_FROM_METADATA = {"source_row_id": "_metadata.row_index", "source_file": "_metadata.file_name"}
_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def month_file_name(month: str) -> str:
    """File name of a month given as 'YYYY-MM'."""
    if not _MONTH.match(month):
        raise ValueError(f"month must read YYYY-MM, got {month!r}")
    return MONTH_FILE_PATTERN.format(month=month)


def months_between(first: str, last: str) -> list[str]:
    """Every 'YYYY-MM' from ``first`` to ``last`` inclusive."""
    month_file_name(first), month_file_name(last)
    y, m = int(first[:4]), int(first[5:])
    end = (int(last[:4]), int(last[5:]))
    if (y, m) > end:
        raise ValueError(f"empty month range {first}..{last}")
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row and column of one Parquet file or folder, optionally read with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """A trips table (source_row_id, source_file, trip columns) with its declared types."""
    return scan_parquet(spark, path, TRIPS_SCHEMA)


def read_redeliveries(spark: SparkSession, path: str) -> DataFrame:
    """A redeliveries table: trip rows plus the time each arrived again."""
    return scan_parquet(spark, path, REDELIVERIES_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup with its declared types."""
    return scan_parquet(spark, path, ZONES_SCHEMA)


def scan_table(spark: SparkSession, name: str, jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """A named table: from the session catalog, or from a relational database when ``jdbc_url``
    is given (pass ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` in
    ``properties`` to read it in parallel)."""
    if jdbc_url is None:
        return spark.table(name)
    return spark.read.jdbc(jdbc_url, name, properties=properties or {})


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table stored as ``<name>.parquet`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _schema_groups(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Files grouped so that each group's stored types merge without loss, with the merged schema.

    Types mostly change between two months and then stay, so halving the list where it conflicts takes a
    few passes over the footers, not one per file.
    """
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*paths).schema, paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    half = len(paths) // 2
    return _schema_groups(spark, paths[:half]) + _schema_groups(spark, paths[half:])


def read_files(
    spark: SparkSession, paths: list[str], schema: T.StructType, file_name_col: str | None = None, position_col: str | None = None
) -> DataFrame:
    """Parquet files read into ``schema``'s names and types, whatever types each file stores.

    Files may store a column with different physical types (a count as int64 in one month and as
    double in the next). Files whose stored types conflict are read in groups, each with its own types,
    and cast to ``schema``, so no file is re-typed silently and no file fails the read. Column names
    match without regard to case (a file with two columns that differ only in case is an error), and
    columns outside ``schema`` follow after its own. A column missing from a file reads as NULL, except
    that ``source_row_id`` and ``source_file`` then give the row's position in its file and the file's
    name. ``file_name_col`` adds each row's file name and ``position_col`` its position in it, from 1.
    """
    out = None
    for stored, group in _schema_groups(spark, list(paths)):
        df = spark.read.schema(stored).parquet(*group)
        present = {f.name.lower(): f.name for f in stored.fields}
        cols = []
        for f in schema.fields:
            value = F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None)
            if f.name in _FROM_METADATA:
                value = F.when(value.isNull(), F.col(_FROM_METADATA[f.name])).when(value.isNotNull(), value)
            cols.append(value.cast(f.dataType).alias(f.name))
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{name}`") for low, name in present.items() if low not in declared]
        if file_name_col:
            cols.append(F.col("_metadata.file_name").alias(file_name_col))
        if position_col:
            cols.append((F.col("_metadata.row_index") + 1).alias(position_col))
        part = df.select(cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def scan_directory(spark: SparkSession, folder: str, schema: T.StructType = TRIPS_SCHEMA) -> DataFrame:
    """Every ``*.parquet`` file directly inside ``folder`` (not recursive), read into ``schema``
    (see ``read_files``); other files are skipped."""
    names = list_parquet_files(spark, folder)
    if not names:
        raise FileNotFoundError(f"no .parquet file in {folder}")
    base = folder.rstrip("/")
    return read_files(spark, [f"{base}/{name}" for name in names], schema)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``*.parquet`` entries directly inside ``folder``, sorted by name."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(n for n in names if n.endswith(".parquet"))


def scan_month(spark: SparkSession, base: str, month: str, schema: T.StructType = TRIPS_SCHEMA) -> DataFrame:
    """One month's delivered file, chosen by its name, plus ``source_month`` = 'YYYY-MM'.

    Rows of that file whose pickups lie in other months are included. A month with no file is an
    error, not an empty result.
    """
    path = f"{base.rstrip('/')}/{month_file_name(month)}"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no trip file for month {month}: {path}")
    df = read_files(spark, [path], schema)
    return df.select(F.lit(month).alias("source_month"), *df.columns)


def scan_months(spark: SparkSession, base: str, months: list[str], schema: T.StructType = TRIPS_SCHEMA) -> DataFrame:
    """Several months' files in one scan, each row tagged with its ``source_month``.

    Every file is checked first, so a missing month fails the job before anything is written.
    """
    paths = []
    for month in months:
        path = f"{base.rstrip('/')}/{month_file_name(month)}"
        if not path_exists(spark, path):
            raise FileNotFoundError(f"no trip file for month {month}: {path}")
        paths.append(path)
    df = read_files(spark, paths, schema, file_name_col="_file_name")
    month = F.regexp_extract(F.col("_file_name"), r"(\d{4}-\d{2})\.parquet$", 1)
    return df.select(month.alias("source_month"), *[c for c in df.columns if c != "_file_name"])
