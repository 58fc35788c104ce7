"""Table sinks: text landing tables, replaced tables, month-partitioned loads and JDBC delivery.

Tables are Parquet folders. Writers never delete anything themselves: replacing a table or a
month is Spark's overwrite of exactly that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.columns import as_text


def to_text_columns(df: DataFrame) -> DataFrame:
    """Every column as a string, names and order kept; NULL stays NULL."""
    return df.select([as_text(c).alias(c) for c in df.columns])


def append_raw_text(df: DataFrame, target: str) -> None:
    """Append rows to a text table (one string column per input column), creating it when absent.

    A plain append: loading the same rows twice stores them twice.
    """
    to_text_columns(df).write.mode("append").parquet(target)


def replace_table(df: DataFrame, target: str) -> None:
    """Replace a table's rows and schema with ``df``, keeping its types."""
    df.write.mode("overwrite").parquet(target)


def materialize_table(df: DataFrame, target: str) -> DataFrame:
    """Store a model's result (full rebuild) and return the stored table."""
    replace_table(df, target)
    return df.sparkSession.read.parquet(target)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_months(df: DataFrame, target: str, months: list[str], column: str = "source_month") -> dict:
    """Replace the given months of a month-partitioned table with ``df``'s rows; return rows per month.

    Months with rows are replaced in one dynamic-overwrite write, each task writing the months it
    holds (no shuffle: a task reading a month's file writes that month). A month of the list left
    with no row is then overwritten with an empty part, so it ends empty instead of keeping its old
    rows. Months outside the list are untouched. Row counts are observed during the write itself.
    """
    spark = df.sparkSession
    observation = Observation("rows_per_month")
    metrics = [F.count_if(F.col(column) == F.lit(m)).alias(m) for m in months]
    observed = df.observe(observation, *metrics)
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(len(months)))  # one file open for each month; else every task sorts its rows by month
    try:
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(target)
        )
    finally:
        spark.conf.set(writers, before)
    counts = {m: int(observation.get.get(m, 0) or 0) for m in months}
    data_columns = [c for c in df.columns if c != column]
    empty = spark.createDataFrame([], df.select(*data_columns).schema)
    for month in months:
        if counts[month] == 0:
            empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={month}")
    return counts


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 1000, properties: dict | None = None) -> None:
    """Deliver rows to a relational table in batches of ``batch_size`` rows, replacing or appending."""
    writer = df.write.mode(mode).option("batchsize", str(batch_size))
    if mode == "overwrite":
        # Keep the table definition and empty it instead of dropping it.
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table."""
    return spark.read.jdbc(url, table, properties=properties or {})
