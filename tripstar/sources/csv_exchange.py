"""Headerless CSV exchange of trip rows, read back by column position.

The text keeps every value: a NULL is an empty unquoted field, an empty string is ``""``, fields
with commas, quotes or line breaks are quoted (quotes doubled), timestamps carry six fraction
digits, and doubles are written in a form that reads back bit for bit (NaN and -0.0 included).
Leading and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.schema import text_schema

# Marks a NULL on read. It never appears in written text, so an empty quoted field reads as ''.
_NULL_MARK = "\u0000"

_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as comma-separated text with no header and no index column."""
    df.write.mode(mode).options(**_COMMON).option("nullValue", "").option("emptyValue", '""').csv(path)


def _rows_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a row may go on in the next line: then its first line holds an odd number of quotes.

    Blank lines count too, as they are rows of one column that a reader of single lines skips.
    """
    unlike_a_row = (F.regexp_count("value", F.lit('"')) % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]*$")
    return not spark.read.text(path).where(unlike_a_row).isEmpty()


def load_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headerless CSV by position into text columns named ``columns``.

    A row with the wrong number of fields is an error (FAILFAST). Quoted fields may span lines; only
    then is each file read by a single task, otherwise large files are split.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**_COMMON)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", _rows_span_lines(spark, path))
        .csv(path)
    )


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a schema's types by name. Unparseable text is an error (ANSI cast)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headerless CSV to ``path`` and load it back with ``df``'s types."""
    write_csv(df, path)
    text = load_csv(df.sparkSession, path, df.columns)
    return cast_columns(text, df.schema)
