"""Final ordering of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_result(df: DataFrame, *keys) -> DataFrame:
    """Order by ``keys``: a column name (ascending), ``"-name"`` (descending), or a 1-based column
    position (negative for descending). Ascending puts NULLs last, descending puts them first, as
    a NULL sorts above every value."""
    cols = []
    for key in keys:
        if isinstance(key, int):
            name, descending = df.columns[abs(key) - 1], key < 0
        else:
            descending = key.startswith("-")
            name = key[1:] if descending else key
        c = F.col(name)
        cols.append(c.desc_nulls_first() if descending else c.asc_nulls_last())
    return df.orderBy(*cols)
