"""Typed values from text columns, with the text that can't be read told apart from missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# sign, digits before and after the point, exponent
NUMBER = r"\A([+-]?)(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\z"


def _whole_number(text: Column) -> Column:
    """A decimal number's text as a 64-bit integer, exact to the last digit; NULL unless it is one."""
    part = lambda k: F.regexp_extract(text, NUMBER, k)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    lost = F.length(F.concat(part(2), part(3))) - F.length(digits)
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).cast("long")
    before_point = F.length(part(2)) - lost + exponent  # how many of the digits stand before the point
    whole = before_point.between(F.length(significant), 19)
    number = F.concat(part(1), F.rpad(significant, before_point.cast("int"), "0")).try_cast("long")
    return F.when(significant == "", F.lit(0).cast("long")).when(whole, number)


def read_value(column: str, kind: T.DataType) -> Column:
    """The value of a text column as ``kind``; NULL for NULL, '' and unreadable text.

    Strings are kept exactly; other values may have spaces around them. Times read 'YYYY-MM-DD HH:MM:SS'
    with up to six decimals, numbers are decimal with an optional exponent, and a whole number may be
    written as '2.0'. Doubles may be NaN, but not too large for a double.
    """
    if isinstance(kind, T.StringType):
        return F.when(F.col(column) != "", F.col(column))
    text = F.trim(F.col(column))
    if isinstance(kind, T.TimestampNTZType):
        return F.when(text.rlike(TIME), text.try_cast(kind))
    if isinstance(kind, T.LongType):
        plain = F.regexp_replace(text, r"\.0*\z", "").try_cast(kind)
        # the lambda keeps the code for rare spellings out of the code generated for all rows
        return F.when(text.rlike(NUMBER), F.coalesce(plain, F.element_at(F.transform(F.array(text), _whole_number), 1)))
    number = F.when(text.rlike(NUMBER) | (F.lower(text) == "nan"), text.try_cast("double"))
    return F.when(F.isnan(number) | (F.abs(number) < float("inf")), number)


def unreadable(column: str, kind: T.DataType) -> Column:
    """Whether a text column holds something other than white space that is no value of ``kind``."""
    return (F.trim(F.col(column)) != "") & read_value(column, kind).isNull()


def typed_rows(raw: DataFrame, types: dict[str, T.DataType]) -> tuple[DataFrame, DataFrame]:
    """Split an all-text table into (typed rows, unreadable rows).

    Both together have as many rows as ``raw``. Unreadable rows keep their text and name the columns at
    fault in ``unreadable_columns``.
    """
    faults = [F.when(unreadable(c, kind), F.lit(c)) for c, kind in types.items() if not isinstance(kind, T.StringType)]
    readable = F.coalesce(*faults).isNull()
    others = raw.where(~readable).withColumn("unreadable_columns", F.filter(F.array(*faults), lambda c: c.isNotNull()))
    return raw.where(readable).select(*(read_value(c, kind).alias(c) for c, kind in types.items())), others
