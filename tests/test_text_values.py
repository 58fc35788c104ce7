"""Typed values from text. All values are made up for the tests, unreadable ones on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from tripstar.operators.text_values import read_value
from tripstar.schema import TRIP_TYPES

LONGS = {
    "2": 2, " 2.0 ": 2, "+2.": 2, "-0": 0, "0.00e9": 0, "1e3": 1000, "150e-1": 15, "0012": 12, ".5e1": 5, "9223372036854775807.0": 2**63 - 1,
    "-9223372036854775808": -(2**63), "9223372036854775808": None, "1.5": None, "1e-1": None, "1e40": None, "nan": None, "2d": None, "\t2": None, ".": None, "": None, "  ": None,
}
DOUBLES = {"2": 2.0, " -1.25e2": -125.0, ".5": 0.5, "12.5d": None, "Infinity": None, "1e999": None, "0x10": None, "1,5": None, "2\n": None}
TIMES = {
    "2023-02-28 23:59:59": dt.datetime(2023, 2, 28, 23, 59, 59), " 2023-01-01 00:00:00.25": dt.datetime(2023, 1, 1, 0, 0, 0, 250000), "2023-02-30 10:00:00": None,
    "2023-01-01": None, "2023-01-01T00:00:00": None, "2023-01-01 24:00:00": None, "2023-01-01 00:00:00.1234567": None, "2023-01-01 00:00:00Z": None,
}


@pytest.mark.parametrize("column, values", [("VendorID", LONGS), ("extra", DOUBLES), ("tpep_pickup_datetime", TIMES)])
def test_values(spark, column, values):
    rows = spark.createDataFrame([(v,) for v in values], f"{column} string")
    got = rows.select(column, read_value(column, TRIP_TYPES[column]).alias("value")).collect()
    assert {r[0]: r.value for r in got} == values
