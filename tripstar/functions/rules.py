"""The three cleaning rule sets, as named boolean column expressions.

Every rule is written so that a NULL or NaN operand breaks it and the result is never NULL:
Spark orders NaN above every number, so ``NaN > 0`` alone would pass. The rules are plain
conjunctions of ``IS NOT NULL`` and comparisons, so Parquet scans receive them as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def _positive(name: str) -> Column:
    return _number(name) & (F.col(name) > 0)


def _at_least(name: str, bound: float) -> Column:
    return _number(name) & (F.col(name) >= bound)


def _present(name: str) -> Column:
    return F.col(name).isNotNull()


def _dropoff_after_pickup() -> Column:
    # Only judged when both times are present; a missing time breaks its own rule instead.
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return F.when(pickup.isNull() | dropoff.isNull(), F.lit(True)).otherwise(dropoff > pickup)


def _strict_rules():
    return [
        ("trip_distance", _positive("trip_distance")),
        ("passenger_count", _at_least("passenger_count", 1)),
        ("fare_amount", _at_least("fare_amount", 0)),
        ("total_amount", _at_least("total_amount", 0)),
        ("pickup_present", _present("tpep_pickup_datetime")),
        ("dropoff_present", _present("tpep_dropoff_datetime")),
        ("dropoff_after_pickup", _dropoff_after_pickup()),
    ]


def _basic_rules():
    return [
        ("trip_distance", _positive("trip_distance")),
        ("passenger_count", _positive("passenger_count")),
    ]


def _mart_rules():
    return [
        ("trip_distance", _positive("trip_distance")),
        ("fare_amount", _at_least("fare_amount", 0)),
        ("passenger_count", _at_least("passenger_count", 0)),
    ]


# Rule-set name -> factory of (rule name, expression) pairs, in reporting order.
STRICT_RULES = "strict"
BASIC_RULES = "basic"
MART_RULES = "mart"
_RULE_SETS = {STRICT_RULES: _strict_rules, BASIC_RULES: _basic_rules, MART_RULES: _mart_rules}


def rules(rule_set: str):
    """The (name, expression) pairs of one rule set."""
    return _RULE_SETS[rule_set]()


def all_rules(rule_set: str) -> Column:
    """True exactly when a row passes every rule of the set."""
    expr = None
    for _, cond in rules(rule_set):
        expr = cond if expr is None else expr & cond
    return expr


def failed_rule_names(rule_set: str) -> Column:
    """Array of the names of the rules a row breaks, in the set's order (empty when it passes)."""
    flags = [F.when(~cond, F.lit(name)) for name, cond in rules(rule_set)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
