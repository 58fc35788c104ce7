"""Column expressions shared by the operators: validation rules, calendar parts, text forms, sums."""

from tripstar.functions.columns import (
    as_text,
    day_start,
    duration_minutes,
    exact_mean,
    exact_sum,
    hour_start,
    surrogate_key,
    weekday,
)
from tripstar.functions.rules import (
    BASIC_RULES,
    MART_RULES,
    STRICT_RULES,
    all_rules,
    failed_rule_names,
)

__all__ = [
    "BASIC_RULES",
    "MART_RULES",
    "STRICT_RULES",
    "all_rules",
    "as_text",
    "day_start",
    "duration_minutes",
    "exact_mean",
    "exact_sum",
    "failed_rule_names",
    "hour_start",
    "surrogate_key",
    "weekday",
]
