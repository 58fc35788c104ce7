"""Scalar and aggregate column expressions used across the operators.

All calendar expressions are zone-free: trip times are ``timestamp_ntz`` clock readings, so the
day and hour buckets never depend on the session time zone or a daylight-saving rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Money and distances are summed exactly, then reported as doubles: double sums depend on the
# order rows arrive in, exact sums do not. Values below SMALL with up to four decimal places are
# summed as whole numbers of 1/10,000 in fast 64-bit arithmetic, all others below HUGE as decimals.
EXACT_SCALE = 10_000
SMALL, HUGE = 1e5, 1e20

# Text that stands for a NULL part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Midnight of the timestamp's day, as ``timestamp_ntz`` (NULL stays NULL)."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The timestamp truncated to its clock hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def weekday(ts) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def duration_minutes(start, end) -> Column:
    """Signed elapsed minutes from ``start`` to ``end``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def as_text(c) -> Column:
    """A value's text form: integers as digits, times as 'YYYY-MM-DD HH:MM:SS[.ffffff]' (fraction only
    when not zero), doubles as text that reads back as the same double; NULL stays NULL."""
    return _col(c).cast("string")


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 over the values' text joined by '-', a NULL part printed as a sentinel."""
    parts = [F.coalesce(as_text(c), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def exact_sum(c, window: WindowSpec | None = None) -> Column:
    """Aggregate (or window function): exact sum of a double column, given as double.

    Values count to eleven decimal places, whatever their order. A NaN, an infinity or a value from
    1e20 up makes the plain double sum the answer.
    """
    x = _col(c)
    total = lambda v: F.sum(v) if window is None else F.sum(v).over(window)
    exact = ~F.isnan(x) & (F.abs(x) < HUGE)
    units = F.rint(x * F.lit(float(EXACT_SCALE)))
    small = (F.abs(x) < SMALL) & (units / F.lit(float(EXACT_SCALE)) == x)
    n_plain = total(F.when(x.isNotNull() & ~exact, 1))
    in_units = total(F.when(small, units.cast("long")))
    others = total(F.when(exact & ~small, x.cast("decimal(34,12)")))
    both = F.coalesce(in_units, F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal("0.0001")) + others
    return F.when(n_plain > 0, total(x)).when(others.isNotNull(), both.cast("double")).otherwise(in_units.cast("double") / F.lit(float(EXACT_SCALE)))


def exact_mean(c, window: WindowSpec | None = None) -> Column:
    """Aggregate (or window function): mean over the non-NULL values, from the exact sum; NULL for no values."""
    n = F.count(_col(c)) if window is None else F.count(_col(c)).over(window)
    return F.try_divide(exact_sum(c, window), n.cast("double"))
