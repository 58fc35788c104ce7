"""Join helpers: broadcast only behind a size check, NULL-safe equi-join conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is a cheap job over a side the caller expects to be small; when the expectation fails
    the join falls back to a shuffle join (and adaptive execution may still split skew).
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs) -> object:
    """AND of ``left[a] <=> right[b]`` over (a, b) pairs."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond
