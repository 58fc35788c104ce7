"""Reference SQL of the named queries, one ``sql/<query>.sql`` file each.

Each file states in plain SQL (DuckDB dialect) what its query returns over the tables registered as
views under their own names (``trips``, ``trip_redeliveries``, ``raw_trip_text``, ``taxi_zones``).
The test suite runs the Spark query and the SQL over the same tables and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("tripstar.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("tripstar.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
