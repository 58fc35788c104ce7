"""Run a named query from the command line.

    python -m tripstar <query> <tables_dir> [--output PATH] [--show N]

With ``--output`` the result is written there as Parquet (replacing it); otherwise the first rows
are printed. ``python -m tripstar --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripstar.plans import queries


def available() -> dict:
    """Query name -> function of (spark, tables_dir), for every public query."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripstar", description="Run a tripstar query over a tables folder.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in registry or not args.tables_dir:
        parser.error(f"unknown or missing query; choose from: {', '.join(sorted(registry))}")
    from tripstar.session import build_session

    spark = build_session()
    df = registry[args.query](spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
