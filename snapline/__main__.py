"""Run one snapline job from the command line.

    python -m snapline list
    python -m snapline JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

TABLES_DIR holds the input tables (feeds.parquet, landing_rows.parquet, ...).
The result is shown, or written as Parquet to a new folder with ``--out``.
Jobs that keep tables of their own write them under spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from snapline.plans import calendar, fetching, landing, quality, reports


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, tables_dir, ...)."""
    found = {}
    for module in (reports, landing, quality, calendar, fetching):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; try 'list'")

    from snapline.session import build_session

    spark = build_session(args.master)
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
