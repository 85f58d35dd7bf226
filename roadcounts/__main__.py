"""Run one job from the command line.

    python -m roadcounts quarter_hour_totals /data/tables --out /data/out/qh
    python -m roadcounts --list

The job is looked up among the ``(spark, tables_dir)`` jobs of
``roadcounts.plans``; its result is written as Parquet to ``--out``, or a
sample of it is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadcounts.plans import cameras, forecasting, loads, logs, network, surveys
from roadcounts.session import RECOMMENDED_CONF

JOB_MODULES = (surveys, network, cameras, forecasting, logs, loads)


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadcounts", description="Run one roadcounts job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: print a sample)")
    parser.add_argument("--year", help="count year of a yearly report, or a longer date prefix such as 2022-06")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    options = {"year": args.year} if args.year else {}
    if options and "year" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} has no --year")
    builder = SparkSession.builder.appName(f"roadcounts-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
