"""Run one job from the command line.

    python -m ventasol <job> <data_dir> [--output PATH] [--master local[8]] [--show N]

``<job>`` is the name of a job in ``ventasol.plans`` (for example ``plant_profitability``); ``--list``
prints them. The result is written as Parquet to ``--output`` when given, else its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ventasol.plans import preparation, prices, profit, results, risk, validation, versions

MODULES = (preparation, prices, profit, risk, validation, versions, results)


def jobs() -> dict:
    """Public jobs of the plan modules: functions whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ventasol", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master for a new session (default: existing)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from ventasol.session import build_session, tune

    if args.master:
        spark = build_session(master=args.master)
    else:
        from pyspark.sql import SparkSession

        spark = tune(SparkSession.builder.getOrCreate())
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
