"""Run one job over a folder of tables and write its result as Parquet.

    python -m feedstats <job> <tables> <output>
    spark-submit --py-files feedstats.zip --conf spark.checkpoint.dir=<shared folder> \
        feedstats/__main__.py <job> <tables> <output>
    python -m feedstats --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedstats.plans import archives, bus, collected, entry, history, lines, listings, sinks, streams

MODULES = (entry, listings, bus, lines, archives, history, collected, sinks, streams)


def jobs() -> dict:
    """Every job of the plan modules: functions taking (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedstats", description="Run a feedstats job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name, e.g. archive_average_score")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedstats-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
