"""Run one job or query from the command line.

    spark-submit --py-files fleetlog.zip -m fleetlog QUERY TABLES_DIR [--out PATH] [--as-of TS]
    python -m fleetlog QUERY TABLES_DIR --show 20
    python -m fleetlog add_logs TABLES_DIR --entries PATH

``add_logs`` appends the log lines that the table at PATH does not have yet.
Other queries given ``--entries`` read that table instead of parsing the log.

Writes the result as Parquet to ``--out`` (a new location), or prints the
first rows. ``--list`` prints the available names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlog.plans import jobs, queries, streams
from fleetlog.sources import tables


def available() -> dict:
    out = {}
    for module in (queries, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "d"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlog", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--as-of", help="report instant, e.g. '2026-03-09 00:00:00'")
    parser.add_argument("--entries", help="table of stored log entries to read, or to add to")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the available jobs and queries")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.query:
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.query == "add_logs" and not args.entries:
        parser.error("add_logs needs --entries")
    if args.query not in {*names, "add_logs"} or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing tables directory")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetlog-{args.query}").getOrCreate()
    if args.as_of:
        spark.conf.set("fleetlog.asOf", args.as_of)
    if args.query == "add_logs":
        jobs.add_lines(tables.log_lines(spark, args.tables_dir), args.entries)
        return 0
    if args.entries:
        spark.conf.set("fleetlog.entries", args.entries)
    df = names[args.query](spark, args.tables_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
