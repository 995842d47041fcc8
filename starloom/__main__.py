"""Command line: refresh a warehouse from a folder of source tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files starloom.zip \\
        starloom/__main__.py refresh --source-dir <dir> --warehouse <dir> [--cutoff YYYY-MM-DD]

Prints one line per step (step, table, rows written, status, seconds) and
exits non-zero when a step fails; the audit is also stored in
``<warehouse>/load_audit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from starloom.plans.quality import require_source_schemas
from starloom.plans.refresh import RefreshFailed, refresh
from starloom.session import RECOMMENDED_CONF
from starloom.sources.tables import read_sources, snapshot
from starloom.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="bring the warehouse up to date")
    run.add_argument("--source-dir", required=True, help="folder holding <table>.parquet")
    run.add_argument("--warehouse", required=True, help="warehouse root folder")
    run.add_argument("--cutoff", help="load the tables as they stood before this date")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("starloom-refresh")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    require_source_schemas(spark, args.source_dir)
    sources = read_sources(spark, args.source_dir)
    if args.cutoff:
        sources = snapshot(sources, dt.date.fromisoformat(args.cutoff))
    try:
        audit = refresh(sources, Warehouse(spark, args.warehouse))
    except RefreshFailed as failure:
        for a in failure.audit:
            print(a.step, a.table_name, a.rows_written, a.status, f"{a.seconds:.2f}")
        print(failure, file=sys.stderr)
        return 1
    for a in audit:
        print(a.step, a.table_name, a.rows_written, a.status, f"{a.seconds:.2f}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
