"""Command line: run the full refresh, or any query, on a Spark session.

    python -m wharf refresh RAW_DIR --staging DIR --warehouse DIR
    spark-submit --py-files wharf.zip wharf/__main__.py refresh RAW_DIR ...
    python -m wharf query arrivals.top_ports_per_month SOURCE_DIR --out DIR

A query is named ``<module>.<function>`` of ``wharf.plans``; its result is written as
Parquet to ``--out`` (replacing it) or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from wharf.catalog.layout import Layout, default_layout
from wharf.plans.refresh import build_warehouse


def _query(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"query names look like 'arrivals.top_ports_per_month', not {name!r}")
    return getattr(importlib.import_module(f"wharf.plans.{module}"), function)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the refresh or the query, return the exit code."""
    parser = argparse.ArgumentParser(prog="wharf", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="stage a raw CSV folder and rebuild the warehouse")
    refresh.add_argument("raw_dir")
    refresh.add_argument("--staging", help="folder of staged datasets")
    refresh.add_argument("--warehouse", help="folder of warehouse table versions")
    refresh.add_argument("--check", action="store_true", help="reconcile the stored tables afterwards")
    query = sub.add_parser("query", help="run one query over a folder of Parquet tables")
    query.add_argument("name", help="<module>.<function> in wharf.plans")
    query.add_argument("source_dir")
    query.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wharf {args.command}").getOrCreate()
    if args.command == "refresh":
        if args.staging and args.warehouse:
            layout = Layout(staging_dir=args.staging, warehouse_dir=args.warehouse)
        else:
            layout = default_layout(spark)
        report = build_warehouse(
            spark, args.raw_dir, layout, progress=lambda step: print(f"wharf: {step}"), check=args.check
        )
        report.show()
    else:
        result = _query(args.name)(spark, args.source_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
