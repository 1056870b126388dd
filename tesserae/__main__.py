"""Run one job from the command line and save its result.

    python -m tesserae list
    python -m tesserae run workforce.department_report /data/hr /out/report --format parquet

Jobs read the raw tables from ``<input>/<table>.parquet``.  The Spark
session comes from the environment (``spark-submit`` or the default
builder); ``spark.checkpoint.dir`` must name storage the cluster shares.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<module>.<job>`` runnable on a folder of tables."""
    from tesserae.plans import bank_load, banking, cleansing, integrity, prices, stats, workforce
    from tesserae.sources import catalog
    from tesserae.streaming import price_stream

    jobs = {}
    for module in (workforce, integrity, bank_load, banking, cleansing, stats, prices, catalog, price_stream):
        short = module.__name__.rsplit(".", 1)[-1]
        for name in dir(module):
            if name.endswith("_job"):
                jobs[f"{short}.{name[:-4]}"] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tesserae")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and save its result")
    run.add_argument("job")
    run.add_argument("input", help="folder holding <table>.parquet files")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tesserae {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.input)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
