"""Command line: run one job over a source folder.

    python -m arrcraft arr_over_time /data/crm --show 20
    python -m arrcraft arr_movements /data/crm --output /data/marts/arr_movements --partition-by snapshot_date
    python -m arrcraft full_build /data/crm --target /data/marts --reporting-end 2025-06-30
    python -m arrcraft reconcile_totals /data/crm --expected /data/expected_totals.csv
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from arrcraft.config import ArrConfig
from arrcraft.plans import jobs
from arrcraft.schemas import FACT_CONTRACTS
from arrcraft.session import build_session
from arrcraft.sources.sinks import publish_table, publish_with_contract

# Settings of a run that may differ from the defaults of ``ArrConfig``.
_DATES = ["history_start", "reporting_start", "reporting_end", "policy_date"]


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def _expected(spark: SparkSession, path: str) -> DataFrame:
    """A table of expected values, from Parquet or from CSV with a header line."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    return spark.read.option("header", True).option("inferSchema", True).option("prefersDecimal", True).csv(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arrcraft", description="Run one arrcraft job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each source")
    parser.add_argument("--output", help="publish the result here (replaced whole, read with read_table)")
    parser.add_argument("--partition-by", action="append", default=[], help="partition column for --output")
    parser.add_argument("--target", help="folder for the tables that the job itself publishes")
    parser.add_argument("--expected", help="expected values of a reconcile job: Parquet, or CSV with a header line")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    for name in _DATES:
        parser.add_argument(f"--{name.replace('_', '-')}", type=dt.date.fromisoformat, help="a date such as 2025-04-30")
    parser.add_argument("--currency", help="the only currency that counts as ARR")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    takes = inspect.signature(fn).parameters
    changes = {n: getattr(args, n) for n in [*_DATES, "currency"] if getattr(args, n) is not None}
    if changes and "cfg" not in takes:
        parser.error(f"{args.job} takes no {', '.join(changes)}")
    target = next((n for n in ("target_dir", "work_dir") if n in takes), None)
    if args.target and not target:
        parser.error(f"{args.job} publishes no tables of its own; use --output")
    if ("expected" in takes) != bool(args.expected):
        parser.error(f"{args.job} {'needs' if 'expected' in takes else 'takes no'} --expected")

    spark = build_session(master=args.master)
    options: dict[str, object] = {"cfg": dataclasses.replace(ArrConfig(), **changes)} if changes else {}
    if args.target:
        options[target] = args.target
    if args.expected:
        options["expected"] = _expected(spark, args.expected)
    df = fn(spark, args.source_dir, **options)
    if args.output and args.job in FACT_CONTRACTS:
        publish_with_contract(df, FACT_CONTRACTS[args.job], args.output, args.job, args.partition_by)
    elif args.output:
        publish_table(df, args.output, args.partition_by)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
