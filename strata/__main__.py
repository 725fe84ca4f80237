"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m strata list
    python -m strata run seller_commission /data/raw --output /data/out/commission
    python -m strata run word_count /data/raw --show 20

Every ``<name>_job(spark, root)`` function of the plan modules is a job.
Results go to ``--output`` (Parquet, overwritten) or are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.session import OUTPUT_ROOT_CONF, build_session

PLAN_MODULES = ["store", "library", "apps", "names", "people", "text", "sales_files", "titles",
                "dashboard", "rentals", "rental_migration", "api_pages", "profile_history"]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job`` of the plan modules, by name."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"strata.plans.{module_name}")
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn) and not attr.startswith("_"):
                found[attr[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet datasets")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--side-outputs", help="root for the job's exports and zones")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    extra = {OUTPUT_ROOT_CONF: args.side_outputs} if args.side_outputs else {}
    spark = build_session(f"strata-{args.job}", master=args.master, extra=extra)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
