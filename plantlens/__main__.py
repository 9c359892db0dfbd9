"""Run one job from the command line.

    python -m plantlens JOB ROOT [--output PATH] [--partition-by COL ...] [--show N]

``JOB`` is the name of any job runner ``<JOB>_job(spark, root)`` in
:mod:`plantlens.plans` (for example ``sensor_period_stats`` or
``machine_busy_periods``); ``ROOT`` is the folder holding ``<table>.parquet``.
With ``--output`` the result is written as Parquet (replacing what is there),
otherwise ``--show`` rows are printed together with the row count.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import plantlens.plans
from plantlens.session import build_session
from plantlens.sources.writers import replace_table


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The runner ``<name>_job`` from whichever plan module defines it."""
    for info in pkgutil.iter_modules(plantlens.plans.__path__):
        module = importlib.import_module(f"plantlens.plans.{info.name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantlens", description="Run one plantlens job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--output")
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.output:
        replace_table(result, args.output, args.partition_by)
        print(f"wrote {args.output}")
    else:
        result.show(args.show, truncate=False)
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
