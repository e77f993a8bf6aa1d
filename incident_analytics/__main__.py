"""Command line: run one job over a folder of tables.

    python -m incident_analytics JOB TABLES_DIR [--out PATH] [--keep PATH] [--show N]

With ``--out`` the job's result is written there as Parquet (replacing earlier
output); otherwise its first ``N`` rows are printed.  ``--keep`` names the folder
in which a job that writes layers or follows a stream keeps them between runs.  ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m incident_analytics", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--keep", help="folder for the layers or stream state of jobs that write them")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not args.job or not args.tables_dir or args.job not in registry:
        parser.error("give a job name from --list and a tables folder")
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"incident-analytics-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = registry[args.job](spark, args.tables_dir, **({"out_dir": args.keep} if args.keep else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
