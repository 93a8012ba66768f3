"""Run a job over a folder of source tables from the command line.

    spark-submit wayline/cli.py trip_summary_job /data/tables
    spark-submit wayline/cli.py delay_type_by_origin /data/tables --output /data/reports/by_origin
    python -m wayline --list

Every function of ``wayline.plans.trip_runs`` and ``wayline.plans.flight_runs``
is a job.  Without ``--output`` the row count and the first rows are
printed; with it the result is written in ``--format`` (parquet by default),
replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable


def available_jobs() -> dict[str, Callable]:
    from wayline.plans import flight_runs, trip_runs

    jobs = {}
    for module in (trip_runs, flight_runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a wayline job over a folder of source tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wayline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
