"""Run one job from the command line and store its result.

    python -m dockflow trip_reports.top_links /data/folder /out/top_links
    python -m dockflow report_suite.report_suite /data/folder /out/reports

JOB is ``<plans module>.<function>``; the function takes a session and the
data folder. The result is written as Parquet to OUT (the report run writes
its own CSV files and prints its summary). Spark settings come from
``spark-submit`` or the environment; without a master, a local session is used.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from dockflow.session import build_session
from dockflow.sources.sinks import write_table

PLAN_MODULES = ["trip_reports", "station_reports", "graph_reports", "report_suite", "trip_upsert"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. trip_reports.top_links")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("out", help="where to write the result")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        parser.error(f"job must be one of {PLAN_MODULES} followed by a function name")
    job = getattr(importlib.import_module(f"dockflow.plans.{module_name}"), function_name)

    active = SparkSession.getActiveSession()
    spark = active or build_session()
    if args.job == "report_suite.report_suite":
        job(spark, args.data_dir, args.out).show(truncate=False)
    else:
        write_table(job(spark, args.data_dir), args.out)


if __name__ == "__main__":
    main()
