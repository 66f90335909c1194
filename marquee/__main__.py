"""Command line: land source files, refresh the star schema, or run one job.

    python -m marquee land SOURCE_DIR BRONZE_DIR
    python -m marquee refresh RAW_DIR [--csv]
    python -m marquee publish RAW_DIR DATABASE [--csv]
    python -m marquee run JOB RAW_DIR OUTPUT_DIR

``refresh`` rebuilds dim_movies and fact_ratings under the session's shared
folder and lists what the views hold; ``publish`` also gives tables and views
names in a database of the session's catalog, for later sessions to query; ``run`` writes a job's result as Parquet.
On a cluster, pass this file to ``spark-submit`` with the same arguments.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import analyses, catalog, incremental, models, views, writes
from marquee.session import build_session
from marquee.sources.landing import land
from marquee.sources.raw import RawTables
from marquee.sources.tables import TableStore
from marquee.streaming import ratings as streaming

JOB_MODULES = (views, analyses, writes, catalog, incremental, models, streaming)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__:
            return job
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    commands = parser.add_subparsers(dest="command", required=True)
    landing = commands.add_parser("land", help="land source CSV files into a bronze folder")
    landing.add_argument("source_dir")
    landing.add_argument("bronze_dir")
    refresh = commands.add_parser("refresh", help="rebuild the star schema and publish the views")
    refresh.add_argument("raw_dir")
    refresh.add_argument("--csv", action="store_true", help="read landed CSV files instead of Parquet")
    publish = commands.add_parser("publish", help="rebuild the star schema and publish it under lasting names")
    publish.add_argument("raw_dir")
    publish.add_argument("database")
    publish.add_argument("--csv", action="store_true", help="read landed CSV files instead of Parquet")
    run = commands.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("raw_dir")
    run.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "land":
        land(spark, args.source_dir, args.bronze_dir).show(truncate=False)
    elif args.command == "refresh":
        raw = RawTables(spark, args.raw_dir, "csv" if args.csv else "parquet")
        writes.refresh(spark, raw, TableStore.for_input(spark, args.raw_dir)).show(truncate=False)
    elif args.command == "publish":
        if spark.conf.get("spark.sql.catalogImplementation") != "hive":
            raise SystemExit("names would end with this run: set spark.sql.catalogImplementation=hive")
        raw = RawTables(spark, args.raw_dir, "csv" if args.csv else "parquet")
        for name, kind in catalog.publish(
            spark, raw, TableStore.for_input(spark, args.raw_dir), args.database
        ).items():
            print(f"{args.database}.{name} ({kind})")
    else:
        find_job(args.job)(spark, args.raw_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
