"""Command line for the bar jobs, for ``spark-submit`` or ``python -m barlake``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and every other
setting are the ones ``spark-submit`` (or the cluster defaults) provide; nothing is overridden.

    python -m barlake ingest  --feed F --universe U --sectors S --raw R [--start D] [--end D] [--reports P]
    python -m barlake bronze  --raw R --bronze B [--as-of D] [--reports P]
    python -m barlake silver  --bronze B --silver S [--preview-ticker T] [--reports P]
    python -m barlake staging --silver S [--name stg_silver]
    python -m barlake refresh --feed F --universe U --sectors S --root R [--start D] [--end D] [--as-of D]
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from barlake.plans.bronze import bronze_job
from barlake.plans.ingest import DEFAULT_START, ingest_job
from barlake.plans.refresh import full_refresh
from barlake.plans.silver import silver_job
from barlake.plans.staging import publish_staging
from barlake.settings import STAGING_VIEW
from barlake.sources.layers import read_feed
from barlake.schema import SECTOR_SCHEMA, UNIVERSE_SCHEMA


def _day(text: str) -> date:
    return date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barlake", description="Daily bar layers on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)

    def feed_args(p):
        p.add_argument("--feed", required=True, help="Parquet feed deliveries")
        p.add_argument("--universe", required=True, help="Parquet table of requested symbols")
        p.add_argument("--sectors", required=True, help="Parquet ticker-to-sector table")
        p.add_argument("--start", type=_day, default=DEFAULT_START, help="first Date kept (inclusive)")
        p.add_argument("--end", type=_day, default=None, help="Date bound (exclusive); default today")

    p = jobs.add_parser("ingest", help="land the latest delivery of every bar as the raw layer")
    feed_args(p)
    p.add_argument("--raw", required=True)
    p.add_argument("--reports", default=None)

    p = jobs.add_parser("bronze", help="validate the raw layer into the bronze layer")
    p.add_argument("--raw", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--as-of", type=_day, default=None)
    p.add_argument("--reports", default=None)

    p = jobs.add_parser("silver", help="add indicators to the bronze layer")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--preview-ticker", default=None)
    p.add_argument("--reports", default=None)

    p = jobs.add_parser("staging", help="store the silver layer as the staging table")
    p.add_argument("--silver", required=True)
    p.add_argument("--name", default=STAGING_VIEW)

    p = jobs.add_parser("refresh", help="ingest, bronze, silver and staging in order")
    feed_args(p)
    p.add_argument("--root", required=True)
    p.add_argument("--as-of", type=_day, default=None)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    if args.job in ("ingest", "refresh"):
        feed = read_feed(spark, args.feed)
        universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(args.universe)
        sectors = spark.read.schema(SECTOR_SCHEMA).parquet(args.sectors)
    if args.job == "ingest":
        run = ingest_job(spark, feed, universe, sectors, args.raw, args.start, args.end, args.reports)
        run.coverage.show(truncate=False)
    elif args.job == "bronze":
        run = bronze_job(spark, args.raw, args.bronze, as_of=args.as_of, report_path=args.reports)
        run.quality.show(truncate=False)
        run.load.show()
        run.dedup.show()
        run.sectors.orderBy(run.sectors.rows.desc()).show(20, truncate=False)
    elif args.job == "silver":
        run = silver_job(spark, args.bronze, args.silver, args.preview_ticker, report_path=args.reports)
        if run.preview is not None:
            run.preview.orderBy("position").show(truncate=False)
    elif args.job == "staging":
        publish_staging(spark, args.silver, args.name, as_table=True).printSchema()
    elif args.job == "refresh":
        run = full_refresh(spark, feed, universe, sectors, args.root, args.start, args.end, as_of=args.as_of)
        run.quality.show(truncate=False)
