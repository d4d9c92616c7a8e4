"""Full refresh: feed deliveries to the staging model, each stage reading the previous stage's files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.indicators import silver_sql
from barlake.operators.ingest import INGEST_JOB_SQL
from barlake.operators.reports import staging_sql
from barlake.plans.bronze import bronze_job, bronze_sql
from barlake.plans.ingest import DEFAULT_START, ingest_job
from barlake.plans.silver import silver_job
from barlake.plans.staging import publish_staging
from barlake.settings import STAGING_VIEW


@dataclass
class RefreshRun:
    staging: DataFrame
    quality: DataFrame
    coverage: DataFrame


def full_refresh(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    sectors: DataFrame,
    root: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    as_of: date | None = None,
    ingested_at: datetime | None = None,
    view: str = STAGING_VIEW,
) -> RefreshRun:
    """Run ingest, bronze, silver and staging in order under ``root``.

    Layers: ``root/raw``, ``root/bronze``, ``root/silver``; reports under ``root/reports``.
    Every stage overwrites deterministically from the files of the stage before, so rerunning
    after a stop at any stage rebuilds the same layers.
    """
    ingest = ingest_job(spark, feed, universe, sectors, f"{root}/raw", start, end, report_path=f"{root}/reports/ingest")
    bronze = bronze_job(spark, f"{root}/raw", f"{root}/bronze", as_of=as_of, ingested_at=ingested_at,
                        report_path=f"{root}/reports/bronze", raw=ingest.raw)
    silver_job(spark, f"{root}/bronze", f"{root}/silver")
    staging = publish_staging(spark, f"{root}/silver", view)
    return RefreshRun(staging=staging, quality=bronze.quality, coverage=ingest.coverage)



# Reference SQL (DuckDB): the staging rows after the whole chain over bar_feed.
FULL_REFRESH_SQL = staging_sql(silver_sql(f"({bronze_sql(f'({INGEST_JOB_SQL})')})"))
