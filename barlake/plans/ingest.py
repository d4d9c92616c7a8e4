"""Ingest job: feed deliveries to the landed raw layer, plus the per-symbol coverage report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.ingest import feed_to_raw, ingest_coverage
from barlake.sources.layers import read_raw, write_layer

DEFAULT_START = date(2022, 1, 1)


@dataclass
class IngestRun:
    raw: DataFrame
    coverage: DataFrame


def ingest_job(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    sectors: DataFrame,
    raw_path: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    report_path: str | None = None,
) -> IngestRun:
    """Land the latest delivery of every bar of the universe in ``[start, end)``.

    The raw layer is partitioned by ticker and only the folders of tickers delivered in this run
    are replaced; other tickers keep their earlier data. Rerunning with the same input gives the
    same layer. The coverage report (rows kept per requested symbol) is written beside it when
    ``report_path`` is given.
    """
    end = end or date.today()
    write_layer(feed_to_raw(feed, universe, sectors, start, end), raw_path, replace="tickers")
    coverage = ingest_coverage(feed, universe, start, end)
    if report_path is not None:
        coverage.write.mode("overwrite").parquet(f"{report_path}/coverage")
        coverage = spark.read.parquet(f"{report_path}/coverage")
    return IngestRun(raw=read_raw(spark, raw_path), coverage=coverage)
