"""Silver job: per-ticker indicators over the bronze layer, written as the silver layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.indicators import add_indicators
from barlake.operators.reports import latest_bars, load_profile
from barlake.schema import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec
from barlake.sources.layers import layer_files, read_layer, write_layer


@dataclass
class SilverRun:
    silver: DataFrame
    preview: DataFrame | None
    load: DataFrame
    files: DataFrame


def silver_rows(bronze: DataFrame, spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Bronze rows unchanged plus the eight rounded indicators, in the silver column order."""
    return add_indicators(bronze, spec).select(*SILVER_COLUMNS)


def silver_job(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    preview_ticker: str | None = None,
    spec: IndicatorSpec = DEFAULT_INDICATORS,
    report_path: str | None = None,
) -> SilverRun:
    """Read the bronze layer (explicit schema), add indicators, overwrite the silver layer.

    The windows hash-partition the bars by ticker once; the layer write reuses that partitioning,
    so each ticker is sorted and written by one task into one file. ``preview_ticker`` gives the
    five newest rows of one ticker, read from that ticker's folder only. The load profile of the bronze layer,
    the files written and the preview are saved under ``report_path`` when given.
    """
    bronze = read_layer(spark, bronze_path, BRONZE_SCHEMA)
    write_layer(silver_rows(bronze, spec), silver_path, replace="all")
    silver = read_layer(spark, silver_path, SILVER_SCHEMA)
    reports = {"preview": None, "load": load_profile(bronze), "files": layer_files(spark, silver_path, SILVER_SCHEMA)}
    if preview_ticker is not None:
        reports["preview"] = latest_bars(read_layer(spark, silver_path, SILVER_SCHEMA, tickers=[preview_ticker]), preview_ticker)
    if report_path is not None:
        for name, report in reports.items():
            if report is not None:
                report.coalesce(1).write.mode("overwrite").parquet(f"{report_path}/{name}")
                reports[name] = spark.read.parquet(f"{report_path}/{name}")
    return SilverRun(silver=silver, **reports)
