"""Incremental silver maintenance: extend with new days, or restate after a correction.

Either way only rows on or after a date are computed. Their frames reach back at most
``history_rows`` (49) rows, so each ticker's last 49 bars before the date are taken with a
rank-limited window - planned as a per-partition group limit before the shuffle - and the
indicators are computed over those plus the new rows. The results equal a full recomputation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions import date_lit
from barlake.operators.indicators import add_indicators
from barlake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec
from barlake.sources.layers import append_layer, finish_publish, publish_tickers, read_layer


def history_before(bars: DataFrame, since: date, rows: int) -> DataFrame:
    """Each ticker's last ``rows`` bars dated before ``since``."""
    older = bars.where(F.col("Date") < date_lit(since))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("Date").desc()))
    return older.withColumn("_rank", rank).where(F.col("_rank") <= rows).drop("_rank")


def silver_since(bronze: DataFrame, since: date, spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Silver rows for bronze rows dated on or after ``since``, equal to a full recomputation."""
    recent = bronze.where(F.col("Date") >= date_lit(since))
    frames = history_before(bronze, since, spec.history_rows).unionByName(recent)
    return add_indicators(frames, spec).where(F.col("Date") >= date_lit(since)).select(*SILVER_COLUMNS)


def extend_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, since: date,
                  spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Append silver rows for days on or after ``since`` that the layer does not hold yet.

    Older rows are never rewritten. Days already present are skipped, so a restart after a
    stop neither loses nor repeats a day (each ticker's new days land in one file, all or none).
    Returns the computed rows for days on or after ``since``.
    """
    computed = silver_since(bronze, since, spec)
    present = read_layer(spark, silver_path, SILVER_SCHEMA).where(F.col("Date") >= date_lit(since)).select("ticker", "Date")
    append_layer(computed.join(present, ["ticker", "Date"], "left_anti"), silver_path)
    return computed


def restate_silver(spark: SparkSession, corrected: DataFrame, silver_path: str, since: date,
                   spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Rewrite the silver rows dated on or after ``since`` from the corrected bronze bars.

    Rows before ``since`` are copied unchanged; only tickers with rows on or after it are
    rewritten. The new folders are staged first, so a rerun gives the same layer. Returns the
    restated rows.
    """
    restated = silver_since(corrected, since, spec)
    finish_publish(spark, silver_path, SILVER_SCHEMA)
    kept = read_layer(spark, silver_path, SILVER_SCHEMA).where(F.col("Date") < date_lit(since))
    touched = kept.join(restated.select("ticker").distinct(), "ticker", "left_semi")
    publish_tickers(spark, touched.select(*SILVER_COLUMNS).unionByName(restated), silver_path, SILVER_SCHEMA)
    return restated
