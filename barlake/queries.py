"""Named queries over a folder of bar tables (``<folder>/<table>.parquet``).

Each function takes a session and the folder and returns a DataFrame; the defaults are the
parameters of the bundled tables (reference date 2027-01-01, ingest range 2022-01-01 to
2027-01-01). Queries that write layers (the jobs and sinks) put them in a new folder under the
session's checkpoint folder and return the layer read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import analytics, as_known, calendar, clean, dedup, deliveries, indicators, ingest, quality, reports, signals
from barlake.plans import coverage
from barlake.plans.bronze import bronze_job as run_bronze_job
from barlake.plans.bronze import bronze_rows
from barlake.plans.gold import gold_job as run_gold_job
from barlake.plans.ingest import ingest_job as run_ingest_job
from barlake.plans.refresh import full_refresh as run_full_refresh
from barlake.plans.run_report import run_report as run_reported_jobs
from barlake.plans.silver import silver_job as run_silver_job
from barlake.plans.silver import silver_rows
from barlake.plans.staging import publish_staging, staging_rows
from barlake.plans.versions import build_history
from barlake.schema import BRONZE_SCHEMA, REBASED_SCHEMA, SILVER_SCHEMA
from barlake.settings import DEFAULT_LIMITS
from barlake.sources.layers import layer_files, read_layer, read_raw, work_area, write_layer
from barlake.sources.tables import BarTables

AS_OF = date(2027, 1, 1)
INGEST_START = date(2022, 1, 1)
INGEST_END = date(2027, 1, 1)
RUN_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)
PREVIEW_TICKER = "QZX"


def _clean_raw(spark: SparkSession, folder: str) -> DataFrame:
    return clean.enforce_types(BarTables(spark, folder).raw)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver_rows(BarTables(spark, folder).bronze)


# Scans and sinks

def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bars exactly as stored, read with the fixed raw schema; their load profile is saved."""
    raw = read_raw(spark, BarTables(spark, folder).path("raw_bars"))
    reports.load_profile(raw).write.parquet(f"{work_area(spark, 'raw-scan')}/load")
    return raw


def feed_select(spark: SparkSession, folder: str, start: date = INGEST_START, end: date = INGEST_END) -> DataFrame:
    """Feed rows of the requested universe with Date in [start, end)."""
    t = BarTables(spark, folder)
    return ingest.select_feed(t.feed, t.universe, start, end)


def bronze_write(spark: SparkSession, folder: str, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """Validated bars written as a fresh bronze layer, read back with the explicit schema."""
    path = work_area(spark, "bronze-write")
    write_layer(bronze_rows(BarTables(spark, folder).raw, ingested_at), path, replace="all")
    return read_layer(spark, path, BRONZE_SCHEMA)


def silver_write(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows written as a fresh silver layer, read back with the explicit schema."""
    path = work_area(spark, "silver-write")
    write_layer(_silver(spark, folder), path, replace="all")
    return read_layer(spark, path, SILVER_SCHEMA)


def write_audit(spark: SparkSession, folder: str, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """Rows and data files per ticker folder of a freshly written bronze layer."""
    path = work_area(spark, "write-audit")
    write_layer(bronze_rows(BarTables(spark, folder).raw, ingested_at), path, replace="all")
    return layer_files(spark, path, BRONZE_SCHEMA)


# Projections and cleaning

def symbol_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed symbols with the ticker each gives (exchange suffix removed)."""
    return ingest.symbol_tickers(BarTables(spark, folder).feed)


def trim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored (ticker, sector) label pairs with their space-trimmed forms."""
    return clean.label_pairs(BarTables(spark, folder).raw)


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bars cleaned: calendar Date, typed values, trimmed labels, High/Low repaired."""
    return _clean_raw(spark, folder)


def repair_high(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw bar: stored High, High raised to Close where it was below, and whether it changed."""
    return clean.high_repairs(BarTables(spark, folder).raw)


def repair_low(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw bar: stored Low, Low lowered to Close where it was above, and whether it changed."""
    return clean.low_repairs(BarTables(spark, folder).raw)


def lineage_columns(spark: SparkSession, folder: str, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """Cleaned raw bars stamped with the run time and the producing job's name."""
    return clean.stamp_lineage(_clean_raw(spark, folder), ingested_at)


def staging_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows over the bronze bars under the sixteen staging column names."""
    return staging_rows(_silver(spark, folder))


# Joins with the dimensions

def sector_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker of the feed with its sector, Unknown when the sector map has none."""
    t = BarTables(spark, folder)
    return ingest.feed_sectors(t.feed, t.sectors)


def ingest_coverage(spark: SparkSession, folder: str, start: date = INGEST_START, end: date = INGEST_END) -> DataFrame:
    """Per requested symbol: rows the ingest keeps in range and whether it succeeded."""
    t = BarTables(spark, folder)
    return ingest.ingest_coverage(t.feed, t.universe, start, end)


def sector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols per sector label, Unknown included."""
    t = BarTables(spark, folder)
    return ingest.sector_coverage(t.universe, t.sectors)


# Aggregations and profiles

def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct stored ticker strings of the raw bars."""
    return reports.load_profile(BarTables(spark, folder).raw)


def approx_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and an approximate distinct-ticker count of the raw bars."""
    return reports.approx_load_profile(BarTables(spark, folder).raw)


def dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw bars before and after keeping one per (ticker, Date), and rows removed."""
    return dedup.dedup_stats(_clean_raw(spark, folder))


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector of the validated bars: distinct tickers, rows and mean close."""
    return reports.sector_summary(bronze_rows(BarTables(spark, folder).raw, RUN_TIME))


def sector_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The sector summary ranked by rows, largest first, at most twenty sectors."""
    return reports.sector_ranking(sector_summary(spark, folder))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector of the bronze bars: numeric closes and approximate quartiles."""
    return reports.approx_close_quantiles(BarTables(spark, folder).bronze)


def thin_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers of the cleaned raw bars with fewer rows than the minimum, with their span."""
    return quality.thin_tickers(_clean_raw(spark, folder))


def dedup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (ticker, Date) delivered more than once: how the copies differ, volume ties."""
    return dedup.dedup_conflicts(_clean_raw(spark, folder))


def layer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: trading days in the raw and bronze layers and the days only one has."""
    return reports.layer_reconcile(_clean_raw(spark, folder), BarTables(spark, folder).bronze)


def feed_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bars delivered at several fetch times and how far later deliveries moved the close."""
    return reports.feed_revision_audit(BarTables(spark, folder).feed)


def late_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows per lateness bucket (UTC fetch day minus trading day)."""
    return reports.late_delivery_profile(BarTables(spark, folder).feed)


# Quality checks

def dq_report(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The ten quality checks over the cleaned raw bars, with the overall verdict."""
    return quality.quality_report(_clean_raw(spark, folder), DEFAULT_LIMITS, as_of)


def _check(name: str):
    def run(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
        return quality.single_check(_clean_raw(spark, folder), name, DEFAULT_LIMITS, as_of)

    run.__name__ = f"dq_{name}"
    run.__doc__ = f"The {name} quality check over the cleaned raw bars, as one row."
    return run


dq_row_count = _check("row_count")
dq_null_close = _check("null_close")
dq_null_volume = _check("null_volume")
dq_price_range = _check("price_range")
dq_high_gte_low = _check("high_gte_low")
dq_high_gte_close = _check("high_gte_close")
dq_date_range = _check("date_range")
dq_min_rows_per_ticker = _check("min_rows_per_ticker")
dq_no_future_dates = _check("no_future_dates")
dq_volume_positive = _check("volume_positive")


def dq_violation_rows(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Every cleaned raw bar breaking a row-level rule, with the rules it breaks."""
    return quality.violation_rows(_clean_raw(spark, folder), DEFAULT_LIMITS, as_of)


def quality_by_ticker(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The row-level check counts of the cleaned raw bars per ticker."""
    return quality.quality_by_ticker(_clean_raw(spark, folder), DEFAULT_LIMITS, as_of)


def quality_by_fetch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, impossible and out-of-range values per fetch run, as delivered."""
    return quality.quality_by_fetch_run(BarTables(spark, folder).feed)


# Deduplication and indicators

def dedup_max_volume(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned raw bar per (ticker, Date): highest volume, then the fixed tie-break."""
    return dedup.keep_best_bar(_clean_raw(spark, folder))


def _indicator(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return indicators.indicator_only(BarTables(spark, folder).bronze, name)

    run.__name__ = name
    run.__doc__ = f"(ticker, Date, {name}) over the bronze bars."
    return run


log_return = _indicator("log_return")
sma_20 = _indicator("sma_20")
sma_50 = _indicator("sma_50")
rsi_14 = _indicator("rsi_14")
volatility_30d = _indicator("volatility_30d")


def rolling_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, Date, 20-row sample deviation of Close) over the bronze bars."""
    bars = BarTables(spark, folder).bronze.select("ticker", "Date", "Close")
    out = indicators.with_rolling_stddev(bars, 20, "stddev_20")
    return out.select("ticker", "Date", "stddev_20")


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, Date, upper band, lower band, width) over the bronze bars."""
    bars = BarTables(spark, folder).bronze.select("ticker", "Date", "Close")
    out = indicators.with_bollinger_bands(bars)
    return out.select("ticker", "Date", "bb_upper", "bb_lower", "bb_width")


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, Date, change, gain, loss) of the close-to-close change over the bronze bars."""
    bars = BarTables(spark, folder).bronze.select("ticker", "Date", "Close")
    out = indicators.with_gain_loss(bars)
    return out.select("ticker", "Date", "change", "gain", "loss")


# Top-k views over the indicators

def latest_bars(spark: SparkSession, folder: str, ticker: str = PREVIEW_TICKER) -> DataFrame:
    """The five newest indicator rows of one ticker, from its folder of a written silver layer."""
    path = f"{work_area(spark, 'latest-bars')}/silver"
    return run_silver_job(spark, BarTables(spark, folder).path("bronze_bars"), path, ticker).preview


def latest_bars_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest indicator rows of every ticker."""
    return reports.latest_bars_per_ticker(_silver(spark, folder))


def volatility_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector, the ten most volatile tickers on their latest trading day."""
    return reports.volatility_leaders(_silver(spark, folder))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker of the bronze bars: weekdays without a bar between its first and last bar."""
    return reports.trading_gaps(BarTables(spark, folder).bronze)


def sector_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and day: how many tickers moved and their mean, least and greatest log return."""
    return reports.sector_daily_returns(_silver(spark, folder))


def range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker of the bronze bars: the spread of its daily range relative to the close."""
    return analytics.range_profile(BarTables(spark, folder).bronze)


def ticker_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: how it moves with the market, and its worst fall from a peak."""
    return analytics.ticker_risk(_silver(spark, folder))


def rebase_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered bars on the newest delivery's adjustment, stored as a layer."""
    path = f"{work_area(spark, 'rebased')}/bars"
    write_layer(deliveries.rebased_bars(deliveries.feed_bars(BarTables(spark, folder).feed)), path)
    return read_layer(spark, path, REBASED_SCHEMA)


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every delivered bar with its validity period, stored as a history."""
    return build_history(spark, BarTables(spark, folder).feed, f"{work_area(spark, 'versions')}/history")


def rolling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Different tickers delivered over the days up to each one, from stored daily summaries."""
    return coverage.rolling_coverage(coverage.build_coverage(spark, BarTables(spark, folder).feed, f"{work_area(spark, 'coverage')}/days"))


def peer_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """For each ticker, the five others whose daily returns move most closely with its own."""
    return analytics.peer_tickers(_silver(spark, folder))


def indicators_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's indicators as they stood after each fetch."""
    return as_known.indicators_as_known(deliveries.feed_bars(BarTables(spark, folder).feed))


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What closes did after each of the usual trading signals, beside an ordinary day."""
    return signals.signal_backtest(_silver(spark, folder))


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The exchange's sessions as the bars show them, stored as a table."""
    path = f"{work_area(spark, 'calendar')}/days"
    calendar.trading_calendar(BarTables(spark, folder).bronze).write.parquet(path)
    return spark.read.parquet(path)


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the sessions without a bar, holidays not counted."""
    return calendar.session_gaps(BarTables(spark, folder).bronze, trading_calendar(spark, folder))


def bar_freshness(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Per requested symbol: newest validated bar, its lag in weekdays, and whether it is stale."""
    t = BarTables(spark, folder)
    return reports.bar_freshness(t.universe, t.bronze, as_of)


# Jobs

def ingest_job(spark: SparkSession, folder: str, start: date = INGEST_START, end: date = INGEST_END) -> DataFrame:
    """The raw layer landed from the feed, read back."""
    t = BarTables(spark, folder)
    root = work_area(spark, "ingest")
    run = run_ingest_job(spark, t.feed, t.universe, t.sectors, f"{root}/raw", start, end, report_path=f"{root}/reports")
    return run.raw


def bronze_job(spark: SparkSession, folder: str, as_of: date = AS_OF, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """The bronze layer validated from the raw bars, read back."""
    root = work_area(spark, "bronze")
    run = run_bronze_job(spark, BarTables(spark, folder).path("raw_bars"), f"{root}/bronze", as_of=as_of,
                         ingested_at=ingested_at, report_path=f"{root}/reports")
    return run.bronze


def silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer computed from the bronze bars, read back."""
    root = work_area(spark, "silver")
    run = run_silver_job(spark, BarTables(spark, folder).path("bronze_bars"), f"{root}/silver", PREVIEW_TICKER,
                         report_path=f"{root}/reports")
    return run.silver


def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """The staging model published over a silver layer written from the bronze bars."""
    root = work_area(spark, "staging")
    run_silver_job(spark, BarTables(spark, folder).path("bronze_bars"), f"{root}/silver")
    return publish_staging(spark, f"{root}/silver")


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bars, returns and closing indicators per ticker, stored from the staging model."""
    return run_gold_job(staging_view(spark, folder), f"{work_area(spark, 'gold')}/monthly")


def run_report(spark: SparkSession, folder: str, as_of: date = AS_OF, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """What the bronze and silver jobs read, removed, checked and wrote, one row per job."""
    return run_reported_jobs(spark, BarTables(spark, folder).path("raw_bars"), work_area(spark, "run-report"), as_of, ingested_at)


def full_refresh(spark: SparkSession, folder: str, as_of: date = AS_OF, ingested_at: datetime = RUN_TIME) -> DataFrame:
    """The staging model after ingest, bronze, silver and staging, each through its layer."""
    t = BarTables(spark, folder)
    root = work_area(spark, "full-refresh")
    run = run_full_refresh(spark, t.feed, t.universe, t.sectors, root, INGEST_START, INGEST_END,
                           as_of=as_of, ingested_at=ingested_at)
    return run.staging
