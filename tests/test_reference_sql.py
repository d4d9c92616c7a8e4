"""Every deterministic named query against its reference SQL statement, run in DuckDB."""

import math

import pytest

from barlake import queries as q
from barlake.operators import analytics, as_known, calendar, clean, dedup, deliveries, indicators, ingest, quality, reports, signals
from barlake.plans import bronze, refresh
from tests.reference import compare, data_folder

CASES = {
    "repair_high": (q.repair_high, clean.HIGH_REPAIRS_SQL),
    "repair_low": (q.repair_low, clean.LOW_REPAIRS_SQL),
    "lineage_columns": (q.lineage_columns, clean.LINEAGE_SQL),
    "staging_projection": (q.staging_projection, reports.STAGING_SQL),
    "sector_enrich": (q.sector_enrich, ingest.FEED_SECTORS_SQL),
    "ingest_coverage": (q.ingest_coverage, ingest.INGEST_COVERAGE_SQL),
    "load_profile": (q.load_profile, reports.LOAD_PROFILE_SQL),
    "dedup_stats": (q.dedup_stats, dedup.DEDUP_STATS_SQL),
    "sector_summary": (q.sector_summary, reports.SECTOR_SUMMARY_SQL),
    "write_audit": (q.write_audit, bronze.WRITE_AUDIT_SQL),
    "volatility_leaders": (q.volatility_leaders, reports.VOLATILITY_LEADERS_SQL),
    "thin_tickers": (q.thin_tickers, quality.THIN_TICKERS_SQL),
    "dq_violation_rows": (q.dq_violation_rows, quality.VIOLATION_ROWS_SQL),
    "sector_coverage": (q.sector_coverage, ingest.SECTOR_COVERAGE_SQL),
    "dedup_conflicts": (q.dedup_conflicts, dedup.DEDUP_CONFLICTS_SQL),
    "ingest_job": (q.ingest_job, ingest.INGEST_JOB_SQL),
    "bronze_job": (q.bronze_job, bronze.BRONZE_JOB_SQL),
    "silver_job": (q.silver_job, indicators.SILVER_SQL),
    "staging_view": (q.staging_view, reports.STAGING_SQL),
    "full_refresh": (q.full_refresh, refresh.FULL_REFRESH_SQL),
    "dq_row_count": (q.dq_row_count, quality.ROW_COUNT_CHECK_SQL),
    "dq_null_close": (q.dq_null_close, quality.NULL_CLOSE_CHECK_SQL),
    "dq_null_volume": (q.dq_null_volume, quality.NULL_VOLUME_CHECK_SQL),
    "dq_price_range": (q.dq_price_range, quality.PRICE_RANGE_CHECK_SQL),
    "dq_high_gte_low": (q.dq_high_gte_low, quality.HIGH_GTE_LOW_CHECK_SQL),
    "dq_high_gte_close": (q.dq_high_gte_close, quality.HIGH_GTE_CLOSE_CHECK_SQL),
    "dq_date_range": (q.dq_date_range, quality.DATE_RANGE_CHECK_SQL),
    "dq_min_rows_per_ticker": (q.dq_min_rows_per_ticker, quality.MIN_ROWS_CHECK_SQL),
    "dq_no_future_dates": (q.dq_no_future_dates, quality.NO_FUTURE_DATES_CHECK_SQL),
    "dq_volume_positive": (q.dq_volume_positive, quality.VOLUME_POSITIVE_CHECK_SQL),
    "latest_bars": (q.latest_bars, reports.LATEST_BARS_SQL),
    "sector_ranking": (q.sector_ranking, reports.SECTOR_RANKING_SQL),
    "latest_bars_per_ticker": (q.latest_bars_per_ticker, reports.LATEST_BARS_PER_TICKER_SQL),
    "quality_by_ticker": (q.quality_by_ticker, quality.QUALITY_BY_TICKER_SQL),
    "quality_by_fetch_run": (q.quality_by_fetch_run, quality.QUALITY_BY_FETCH_RUN_SQL),
    "layer_reconcile": (q.layer_reconcile, reports.LAYER_RECONCILE_SQL),
    "feed_revision_audit": (q.feed_revision_audit, reports.FEED_REVISION_AUDIT_SQL),
    "late_delivery_profile": (q.late_delivery_profile, reports.LATE_DELIVERY_PROFILE_SQL),
    "feed_select": (q.feed_select, ingest.SELECTED_FEED_SQL),
    "raw_scan": (q.raw_scan, "SELECT * FROM raw_bars"),
    "bronze_write": (q.bronze_write, bronze.BRONZE_JOB_SQL),
    "silver_write": (q.silver_write, indicators.SILVER_SQL),
    "symbol_normalize": (q.symbol_normalize, ingest.SYMBOL_TICKERS_SQL),
    "enforce_types": (q.enforce_types, clean.ENFORCE_TYPES_SQL),
    "trim_labels": (q.trim_labels, clean.LABEL_PAIRS_SQL),
    "dq_report": (q.dq_report, quality.QUALITY_REPORT_SQL),
    "dedup_max_volume": (q.dedup_max_volume, dedup.BEST_BARS_SQL),
    "log_return": (q.log_return, indicators.LOG_RETURN_SQL),
    "sma_20": (q.sma_20, indicators.SMA_20_SQL),
    "sma_50": (q.sma_50, indicators.SMA_50_SQL),
    "rolling_stddev": (q.rolling_stddev, indicators.ROLLING_STDDEV_SQL),
    "bollinger_bands": (q.bollinger_bands, indicators.BOLLINGER_BANDS_SQL),
    "gain_loss": (q.gain_loss, indicators.GAIN_LOSS_SQL),
    "rsi_14": (q.rsi_14, indicators.RSI_14_SQL),
    "volatility_30d": (q.volatility_30d, indicators.VOLATILITY_30D_SQL),
    "trading_gaps": (q.trading_gaps, reports.TRADING_GAPS_SQL),
    "sector_daily_returns": (q.sector_daily_returns, reports.SECTOR_DAILY_RETURNS_SQL),
    "bar_freshness": (q.bar_freshness, reports.BAR_FRESHNESS_SQL),
    "range_profile": (q.range_profile, analytics.RANGE_PROFILE_SQL),
    "ticker_risk": (q.ticker_risk, analytics.TICKER_RISK_SQL),
    "rebase_adjustments": (q.rebase_adjustments, deliveries.REBASED_BARS_SQL),
    "bar_versions": (q.bar_versions, deliveries.BAR_VERSIONS_SQL),
    "peer_tickers": (q.peer_tickers, analytics.PEER_TICKERS_SQL),
    "indicators_as_known": (q.indicators_as_known, as_known.INDICATORS_AS_KNOWN_SQL),
    "signal_backtest": (q.signal_backtest, signals.SIGNAL_BACKTEST_SQL),
    "trading_calendar": (q.trading_calendar, calendar.TRADING_CALENDAR_SQL),
    "session_gaps": (q.session_gaps, calendar.SESSION_GAPS_SQL),
}

# The odd tables (nulls, repeated rows and keys) for the queries most exposed to them.
ODD_CASES = (
    "enforce_types", "dedup_max_volume", "dedup_conflicts", "dq_report", "dq_violation_rows",
    "ingest_job", "feed_revision_audit", "silver_job", "sector_summary", "layer_reconcile", "trading_gaps",
    "repair_high", "repair_low", "trim_labels", "symbol_normalize", "sector_enrich", "sector_coverage",
    "ingest_coverage", "feed_select", "quality_by_ticker", "quality_by_fetch_run", "thin_tickers",
    "late_delivery_profile", "load_profile", "dedup_stats", "bar_freshness",
    "rebase_adjustments", "bar_versions", "indicators_as_known", "peer_tickers", "trading_calendar", "session_gaps",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, name):
    query, sql = CASES[name]
    folder = data_folder("sf0.01")
    assert compare(query(spark, folder), folder, sql) == []


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_odd(spark, name):
    query, sql = CASES[name]
    folder = data_folder("odd")
    assert compare(query(spark, folder), folder, sql) == []


def test_approx_load_profile_within_bound(spark):
    folder = data_folder("sf0.01")
    got = q.approx_load_profile(spark, folder).collect()[0]
    exact = spark.read.parquet(f"{folder}/raw_bars.parquet")
    assert got.rows == exact.count()
    distinct = exact.where("ticker IS NOT NULL").select("ticker").distinct().count()
    assert abs(got.tickers_approx - distinct) <= 0.05 * distinct
    assert q.approx_load_profile(spark, folder).collect()[0] == got


def test_approx_quartiles_rank_error(spark):
    folder = data_folder("sf0.01")
    got = {r.sector: r for r in q.approx_close_quantiles(spark, folder).collect()}
    bars = spark.read.parquet(f"{folder}/bronze_bars.parquet").where("Close IS NOT NULL AND NOT isnan(Close)")
    closes = {}
    for r in bars.select("sector", "Close").collect():
        closes.setdefault(r.sector, []).append(r.Close)
    assert set(got) == set(closes)
    for sector, values in closes.items():
        values.sort()
        n = len(values)
        row = got[sector]
        assert row.n == n
        assert row.q25 <= row.median <= row.q75
        for p, v in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", ("late_delivery_profile", "quality_by_fetch_run", "feed_revision_audit", "lineage_columns"))
def test_independent_of_session_time_zone(spark, name):
    query, sql = CASES[name]
    folder = data_folder("sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert compare(query(spark, folder), folder, sql) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
