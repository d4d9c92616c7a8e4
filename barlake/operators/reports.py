"""Profiles, summaries, rankings, top-k views and audits over the bar layers.

All are aggregations with map-side combining, or rank-limited windows that Spark plans as a
per-partition group limit before the shuffle, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import date_lit, is_number, round_half_up, strip_spaces, symbol_to_ticker, utc_date
from barlake.operators.calendar import weekdays_between
from barlake.functions.sql import round_half_up_sql
from barlake.operators.indicators import SILVER_SQL
from barlake.operators.clean import CLEAN_RAW_SQL
from barlake.operators.dedup import BEST_BARS_SQL
from barlake.schema import INDICATOR_COLUMNS

PREVIEW_COLUMNS = ("Date", "Close", "sma_20", "sma_50", "rsi_14", "bb_upper", "bb_lower", "volatility_30d", "log_return")


def load_profile(raw: DataFrame) -> DataFrame:
    """Rows (duplicates included) and distinct ticker strings (NULL counts as one)."""
    per_ticker = raw.groupBy("ticker").count()
    return per_ticker.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("tickers"),
    )


def approx_load_profile(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL tickers (deterministic)."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ticker", rsd=relative_error).cast("bigint").alias("tickers_approx"),
    )


def sector_summary(bars: DataFrame) -> DataFrame:
    """Per sector label (NULL a group of its own): distinct tickers, rows, mean close to 2 places."""
    return bars.groupBy("sector").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
        round_half_up(F.avg("Close"), 2).alias("avg_close_AUD"),
    )


def sector_ranking(summary: DataFrame, limit: int = 20) -> DataFrame:
    """Sectors by rows descending, then sector ascending with NULL last; the first ``limit``."""
    order = [F.col("rows").desc(), F.col("sector").asc_nulls_last()]
    top = summary.orderBy(*order).limit(limit)
    # The unpartitioned window numbers at most ``limit`` rows, after the top-k has been taken.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "sector",
        "tickers",
        "rows",
        "avg_close_AUD",
    )


def latest_bars(silver: DataFrame, ticker: str, n: int = 5) -> DataFrame:
    """The ``n`` newest indicator rows of one ticker (exact match), position 1 the newest.

    The ticker filter sits on the partition key, so it reaches the scan (or the layer's folders).
    """
    one = silver.where(F.col("ticker") == F.lit(ticker))
    ranked = one.withColumn("position", F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("Date").desc())))
    return ranked.where(F.col("position") <= n).select(F.col("position").cast("int"), *PREVIEW_COLUMNS)


def latest_bars_per_ticker(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest indicator rows of every ticker."""
    ranked = silver.withColumn("position", F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("Date").desc())))
    return ranked.where(F.col("position") <= n).select(
        "ticker", F.col("position").cast("int"), "Date", "sector",
        "Close", "sma_20", "sma_50", "rsi_14", "bb_upper", "bb_lower", "volatility_30d", "log_return",
    )


def volatility_leaders(silver: DataFrame, n: int = 10) -> DataFrame:
    """Per sector, the ``n`` most volatile tickers on their latest trading day.

    The latest row per ticker is an aggregate (max of a struct led by Date), so the ranking only
    sees one row per ticker.
    """
    latest = silver.groupBy("ticker").agg(F.max(F.struct("Date", "volatility_30d", "sector")).alias("_last"))
    rows = latest.select(
        "ticker",
        F.col("_last.Date").alias("Date"),
        F.col("_last.volatility_30d").alias("volatility_30d"),
        F.col("_last.sector").alias("sector"),
    ).where(F.col("volatility_30d").isNotNull())
    rank = F.row_number().over(Window.partitionBy("sector").orderBy(F.col("volatility_30d").desc(), F.col("ticker").asc()))
    return rows.withColumn("position", rank).where(F.col("position") <= n).select(
        "sector", F.col("position").cast("int"), "ticker", "Date", "volatility_30d"
    )


def approx_close_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector: exact count of numeric closes and approximate quartiles (rank error n/accuracy)."""
    numeric = bars.where(is_number("Close"))
    quartiles = F.percentile_approx("Close", [0.25, 0.5, 0.75], accuracy)
    return numeric.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), quartiles.alias("_q")).select(
        "sector", "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
    )


def layer_reconcile(raw_clean: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per ticker: trading days in the raw and bronze layers and the days only one of them has.

    Days from both layers are unioned and aggregated twice (per day, per ticker) - no join.
    """
    raw_days = raw_clean.select(strip_spaces("ticker").alias("ticker"), "Date",
                                F.lit(1).alias("in_raw"), F.lit(0).alias("in_bronze"))
    bronze_days = bronze.select(strip_spaces("ticker").alias("ticker"), "Date",
                                F.lit(0).alias("in_raw"), F.lit(1).alias("in_bronze"))
    days = (
        raw_days.unionByName(bronze_days)
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker", "Date")
        .agg(F.max("in_raw").alias("in_raw"), F.max("in_bronze").alias("in_bronze"))
    )
    per_ticker = days.groupBy("ticker").agg(
        F.sum("in_raw").cast("bigint").alias("raw_days"),
        F.sum("in_bronze").cast("bigint").alias("bronze_days"),
        F.count_if((F.col("in_raw") == 1) & (F.col("in_bronze") == 0)).alias("only_raw"),
        F.count_if((F.col("in_raw") == 0) & (F.col("in_bronze") == 1)).alias("only_bronze"),
    )
    return per_ticker.withColumn("matched", (F.col("only_raw") == 0) & (F.col("only_bronze") == 0))


def feed_revision_audit(feed: DataFrame) -> DataFrame:
    """Bars delivered at two or more fetch times, and how far later deliveries revised the close."""
    close_ok = F.when(is_number("Close"), F.col("Close"))
    per_delivery = feed.groupBy("symbol", "Date", "fetched_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("Close").alias("close_at"),
        F.min(close_ok).alias("lo"),
        F.max(close_ok).alias("hi"),
    )
    per_bar = per_delivery.groupBy("symbol", "Date").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("runs"),
        F.min(F.struct("fetched_at", "close_at")).alias("_first"),
        F.max(F.struct("fetched_at", "close_at")).alias("_last"),
        F.min("lo").alias("min_close"),
        F.max("hi").alias("max_close"),
    )
    return per_bar.where(F.col("runs") >= 2).select(
        "symbol", "Date", "deliveries", "runs",
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.close_at").alias("first_close"),
        F.col("_last.close_at").alias("last_close"),
        "min_close", "max_close",
        (F.col("min_close") < F.col("max_close")).alias("revised"),
    )


def late_delivery_profile(feed: DataFrame) -> DataFrame:
    """Rows, symbols, runs and the greatest lag per lateness bucket (lag = UTC fetch day - trading day)."""
    lag = F.datediff(utc_date("fetched_at"), F.to_date("Date"))
    bucket = (
        F.when(F.col("lag") < 0, "future")
        .when(F.col("lag") <= 7, "week")
        .when(F.col("lag") <= 31, "month")
        .when(F.col("lag") <= 366, "year")
        .otherwise("older")
    )
    staged = feed.select("symbol", "run_id", lag.alias("lag")).withColumn("bucket", bucket)
    return staged.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("run_id").alias("runs"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def trading_gaps(bronze: DataFrame) -> DataFrame:
    """Per ticker: bars, date span, weekdays without a bar between consecutive bars, longest gap.

    Holidays count as missing weekdays; weekends never do.
    """
    previous = F.lag("Date").over(Window.partitionBy("ticker").orderBy("Date"))
    days = bronze.select("ticker", "Date", previous.alias("_prev"))
    gaps = days.withColumn("_gap", F.when(F.col("_prev").isNotNull(), weekdays_between(F.col("_prev"), F.col("Date"))))
    return gaps.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("missing_weekdays"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_weekdays"),
    )


def sector_daily_returns(silver: DataFrame) -> DataFrame:
    """Per sector and trading day: tickers with a log return, and its mean, least and greatest value."""
    return silver.groupBy("sector", "Date").agg(
        F.count("log_return").alias("tickers"),
        F.avg("log_return").alias("mean_log_return"),
        F.min("log_return").alias("min_log_return"),
        F.max("log_return").alias("max_log_return"),
    )


def bar_freshness(universe: DataFrame, bronze: DataFrame, as_of, max_lag_weekdays: int = 5) -> DataFrame:
    """Per requested symbol: its newest validated bar and how many weekdays it lags ``as_of``.

    ``stale`` is true when the lag exceeds ``max_lag_weekdays`` or the symbol has no bar at all.
    """
    newest = bronze.groupBy("ticker").agg(F.max("Date").alias("last_date"))
    symbols = universe.select("symbol", symbol_to_ticker("symbol").alias("ticker"))
    lag = weekdays_between(F.col("last_date"), F.date_add(date_lit(as_of), 1))
    return (
        symbols.join(newest, "ticker", "left")
        .withColumn("lag_weekdays", F.when(F.col("last_date").isNotNull(), lag))
        .select(
            "symbol", "ticker", "last_date", "lag_weekdays",
            F.coalesce(F.col("lag_weekdays") > F.lit(max_lag_weekdays), F.lit(True)).alias("stale"),
        )
    )


# Reference SQL (DuckDB).
def _r(expr: str, places: int) -> str:
    return round_half_up_sql(expr, places)


def staging_sql(silver: str = SILVER_SQL) -> str:
    return f"""
WITH silver AS ({silver})
SELECT ticker, sector, "Date" AS trade_date, "Open" AS open_price, "High" AS high_price, "Low" AS low_price,
       "Close" AS close_price, "Volume" AS volume, {", ".join(INDICATOR_COLUMNS)}
FROM silver
"""


STAGING_SQL = staging_sql()

LOAD_PROFILE_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS tickers
FROM (SELECT ticker, count(*) AS n FROM raw_bars GROUP BY ticker)
"""

APPROX_LOAD_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers_approx FROM raw_bars
"""

SECTOR_SUMMARY_SQL = f"""
WITH bronze AS ({BEST_BARS_SQL})
SELECT sector, count(DISTINCT ticker) AS tickers, count(*) AS rows, {_r('avg("Close")', 2)} AS avg_close_AUD
FROM bronze GROUP BY sector
"""

SECTOR_RANKING_SQL = f"""
WITH s AS ({SECTOR_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sector ASC NULLS LAST) AS INTEGER) AS position,
       sector, tickers, rows, avg_close_AUD
FROM s ORDER BY rows DESC, sector ASC NULLS LAST LIMIT 20
"""

LATEST_BARS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY "Date" DESC) AS position FROM silver WHERE ticker = 'QZX')
SELECT CAST(position AS INTEGER) AS position, "Date", "Close", sma_20, sma_50, rsi_14, bb_upper, bb_lower,
       volatility_30d, log_return
FROM r WHERE position <= 5
"""

LATEST_BARS_PER_TICKER_SQL = f"""
WITH silver AS ({SILVER_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "Date" DESC) AS position FROM silver)
SELECT ticker, CAST(position AS INTEGER) AS position, "Date", sector, "Close", sma_20, sma_50, rsi_14, bb_upper,
       bb_lower, volatility_30d, log_return
FROM r WHERE position <= 5
"""

VOLATILITY_LEADERS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
last AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "Date" DESC) AS _rn FROM silver),
cand AS (SELECT * FROM last WHERE _rn = 1 AND volatility_30d IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY volatility_30d DESC, ticker ASC) AS position FROM cand)
SELECT sector, CAST(position AS INTEGER) AS position, ticker, "Date", volatility_30d FROM r WHERE position <= 10
"""

LAYER_RECONCILE_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
r AS (SELECT DISTINCT ticker, "Date" FROM clean WHERE ticker IS NOT NULL),
b AS (SELECT DISTINCT trim(ticker, ' ') AS ticker, "Date" FROM bronze_bars WHERE ticker IS NOT NULL),
d AS (
  SELECT coalesce(r.ticker, b.ticker) AS ticker, r.ticker IS NOT NULL AS in_raw, b.ticker IS NOT NULL AS in_bronze
  FROM r FULL OUTER JOIN b ON r.ticker = b.ticker AND r."Date" = b."Date")
SELECT ticker,
       count(*) FILTER (WHERE in_raw) AS raw_days,
       count(*) FILTER (WHERE in_bronze) AS bronze_days,
       count(*) FILTER (WHERE in_raw AND NOT in_bronze) AS only_raw,
       count(*) FILTER (WHERE in_bronze AND NOT in_raw) AS only_bronze,
       count(*) FILTER (WHERE in_raw AND NOT in_bronze) = 0 AND count(*) FILTER (WHERE in_bronze AND NOT in_raw) = 0 AS matched
FROM d GROUP BY ticker
"""

FEED_REVISION_AUDIT_SQL = """
WITH d AS (
  SELECT symbol, "Date", fetched_at, count(*) AS n, max("Close") AS close_at,
         min(CASE WHEN NOT isnan("Close") THEN "Close" END) AS lo,
         max(CASE WHEN NOT isnan("Close") THEN "Close" END) AS hi
  FROM bar_feed GROUP BY symbol, "Date", fetched_at)
SELECT symbol, "Date", CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS runs,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       (list(close_at ORDER BY fetched_at))[1] AS first_close, (list(close_at ORDER BY fetched_at DESC))[1] AS last_close,
       min(lo) AS min_close, max(hi) AS max_close, min(lo) < max(hi) AS revised
FROM d GROUP BY symbol, "Date" HAVING count(*) >= 2
"""

LATE_DELIVERY_PROFILE_SQL = """
WITH l AS (
  SELECT symbol, run_id,
         CAST(date_diff('day', CAST("Date" AS DATE), CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS lag
  FROM bar_feed),
b AS (
  SELECT *, CASE WHEN lag < 0 THEN 'future' WHEN lag <= 7 THEN 'week' WHEN lag <= 31 THEN 'month'
                 WHEN lag <= 366 THEN 'year' ELSE 'older' END AS bucket
  FROM l)
SELECT bucket, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT run_id) AS runs,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM b GROUP BY bucket
"""

APPROX_CLOSE_QUANTILES_SQL = """
SELECT sector, count(*) AS n,
       quantile_disc("Close", 0.25) AS q25, quantile_disc("Close", 0.5) AS median, quantile_disc("Close", 0.75) AS q75
FROM bronze_bars WHERE "Close" IS NOT NULL AND NOT isnan("Close") GROUP BY sector
"""

# Brute force: weekdays counted one by one from a generated calendar.
_WEEKDAYS_BETWEEN_SQL = """len(list_filter(generate_series(CAST({a} AS TIMESTAMP) + INTERVAL 1 DAY,
    CAST({b} AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda d: dayofweek(d) BETWEEN 1 AND 5))"""

TRADING_GAPS_SQL = f"""
WITH b AS (SELECT ticker, "Date", lag("Date") OVER (PARTITION BY ticker ORDER BY "Date") AS prev FROM bronze_bars),
g AS (SELECT ticker, "Date", CASE WHEN prev IS NOT NULL THEN {_WEEKDAYS_BETWEEN_SQL.format(a="prev", b='"Date"')} END AS gap FROM b)
SELECT ticker, count(*) AS bars, min("Date") AS first_date, max("Date") AS last_date,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_weekdays, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_weekdays
FROM g GROUP BY ticker
"""

SECTOR_DAILY_RETURNS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT sector, "Date", count(log_return) AS tickers, avg(log_return) AS mean_log_return,
       min(log_return) AS min_log_return, max(log_return) AS max_log_return
FROM silver GROUP BY sector, "Date"
"""

BAR_FRESHNESS_SQL = f"""
WITH newest AS (SELECT ticker, max("Date") AS last_date FROM bronze_bars GROUP BY ticker),
s AS (SELECT symbol, replace(symbol, '.AX', '') AS ticker FROM symbol_universe),
j AS (
  SELECT s.symbol, s.ticker, n.last_date,
         CASE WHEN n.last_date IS NOT NULL THEN CAST({_WEEKDAYS_BETWEEN_SQL.format(a="n.last_date", b="DATE '2027-01-02'")} AS INTEGER) END AS lag_weekdays
  FROM s LEFT JOIN newest n ON n.ticker = s.ticker)
SELECT symbol, ticker, last_date, lag_weekdays, coalesce(lag_weekdays > 5, true) AS stale FROM j
"""
