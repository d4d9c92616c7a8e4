"""Per-ticker profiles and monthly figures over the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import is_number
from barlake.operators.correlation import most_correlated
from barlake.operators.indicators import SILVER_SQL
from barlake.settings import DEFAULT_LIMITS


def range_profile(bars: DataFrame) -> DataFrame:
    """Per ticker, how the daily range (High - Low) / Close is spread, to spot rounding artefacts.

    Only rows with numeric High, Low and a Close above 0 have a range. Quartiles are values that occur, never
    interpolated. Ranges of zero and closes exactly at the High or Low are counted.
    """
    priced = is_number("High") & is_number("Low") & is_number("Close") & (F.col("Close") > 0)
    span = F.when(priced, (F.col("High") - F.col("Low")) / F.col("Close"))
    quartile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY span)")
    return bars.select("ticker", "High", "Low", "Close", span.alias("span")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("span").alias("ranges"),
        F.min("span").alias("min_range"),
        quartile(0.25).alias("q25"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q75"),
        F.max("span").alias("max_range"),
        F.avg("span").alias("mean_range"),
        F.count_if(F.col("span").isNotNull() & (F.col("High") == F.col("Low"))).alias("zero_range"),
        F.count_if(F.col("span").isNotNull() & (F.col("High") == F.col("Close"))).alias("high_at_close"),
        F.count_if(F.col("span").isNotNull() & (F.col("Low") == F.col("Close"))).alias("low_at_close"),
    )


def ticker_risk(silver: DataFrame) -> DataFrame:
    """Per ticker: beta and correlation with the market, and the worst fall from a peak.

    The market's return of a day is the mean log return of all tickers that have one. A fall is measured from
    the greatest Close so far; `peak_date` is the first day with the peak before the earliest deepest point.
    """
    moves = silver.where(is_number("log_return")).select("ticker", "Date", "log_return")
    market = moves.groupBy("Date").agg(F.avg("log_return").alias("market"))
    enough = F.count(F.lit(1)) >= 2
    market_moves, own_moves = F.var_pop("market") > 0, F.var_pop("log_return") > 0
    together = moves.join(market, "Date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("returns"),
        F.when(enough & market_moves, F.covar_pop("log_return", "market") / F.var_pop("market")).alias("beta"),
        F.when(enough & market_moves & own_moves, F.corr("log_return", "market")).alias("correlation"),
    )
    so_far = Window.partitionBy("ticker").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    # The greatest struct is the highest close on its earliest day.
    peak = F.max(F.when(is_number("Close") & (F.col("Close") > 0), F.struct("Close", (-F.unix_date("Date")).alias("day")))).over(so_far)
    falls = silver.select("ticker", "Date", "Close", peak.alias("peak"))
    fall = F.struct((F.col("Close") / F.col("peak.Close") - 1).alias("depth"), "Date", F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"))
    deepest = falls.groupBy("ticker").agg(F.min(F.when(is_number("Close") & (F.col("Close") > 0), fall)).alias("fall"))
    return deepest.join(together, "ticker", "left").select(
        "ticker",
        F.coalesce("returns", F.lit(0).cast("bigint")).alias("returns"),
        "beta",
        "correlation",
        F.col("fall.depth").alias("max_drawdown"),
        F.col("fall.peak_date").alias("peak_date"),
        F.col("fall.Date").alias("trough_date"),
    )


def peer_tickers(silver: DataFrame, peers: int = 5, min_common: int = DEFAULT_LIMITS.min_rows_per_ticker) -> DataFrame:
    """Per ticker, the `peers` others whose log returns correlate most with its own, by sign: `rank`, `peer`, `correlation`, `common`.

    Two tickers are compared over the days on which both have a return. A pair counts from `min_common` such days on, unless one of the two
    never moves in them.
    """
    moves = F.when(is_number("log_return"), F.col("log_return"))
    found = most_correlated(silver, "ticker", "Date", moves, peers, min_common)
    return found.select(F.col("name").alias("ticker"), "rank", F.col("other").alias("peer"), "correlation", "common")


def monthly_bars(staging: DataFrame) -> DataFrame:
    """Per ticker and month of the staging model: the month's bar, its return, the sector's mean return, closing indicators.

    Prices skip missing values. A month's return is against the ticker's previous month with rows.
    """
    present = lambda c: F.when(is_number(c), F.struct("trade_date", c))
    last = F.max(F.struct("trade_date", "sector", "rsi_14", "volatility_30d"))
    months = staging.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min(present("open_price"))["open_price"].alias("open_price"),
        F.max(F.when(is_number("high_price"), F.col("high_price"))).alias("high_price"),
        F.min(F.when(is_number("low_price"), F.col("low_price"))).alias("low_price"),
        F.max(present("close_price"))["close_price"].alias("close_price"),
        F.sum("volume").alias("volume"),
        last.alias("last"),
    )
    before = F.lag("close_price").over(Window.partitionBy("ticker").orderBy("month"))
    months = months.withColumn("before", before).withColumn(
        "monthly_return", F.when(F.col("before") != 0, F.col("close_price") / F.col("before") - 1)
    ).withColumn("sector", F.col("last.sector"))
    sectors = months.groupBy(F.col("month").alias("_month"), F.col("sector").alias("_sector")).agg(F.avg("monthly_return").alias("sector_return"))
    joined = months.join(sectors, (F.col("month") == F.col("_month")) & F.col("sector").eqNullSafe(F.col("_sector")))
    return joined.select(
        "ticker", "month", "sector", "trading_days", "open_price", "high_price", "low_price", "close_price", "volume",
        "monthly_return", "sector_return", F.col("last.rsi_14").alias("rsi_14"), F.col("last.volatility_30d").alias("volatility_30d"),
    )


# Reference SQL (DuckDB).
RANGE_PROFILE_SQL = """
WITH spans AS (
  SELECT *, CASE WHEN NOT isnan("High") AND NOT isnan("Low") AND NOT isnan("Close") AND "Close" > 0 THEN ("High" - "Low") / "Close" END AS span
  FROM bronze_bars)
SELECT ticker, count(*) AS rows, count(span) AS ranges, min(span) AS min_range,
       quantile_disc(span, 0.25) AS q25, quantile_disc(span, 0.5) AS median, quantile_disc(span, 0.75) AS q75,
       max(span) AS max_range, avg(span) AS mean_range,
       count(*) FILTER (span IS NOT NULL AND "High" = "Low") AS zero_range,
       count(*) FILTER (span IS NOT NULL AND "High" = "Close") AS high_at_close,
       count(*) FILTER (span IS NOT NULL AND "Low" = "Close") AS low_at_close
FROM spans GROUP BY ticker
"""

TICKER_RISK_SQL = f"""
WITH silver AS ({SILVER_SQL}),
moves AS (SELECT ticker, "Date", log_return, avg(log_return) OVER (PARTITION BY "Date") AS market
          FROM silver WHERE log_return IS NOT NULL AND NOT isnan(log_return)),
together AS (
  SELECT ticker, count(*) AS returns,
         CASE WHEN count(*) >= 2 AND var_pop(market) > 0 THEN covar_pop(log_return, market) / var_pop(market) END AS beta,
         CASE WHEN count(*) >= 2 AND var_pop(market) > 0 AND var_pop(log_return) > 0 THEN corr(log_return, market) END AS correlation
  FROM moves GROUP BY ticker),
priced AS (SELECT ticker, "Date", "Close", max("Close") OVER (PARTITION BY ticker ORDER BY "Date") AS peak
           FROM silver WHERE "Close" > 0 AND NOT isnan("Close")),
troughs AS (SELECT ticker, "Date" AS trough_date, peak, "Close" / peak - 1 AS depth FROM priced
            QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "Close" / peak - 1, "Date") = 1)
SELECT t.ticker, coalesce(returns, 0) AS returns, beta, correlation, depth AS max_drawdown,
       (SELECT min("Date") FROM priced p WHERE p.ticker = t.ticker AND p."Close" = d.peak) AS peak_date, trough_date
FROM (SELECT DISTINCT ticker FROM silver) t LEFT JOIN together USING (ticker) LEFT JOIN troughs d USING (ticker)
"""

PEER_TICKERS_SQL = f"""
WITH m AS (SELECT ticker, "Date", log_return AS r FROM ({SILVER_SQL}) WHERE log_return IS NOT NULL AND NOT isnan(log_return)),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation, count(*) AS common
  FROM m a JOIN m b ON a."Date" = b."Date" AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
  HAVING count(*) >= {DEFAULT_LIMITS.min_rows_per_ticker} AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank, peer, correlation, common
FROM pairs QUALIFY rank <= 5
"""
