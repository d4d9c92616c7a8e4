"""A test of the usual trading signals: what a ticker's close did after each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import is_number
from barlake.operators.indicators import SILVER_SQL

#: Rows of a ticker before the first that can be an event; its averages are complete from there on.
WARM_UP_ROWS = 50
#: Rows ahead that a signal's return is taken over.
AHEAD_ROWS = 20


def _signals() -> dict[str, Column]:
    """When each signal occurs. `before` holds the previous row; values that are no numbers are NULL, so no comparison holds."""
    now, before = F.col, lambda c: F.col(f"before.{c}")
    return {
        "golden_cross": (now("sma_20") > now("sma_50")) & (before("sma_20") <= before("sma_50")),
        "death_cross": (now("sma_20") < now("sma_50")) & (before("sma_20") >= before("sma_50")),
        "oversold": (now("rsi_14") < 30) & (before("rsi_14") >= 30),
        "overbought": (now("rsi_14") > 70) & (before("rsi_14") <= 70),
        "above_band": (now("Close") > now("bb_upper")) & (before("Close") <= before("bb_upper")),
        "below_band": (now("Close") < now("bb_lower")) & (before("Close") >= before("bb_lower")),
        "any_row": F.lit(True),
    }


def signal_backtest(silver: DataFrame) -> DataFrame:
    """One row per signal: its `events`, how many have a return `AHEAD_ROWS` rows later, their mean and the share above 0.

    `any_row` counts every row, as the ordinary day to compare with. All signals are counted in one aggregation.
    """
    read = ("Close", "sma_20", "sma_50", "rsi_14", "bb_upper", "bb_lower")
    rows = silver.select("ticker", "Date", *(F.when(is_number(c), F.col(c)).alias(c) for c in read))
    series = Window.partitionBy("ticker").orderBy("Date")
    rows = rows.select(
        *read, F.lag(F.struct(*read)).over(series).alias("before"), F.row_number().over(series).alias("row"),
        (F.lead("Close", AHEAD_ROWS).over(series) / F.when(F.col("Close") != 0, F.col("Close")) - 1).alias("ahead"),
    ).where(F.col("row") > WARM_UP_ROWS)
    totals = []
    for name, occurs in _signals().items():
        ahead = F.when(occurs, F.col("ahead"))
        won = F.avg(F.when(ahead > 0, 1.0).when(ahead.isNotNull(), 0.0))
        totals.append(F.struct(F.lit(name).alias("signal"), F.count_if(occurs).alias("events"), F.count(ahead).alias("completed"), F.avg(ahead).alias("mean_return"), won.alias("win_rate")))
    return rows.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


# Reference SQL (DuckDB).
SIGNAL_BACKTEST_SQL = f"""
WITH numbers AS (
  SELECT ticker, "Date", nullif("Close", 'nan') AS c, nullif(sma_20, 'nan') AS s, nullif(sma_50, 'nan') AS l, nullif(rsi_14, 'nan') AS r,
         nullif(bb_upper, 'nan') AS hi, nullif(bb_lower, 'nan') AS lo
  FROM ({SILVER_SQL})),
series AS (
  SELECT *, row_number() OVER w AS n, lag(c) OVER w AS pc, lag(s) OVER w AS ps, lag(l) OVER w AS pl, lag(r) OVER w AS pr, lag(hi) OVER w AS phi,
         lag(lo) OVER w AS plo, lead(c, 20) OVER w / nullif(c, 0) - 1 AS ahead
  FROM numbers WINDOW w AS (PARTITION BY ticker ORDER BY "Date")),
named AS (
  SELECT unnest(['golden_cross', 'death_cross', 'oversold', 'overbought', 'above_band', 'below_band', 'any_row']) AS signal),
events AS (
  SELECT signal, ahead FROM named, series
  WHERE n > 50 AND CASE signal
    WHEN 'golden_cross' THEN s > l AND ps <= pl WHEN 'death_cross' THEN s < l AND ps >= pl
    WHEN 'oversold' THEN r < 30 AND pr >= 30 WHEN 'overbought' THEN r > 70 AND pr <= 70
    WHEN 'above_band' THEN c > hi AND pc <= phi WHEN 'below_band' THEN c < lo AND pc >= plo ELSE true END)
SELECT n.signal, count(e.signal) AS events, count(ahead) AS completed, avg(ahead) AS mean_return,
       avg(CASE WHEN ahead > 0 THEN 1.0 WHEN ahead IS NOT NULL THEN 0.0 END) AS win_rate
FROM named n LEFT JOIN events e ON e.signal = n.signal GROUP BY n.signal
"""
