"""Per-ticker technical indicators over rows in date order.

"Days" are rows: an n-row frame is the row and up to n-1 rows before it, with no calendar and no
warm-up masking. Means skip NULL closes (which still take a frame slot); deviations are sample
ones and NULL below two values. Everything is computed in two window passes that share one
partitioning and one sort: lags first, then the trailing frames, which read the lagged values.
Rounding happens once, at the end, and no rounded value feeds another indicator.

Input must be unique on (ticker, Date) - deduplicate first - and date filters belong after the
indicators, since filtering first would cut off the history their frames read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import round_half_up
from barlake.functions.sql import round_half_up_sql
from barlake.schema import INDICATOR_COLUMNS
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec

# Decimal places of each rounded indicator.
ROUNDING = {
    "log_return": 6,
    "sma_20": 4,
    "sma_50": 4,
    "bb_upper": 4,
    "bb_lower": 4,
    "bb_width": 4,
    "rsi_14": 2,
    "volatility_30d": 4,
}


def round_indicators(df: DataFrame, places: dict[str, int] = ROUNDING) -> DataFrame:
    """Round the indicator columns present in ``df`` half away from zero (log return 6 places,
    RSI 2, the others 4). Apply once, after every indicator is computed."""
    return df.withColumns({c: round_half_up(c, n) for c, n in places.items() if c in df.columns})


def series_window(key="ticker", order: str = "Date"):
    """Rows of one series (``key`` is a column name or a list of them) in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(rows: int, key="ticker", order: str = "Date"):
    """The row and up to ``rows - 1`` rows before it."""
    return series_window(key, order).rowsBetween(-(rows - 1), Window.currentRow)


def _previous(close: str, key, order: str) -> Column:
    return F.lag(close).over(series_window(key, order))


def _log_return(close: Column, previous: Column) -> Column:
    ratio = F.try_divide(close, previous)
    return F.when(ratio > 0, F.log(ratio))


def _with_previous(df: DataFrame, close: str, key, order: str) -> DataFrame:
    return df.withColumn("_prev", _previous(close, key, order))


def with_log_return(df: DataFrame, key="ticker", order="Date", close="Close", places: int | None = 6) -> DataFrame:
    """ln(Close / previous row's Close); NULL on the first row, on NULLs and on non-positive ratios."""
    value = _log_return(F.col(close), F.col("_prev"))
    staged = _with_previous(df, close, key, order)
    return staged.withColumn("log_return", value if places is None else round_half_up(value, places)).drop("_prev")


def with_sma(df: DataFrame, rows: int, name: str | None = None, key="ticker", order="Date", close="Close",
             places: int | None = 4) -> DataFrame:
    """Mean of the non-NULL closes over the trailing ``rows``-row frame."""
    value = F.avg(close).over(trailing(rows, key, order))
    return df.withColumn(name or f"sma_{rows}", value if places is None else round_half_up(value, places))


def with_rolling_stddev(df: DataFrame, rows: int = 20, name: str = "stddev_20", key="ticker", order="Date",
                        close="Close") -> DataFrame:
    """Sample standard deviation of the closes over the trailing frame; not rounded."""
    return df.withColumn(name, F.stddev_samp(close).over(trailing(rows, key, order)))


def with_bollinger_bands(df: DataFrame, spec: IndicatorSpec = DEFAULT_INDICATORS, key="ticker", order="Date",
                         close="Close", rounded: bool = True) -> DataFrame:
    """Upper and lower band at ``band_width`` deviations around the SMA, and their distance."""
    frame = trailing(spec.band_rows, key, order)
    mid = F.avg(close).over(frame)
    dev = F.stddev_samp(close).over(frame)
    out = df.withColumns({"_mid": mid, "_dev": dev}).withColumns(
        {
            "bb_upper": F.col("_mid") + F.lit(spec.band_width) * F.col("_dev"),
            "bb_lower": F.col("_mid") - F.lit(spec.band_width) * F.col("_dev"),
        }
    ).withColumn("bb_width", F.col("bb_upper") - F.col("bb_lower")).drop("_mid", "_dev")
    if rounded:
        out = out.withColumns({c: round_half_up(c, ROUNDING[c]) for c in ("bb_upper", "bb_lower", "bb_width")})
    return out


def with_gain_loss(df: DataFrame, key="ticker", order="Date", close="Close") -> DataFrame:
    """change = Close - previous Close; gain and loss are its positive and negative parts (0 on NULL)."""
    staged = _with_previous(df, close, key, order).withColumn("change", F.col(close) - F.col("_prev")).drop("_prev")
    return staged.withColumns(
        {
            "gain": F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0.0)),
            "loss": F.when(F.col("change") < 0, -F.col("change")).otherwise(F.lit(0.0)),
        }
    )


def _rsi(avg_gain: Column, avg_loss: Column) -> Column:
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)
    )


def with_rsi(df: DataFrame, rows: int = 14, key="ticker", order="Date", close="Close",
             places: int | None = 2) -> DataFrame:
    """Relative strength index with simple (not smoothed) means of gain and loss."""
    frame = trailing(rows, key, order)
    staged = with_gain_loss(df, key, order, close)
    value = _rsi(F.avg("gain").over(frame), F.avg("loss").over(frame))
    staged = staged.withColumn(f"rsi_{rows}", value if places is None else round_half_up(value, places))
    return staged.drop("change", "gain", "loss")


def with_volatility(df: DataFrame, spec: IndicatorSpec = DEFAULT_INDICATORS, key="ticker", order="Date",
                    close="Close", places: int | None = 4) -> DataFrame:
    """Sample deviation of the unrounded log returns over the trailing frame, annualised."""
    staged = _with_previous(df, close, key, order).withColumn("_ret", _log_return(F.col(close), F.col("_prev")))
    value = F.stddev_samp("_ret").over(trailing(spec.volatility_rows, key, order)) * F.lit(spec.annualise)
    name = f"volatility_{spec.volatility_rows}d"
    return staged.withColumn(name, value if places is None else round_half_up(value, places)).drop("_ret", "_prev")


def _indicators(bars: DataFrame, spec: IndicatorSpec, key, order: str, close: str, rounded: bool, newest_only: bool) -> DataFrame:
    whole = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = {"_prev": _previous(close, key, order)}
    if newest_only:
        placed["_newer"] = F.count("*").over(whole) - F.row_number().over(series_window(key, order))
    first = bars.withColumns(placed).withColumns(
        {
            "_ret": _log_return(F.col(close), F.col("_prev")),
            "_change": F.col(close) - F.col("_prev"),
        }
    ).withColumns(
        {
            "_gain": F.when(F.col("_change") > 0, F.col("_change")).otherwise(F.lit(0.0)),
            "_loss": F.when(F.col("_change") < 0, -F.col("_change")).otherwise(F.lit(0.0)),
        }
    )

    def framed(aggregate, value: str, rows: int) -> Column:
        if newest_only:
            return aggregate(F.when(F.col("_newer") < rows, F.col(value))).over(whole)
        return aggregate(value).over(trailing(rows, key, order))

    second = first.withColumns(
        {
            "_sma_short": framed(F.avg, close, spec.sma_short),
            "_sma_long": framed(F.avg, close, spec.sma_long),
            "_mid": framed(F.avg, close, spec.band_rows),
            "_dev": framed(F.stddev_samp, close, spec.band_rows),
            "_avg_gain": framed(F.avg, "_gain", spec.rsi_rows),
            "_avg_loss": framed(F.avg, "_loss", spec.rsi_rows),
            "_vol": framed(F.stddev_samp, "_ret", spec.volatility_rows),
        }
    )
    if newest_only:
        second = second.where(F.col("_newer") == 0)
    upper = F.col("_mid") + F.lit(spec.band_width) * F.col("_dev")
    lower = F.col("_mid") - F.lit(spec.band_width) * F.col("_dev")
    values = {
        "log_return": F.col("_ret"),
        "sma_20": F.col("_sma_short"),
        "sma_50": F.col("_sma_long"),
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_width": upper - lower,
        "rsi_14": _rsi(F.col("_avg_gain"), F.col("_avg_loss")),
        "volatility_30d": F.col("_vol") * F.lit(spec.annualise),
    }
    out = second.select(*bars.columns, *[values[name].alias(name) for name in INDICATOR_COLUMNS])
    return round_indicators(out) if rounded else out


def add_indicators(bars: DataFrame, spec: IndicatorSpec = DEFAULT_INDICATORS, key: str = "ticker", order: str = "Date",
                   close: str = "Close", rounded: bool = True, newest_only: bool = False) -> DataFrame:
    """All eight silver indicators. Both window passes share one shuffle by ticker and one sort.

    A ticker has one row a day, so its series grows by about 250 rows a year and always fits a task.
    ``newest_only=True`` returns each series' newest row alone, with the same values: every row is then
    added up once instead of once for each of the following rows whose frames hold it.
    """
    return _indicators(bars, spec, key, order, close, rounded, newest_only)


def indicator_only(bars: DataFrame, name: str, key="ticker", order="Date") -> DataFrame:
    """(key, order, indicator) for one silver indicator."""
    return add_indicators(bars.select(key, order, "Close"), key=key, order=order).select(key, order, name)


# Reference SQL (DuckDB) for the silver indicators.
def _r(expr: str, places: int) -> str:
    return round_half_up_sql(expr, places)


def silver_sql(source: str = "bronze_bars") -> str:
    """The silver indicators over a bar table unique on (ticker, Date)."""
    w = 'PARTITION BY ticker ORDER BY "Date"'
    return f"""
WITH l AS (SELECT *, lag("Close") OVER ({w}) AS _prev FROM {source}),
m AS (
  SELECT *,
         CASE WHEN "Close" / nullif(_prev, 0) > 0 THEN ln("Close" / nullif(_prev, 0)) END AS _ret,
         "Close" - _prev AS _chg
  FROM l),
g AS (SELECT *, CASE WHEN _chg > 0 THEN _chg ELSE 0.0 END AS _gain, CASE WHEN _chg < 0 THEN -_chg ELSE 0.0 END AS _loss FROM m),
f AS (
  SELECT *,
         avg("Close") OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS _s20,
         avg("Close") OVER ({w} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS _s50,
         stddev_samp("Close") OVER ({w} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS _sd20,
         avg(_gain) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS _ag,
         avg(_loss) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS _al,
         stddev_samp(_ret) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS _sdr
  FROM g)
SELECT ticker, "Date", "Open", "High", "Low", "Close", "Volume", sector, _ingested_at, _source,
       {_r('_ret', 6)} AS log_return,
       {_r('_s20', 4)} AS sma_20,
       {_r('_s50', 4)} AS sma_50,
       {_r('(_s20 + 2.0 * _sd20)', 4)} AS bb_upper,
       {_r('(_s20 - 2.0 * _sd20)', 4)} AS bb_lower,
       {_r('((_s20 + 2.0 * _sd20) - (_s20 - 2.0 * _sd20))', 4)} AS bb_width,
       {_r('(CASE WHEN _al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + _ag / _al) END)', 2)} AS rsi_14,
       {_r('(_sdr * sqrt(252))', 4)} AS volatility_30d
FROM f
"""


SILVER_SQL = silver_sql()



def indicator_sql(name: str) -> str:
    """(ticker, Date, indicator) of one silver indicator over bronze_bars."""
    return f"WITH silver AS ({SILVER_SQL}) SELECT ticker, \"Date\", {name} FROM silver"


LOG_RETURN_SQL = indicator_sql("log_return")
SMA_20_SQL = indicator_sql("sma_20")
SMA_50_SQL = indicator_sql("sma_50")
RSI_14_SQL = indicator_sql("rsi_14")
VOLATILITY_30D_SQL = indicator_sql("volatility_30d")

ROLLING_STDDEV_SQL = """
SELECT ticker, "Date",
       stddev_samp("Close") OVER (PARTITION BY ticker ORDER BY "Date" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS stddev_20
FROM bronze_bars
"""

BOLLINGER_BANDS_SQL = f"WITH silver AS ({SILVER_SQL}) SELECT ticker, \"Date\", bb_upper, bb_lower, bb_width FROM silver"

GAIN_LOSS_SQL = """
WITH c AS (SELECT ticker, "Date", "Close" - lag("Close") OVER (PARTITION BY ticker ORDER BY "Date") AS change FROM bronze_bars)
SELECT ticker, "Date", change,
       CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss
FROM c
"""
