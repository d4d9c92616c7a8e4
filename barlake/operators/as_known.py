"""Indicators as they stood after each fetch, from the deliveries known then, so that tests of strategies use no hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.deliveries import _BEST_SQL, FEED_BARS_SQL, bar_versions
from barlake.operators.indicators import add_indicators, silver_sql
from barlake.schema import INDICATOR_COLUMNS
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec


def _midnight(day: str) -> Column:
    """The instant at which a date begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400)


def _spans(first: Column, last: Column) -> Column:
    """Numbers of all 30-day spans that a period touches."""
    number = lambda at: F.floor(F.unix_seconds(at) / (30 * 86_400))
    return F.sequence(number(first), number(last))


def indicators_as_known(deliveries: DataFrame, spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Per ticker and fetch of it, `known_at`: the newest bar known then and its eight indicators.

    `deliveries` are bars as `feed_bars` cleans them. A bar is known from its first delivery on, but not before its own day (UTC), and
    counts with its latest delivery up to `known_at`. A fetch after which no bar is known has no row.

    An indicator reads only so many rows before a bar. A bar therefore leaves a ticker's view as soon as that many later ones are known,
    and each fetch meets about fifty bars instead of the whole history.
    """
    fetches = deliveries.select("ticker", F.col("fetched_at").alias("known_at")).distinct()
    last = fetches.groupBy("ticker").agg(F.max("known_at").alias("last_fetch"))

    versions = F.collect_list(F.struct("Close", "valid_from", "valid_to"))
    bars = bar_versions(deliveries).groupBy("ticker", "Date").agg(F.greatest(F.min("valid_from"), _midnight("Date")).alias("known_from"), versions.alias("versions"))
    later = Window.partitionBy("ticker").orderBy("Date").rowsBetween(1, spec.history_rows + 1)
    left = F.when(F.count("*").over(later) > spec.history_rows, F.max("known_from").over(later))
    bars = bars.withColumn("left_at", left).select("ticker", "Date", "left_at", F.inline("versions"))

    since, until = F.greatest("valid_from", _midnight("Date")), F.least("valid_to", "left_at")
    periods = bars.join(last, "ticker").select("ticker", "Date", "Close", "last_fetch", since.alias("since"), until.alias("until"))
    periods = periods.where((F.col("since") <= F.col("last_fetch")) & (F.col("until").isNull() | (F.col("since") < F.col("until"))))
    periods = periods.withColumn("span", F.explode(_spans(F.col("since"), F.least("until", "last_fetch"))))
    moments = fetches.withColumn("span", F.explode(_spans(F.col("known_at"), F.col("known_at"))))
    met = (F.col("known_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("known_at") < F.col("until")))
    seen = periods.join(moments, ["ticker", "span"]).where(met).select("ticker", "span", "known_at", "Date", "Close")

    # A fetch lies in one span, so the joined rows stay where the join put them.
    found = add_indicators(seen, spec, key=["ticker", "span", "known_at"], newest_only=True)
    return found.select("ticker", "known_at", "Date", "Close", *INDICATOR_COLUMNS)


# Reference SQL (DuckDB): every fetch with all bars known then.
_KNOWN_SQL = f"""
WITH f AS ({FEED_BARS_SQL}), t AS (SELECT DISTINCT ticker, fetched_at AS known_at FROM f)
SELECT t.ticker || '|' || t.known_at AS ticker, "Date", "Open", "High", "Low", "Close", "Volume", NULL AS sector,
       t.known_at AS _ingested_at, t.ticker AS _source
FROM t JOIN f ON f.ticker = t.ticker AND fetched_at <= known_at AND "Date" <= CAST(known_at AT TIME ZONE 'UTC' AS DATE)
QUALIFY row_number() OVER (PARTITION BY t.ticker, known_at, "Date" ORDER BY fetched_at DESC, {_BEST_SQL}) = 1
"""

INDICATORS_AS_KNOWN_SQL = f"""
SELECT _source AS ticker, _ingested_at AS known_at, "Date", "Close", {", ".join(INDICATOR_COLUMNS)}
FROM ({silver_sql(f"({_KNOWN_SQL})")})
QUALIFY row_number() OVER (PARTITION BY _source, _ingested_at ORDER BY "Date" DESC) = 1
"""
