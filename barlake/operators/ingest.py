"""From provider deliveries to landed raw bars: selection, flattening, tickers, sectors, coverage.

The symbol universe and the sector map are dimension tables. They are joined with plain equi-joins
so the planner can broadcast them when its size estimate (file statistics, then adaptive execution
with the measured size) is under ``spark.sql.autoBroadcastJoinThreshold`` and fall back to a
shuffle join when a dimension outgrows it - no forced broadcast of a table that grows with the data.

"Latest delivery" is a window over (symbol, Date): the feed is read and shuffled once, and a bar has no more
deliveries than there were fetch runs, so a window partition stays small.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from barlake.functions import ntz_lit, symbol_to_ticker
from barlake.settings import EXCHANGE_SUFFIX, UNKNOWN_SECTOR

BAR_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def select_feed(feed: DataFrame, universe: DataFrame, start: date | datetime, end: date | datetime) -> DataFrame:
    """Feed rows of universe symbols (exact match) with ``start <= Date < end``; all columns kept."""
    in_range = feed.where((F.col("Date") >= ntz_lit(start)) & (F.col("Date") < ntz_lit(end)))
    return in_range.join(universe.select("symbol"), "symbol", "left_semi")


def flatten_provider_frame(frame: DataFrame, symbol: str | None = None) -> DataFrame:
    """Flatten (field, symbol) two-level frames into flat bars with a ``symbol`` column.

    In a single symbol's frame each value column is a struct with one field named after the symbol (dots included, so the
    field is taken with ``getField``, not a dotted path). Frames of many symbols form one table when the columns are
    maps with that one entry instead; one expression then serves them all. A flat frame passes through unchanged.
    """
    if isinstance(frame.schema[BAR_FIELDS[0]].dataType, MapType):
        entry = lambda part, c: F.try_element_at(part(c), F.lit(1))
        return frame.select(entry(F.map_keys, BAR_FIELDS[0]).alias("symbol"), "Date", *(entry(F.map_values, c).alias(c) for c in BAR_FIELDS))
    wrapped = [c for c in BAR_FIELDS if c in frame.columns and isinstance(frame.schema[c].dataType, StructType)]
    if not wrapped:
        return frame
    if symbol is None:
        symbol = frame.schema[wrapped[0]].dataType.fieldNames()[0]
    values = [
        F.col(c).getField(symbol).alias(c) if c in wrapped else F.col(c)
        for c in BAR_FIELDS
    ]
    return frame.select(F.lit(symbol).alias("symbol"), F.col("Date"), *values)


def symbol_tickers(feed: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Distinct provider symbols and the ticker each one gives."""
    return feed.select("symbol").distinct().withColumn("ticker", symbol_to_ticker("symbol", suffix))


def tag_sectors(bars: DataFrame, sectors: DataFrame, unknown: str = UNKNOWN_SECTOR) -> DataFrame:
    """Add each ticker's sector (exact ticker match, label as stored); ``unknown`` when unmapped or NULL.

    ``sectors`` must be unique on ticker, so the row count never changes.
    """
    mapped = sectors.select("ticker", F.col("sector").alias("_mapped_sector"))
    return (
        bars.join(mapped, "ticker", "left")
        .withColumn("sector", F.coalesce(F.col("_mapped_sector"), F.lit(unknown)))
        .drop("_mapped_sector")
    )


def feed_sectors(feed: DataFrame, sectors: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """One row per distinct ticker of the feed with its sector."""
    tickers = feed.select(symbol_to_ticker("symbol", suffix).alias("ticker")).distinct()
    return tag_sectors(tickers, sectors).select("ticker", "sector")


def latest_deliveries(feed: DataFrame, key=("symbol", "Date"), stamp: str = "fetched_at") -> DataFrame:
    """Rows carrying the greatest ``stamp`` of their key; rows tied on it (repeats included) all stay."""
    latest = F.max(stamp).over(Window.partitionBy(*key))
    return feed.withColumn("_latest", latest).where(F.col(stamp) == F.col("_latest")).drop("_latest")


def feed_to_raw(feed: DataFrame, universe: DataFrame, sectors: DataFrame, start, end,
                suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Landed raw rows: universe symbols in range, latest delivery of each bar, ticker and sector.

    Values are kept as delivered (NULL and NaN included); nothing is trimmed, repaired or deduplicated.
    """
    kept = latest_deliveries(select_feed(feed, universe, start, end))
    tagged = tag_sectors(kept.withColumn("ticker", symbol_to_ticker("symbol", suffix)), sectors)
    return tagged.select("Date", "Open", "High", "Low", "Close", "Volume", "ticker", "sector")


def ingest_coverage(feed: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """Per universe symbol: rows the ingest keeps, and whether its download counts as succeeded.

    Counted by three pre-aggregated levels (per delivery, per bar, per symbol) rather than by
    materialising the kept rows.
    """
    selected = select_feed(feed, universe, start, end)
    per_delivery = selected.groupBy("symbol", "Date", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    per_bar = per_delivery.groupBy("symbol", "Date").agg(F.max(F.struct("fetched_at", "n")).alias("_last"))
    per_symbol = per_bar.groupBy("symbol").agg(F.sum("_last.n").alias("kept"))
    return (
        universe.select("symbol")
        .join(per_symbol, "symbol", "left")
        .select(
            "symbol",
            F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce(F.col("kept"), F.lit(0)) > 0).alias("succeeded"),
        )
    )


def sector_coverage(universe: DataFrame, sectors: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """How the requested universe spreads over sector labels (Unknown included)."""
    tickers = universe.select(symbol_to_ticker("symbol", suffix).alias("ticker"))
    return tag_sectors(tickers, sectors).groupBy("sector").agg(F.count(F.lit(1)).alias("tickers"))


# Reference SQL (DuckDB). The ingest range is [2022-01-01, 2027-01-01).
SELECTED_FEED_SQL = """
SELECT * FROM bar_feed
WHERE "Date" >= TIMESTAMP '2022-01-01 00:00:00' AND "Date" < TIMESTAMP '2027-01-01 00:00:00'
  AND symbol IN (SELECT symbol FROM symbol_universe)
"""

_KEPT_FEED_SQL = f"""
WITH sel AS ({SELECTED_FEED_SQL}),
latest AS (SELECT symbol, "Date", max(fetched_at) AS mx FROM sel GROUP BY symbol, "Date"),
kept AS (SELECT s.* FROM sel s JOIN latest l ON s.symbol = l.symbol AND s."Date" = l."Date" AND s.fetched_at = l.mx)
"""

INGEST_JOB_SQL = f"""{_KEPT_FEED_SQL}
SELECT k."Date", k."Open", k."High", k."Low", k."Close", k."Volume",
       replace(k.symbol, '.AX', '') AS ticker, coalesce(m.sector, 'Unknown') AS sector
FROM kept k LEFT JOIN sector_map m ON m.ticker = replace(k.symbol, '.AX', '')
"""

INGEST_COVERAGE_SQL = f"""{_KEPT_FEED_SQL}
SELECT u.symbol, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, coalesce(c.n, 0) > 0 AS succeeded
FROM symbol_universe u LEFT JOIN (SELECT symbol, count(*) AS n FROM kept GROUP BY symbol) c ON c.symbol = u.symbol
"""

FEED_SECTORS_SQL = """
SELECT t.ticker, coalesce(m.sector, 'Unknown') AS sector
FROM (SELECT DISTINCT replace(symbol, '.AX', '') AS ticker FROM bar_feed) t
LEFT JOIN sector_map m ON m.ticker = t.ticker
"""

SECTOR_COVERAGE_SQL = """
SELECT coalesce(m.sector, 'Unknown') AS sector, count(*) AS tickers
FROM symbol_universe u LEFT JOIN sector_map m ON m.ticker = replace(u.symbol, '.AX', '')
GROUP BY 1
"""

SYMBOL_TICKERS_SQL = """
SELECT DISTINCT symbol, replace(symbol, '.AX', '') AS ticker FROM bar_feed
"""

FLAT_FEED_SQL = """
SELECT symbol, "Date", "Open", "High", "Low", "Close", "Volume" FROM bar_feed
"""
