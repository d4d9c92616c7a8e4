"""Cleaning of landed raw bars: calendar dates, typed values, trimmed labels, High/Low repair.

The repair keeps the semantics of plain comparisons: a NULL on either side changes nothing
(``greatest``/``least`` would skip NULLs, so they are not used), and NaN compares above every
number, so a NaN Close lifts High to NaN and a NaN Low falls to a numeric Close.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import strip_spaces
from barlake.schema import CLEAN_SCHEMA
from barlake.settings import BRONZE_SOURCE

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)


def parse_dates(df: DataFrame, column: str = "Date") -> DataFrame:
    """Turn the zoneless trading-day timestamp into a calendar date (time of day dropped)."""
    return df.withColumn(column, F.to_date(column))


def cast_values(df: DataFrame) -> DataFrame:
    """Prices as double and Volume as bigint (a no-op when the fixed raw schema was used)."""
    return df.withColumns(
        {
            "Open": F.col("Open").cast("double"),
            "High": F.col("High").cast("double"),
            "Low": F.col("Low").cast("double"),
            "Close": F.col("Close").cast("double"),
            "Volume": F.col("Volume").cast("bigint"),
        }
    )


def trim_labels(df: DataFrame, columns=("ticker", "sector")) -> DataFrame:
    """Strip padding spaces (U+0020 only) from label columns; NULL stays NULL."""
    return df.withColumns({c: strip_spaces(c) for c in columns})


def repaired_high(high="High", close="Close"):
    """High raised to Close where the provider's rounding left it below Close."""
    return F.when(F.col(high) < F.col(close), F.col(close)).otherwise(F.col(high))


def repaired_low(low="Low", close="Close"):
    """Low lowered to Close where the provider's rounding left it above Close."""
    return F.when(F.col(low) > F.col(close), F.col(close)).otherwise(F.col(low))


def repair_high(df: DataFrame) -> DataFrame:
    return df.withColumn("High", repaired_high())


def repair_low(df: DataFrame) -> DataFrame:
    return df.withColumn("Low", repaired_low())


def enforce_types(raw: DataFrame) -> DataFrame:
    """Clean raw bars: calendar Date, typed values, trimmed labels, High and Low repaired.

    One row per input row, the eight raw columns first; any further input columns are carried
    unchanged after them. Idempotent. The two repairs read the same Close and are independent, so
    they sit in one projection with the casts and trims.
    """
    extra = [c for c in raw.columns if c not in CLEAN_COLUMNS]
    high = F.col("High").cast("double")
    low = F.col("Low").cast("double")
    close = F.col("Close").cast("double")
    return raw.select(
        F.to_date("Date").alias("Date"),
        F.col("Open").cast("double").alias("Open"),
        F.when(high < close, close).otherwise(high).alias("High"),
        F.when(low > close, close).otherwise(low).alias("Low"),
        close.alias("Close"),
        F.col("Volume").cast("bigint").alias("Volume"),
        strip_spaces("ticker").alias("ticker"),
        strip_spaces("sector").alias("sector"),
        *extra,
    )


def prepare_for_repair(raw: DataFrame) -> DataFrame:
    """Calendar dates and trimmed labels, not yet repaired."""
    return trim_labels(cast_values(parse_dates(raw)))


def high_repairs(raw: DataFrame) -> DataFrame:
    """Per raw row: the stored High, the repaired High and whether the repair changed it."""
    bars = prepare_for_repair(raw)
    return bars.select(
        "ticker",
        "Date",
        "Close",
        F.col("High").alias("high_raw"),
        repaired_high().alias("High"),
    ).withColumn("repaired", ~F.col("High").eqNullSafe(F.col("high_raw")))


def low_repairs(raw: DataFrame) -> DataFrame:
    """Per raw row: the stored Low, the repaired Low and whether the repair changed it."""
    bars = prepare_for_repair(raw)
    return bars.select(
        "ticker",
        "Date",
        "Close",
        F.col("Low").alias("low_raw"),
        repaired_low().alias("Low"),
    ).withColumn("repaired", ~F.col("Low").eqNullSafe(F.col("low_raw")))


def label_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (ticker, sector) label pairs as stored, with their trimmed forms."""
    return (
        raw.select("ticker", "sector")
        .distinct()
        .select(
            "ticker",
            "sector",
            strip_spaces("ticker").alias("ticker_clean"),
            strip_spaces("sector").alias("sector_clean"),
        )
    )


def stamp_lineage(df: DataFrame, ingested_at: datetime | None = None, source: str = BRONZE_SOURCE) -> DataFrame:
    """Add ``_ingested_at`` (the caller's run time, else the query start time) and ``_source``."""
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return df.withColumns({"_ingested_at": stamp, "_source": F.lit(source)})


# Reference SQL (DuckDB) for the cleaned raw bars; other statements build on it.
def clean_raw_sql(source: str = "raw_bars") -> str:
    return f"""
SELECT CAST("Date" AS DATE) AS "Date",
       "Open",
       CASE WHEN "High" < "Close" THEN "Close" ELSE "High" END AS "High",
       CASE WHEN "Low" > "Close" THEN "Close" ELSE "Low" END AS "Low",
       "Close",
       "Volume",
       trim(ticker, ' ') AS ticker,
       trim(sector, ' ') AS sector
FROM {source}
"""


CLEAN_RAW_SQL = clean_raw_sql()

ENFORCE_TYPES_SQL = CLEAN_RAW_SQL

HIGH_REPAIRS_SQL = """
SELECT ticker, "Date", "Close", high_raw, "High", "High" IS DISTINCT FROM high_raw AS repaired
FROM (
  SELECT trim(ticker, ' ') AS ticker, CAST("Date" AS DATE) AS "Date", "Close", "High" AS high_raw,
         CASE WHEN "High" < "Close" THEN "Close" ELSE "High" END AS "High"
  FROM raw_bars)
"""

LOW_REPAIRS_SQL = """
SELECT ticker, "Date", "Close", low_raw, "Low", "Low" IS DISTINCT FROM low_raw AS repaired
FROM (
  SELECT trim(ticker, ' ') AS ticker, CAST("Date" AS DATE) AS "Date", "Close", "Low" AS low_raw,
         CASE WHEN "Low" > "Close" THEN "Close" ELSE "Low" END AS "Low"
  FROM raw_bars)
"""

LABEL_PAIRS_SQL = """
SELECT ticker, sector, trim(ticker, ' ') AS ticker_clean, trim(sector, ' ') AS sector_clean
FROM (SELECT DISTINCT ticker, sector FROM raw_bars)
"""

# The run time the named queries stamp; see ``barlake.queries.RUN_TIME``.
LINEAGE_SQL = f"""
SELECT *, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _ingested_at, 'bronze_ingest_v1' AS _source
FROM ({CLEAN_RAW_SQL})
"""
