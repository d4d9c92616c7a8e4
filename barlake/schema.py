"""Schemas of the bar tables and layers.

Every layer is read with an explicit schema: Parquet footers and folder names are never trusted
to give the right types (an all-digit ticker such as ``000075`` would otherwise come back as an
integer).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE_COLUMNS = ("Open", "High", "Low", "Close")
BAR_VALUE_COLUMNS = ("Open", "High", "Low", "Close", "Volume")


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


# Feed deliveries: one row per bar per fetch run.
FEED_SCHEMA = _fields(
    ("symbol", StringType()),
    ("Date", TimestampNTZType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("run_id", LongType()),
    ("fetched_at", TimestampType()),
)

# Landed raw bars, as the ingest job writes them (eight columns).
RAW_SCHEMA = _fields(
    ("Date", TimestampNTZType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("ticker", StringType()),
    ("sector", StringType()),
)

# Raw bars after enforce_types: the timestamp becomes a calendar date.
CLEAN_SCHEMA = _fields(
    ("Date", DateType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("ticker", StringType()),
    ("sector", StringType()),
)

BRONZE_COLUMNS = (
    "ticker", "Date", "Open", "High", "Low", "Close", "Volume", "sector", "_ingested_at", "_source",
)

BRONZE_SCHEMA = _fields(
    ("ticker", StringType()),
    ("Date", DateType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("sector", StringType()),
    ("_ingested_at", TimestampType()),
    ("_source", StringType()),
)

INDICATOR_COLUMNS = (
    "log_return", "sma_20", "sma_50", "bb_upper", "bb_lower", "bb_width", "rsi_14", "volatility_30d",
)

SILVER_COLUMNS = BRONZE_COLUMNS + INDICATOR_COLUMNS

SILVER_SCHEMA = StructType(
    list(BRONZE_SCHEMA.fields) + [StructField(name, DoubleType(), True) for name in INDICATOR_COLUMNS]
)

# Every version of every delivered bar, with its validity period.
VERSION_SCHEMA = _fields(
    ("ticker", StringType()),
    ("Date", DateType()),
    ("version", LongType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
)

# Delivered bars on the adjustment of their ticker's newest run.
REBASED_SCHEMA = _fields(
    ("ticker", StringType()),
    ("Date", DateType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
    ("run_id", LongType()),
    ("factor", DoubleType()),
)

# Staging model: business names, lineage dropped. (silver column, staging column) in order.
STAGING_NAMES = (
    ("ticker", "ticker"),
    ("sector", "sector"),
    ("Date", "trade_date"),
    ("Open", "open_price"),
    ("High", "high_price"),
    ("Low", "low_price"),
    ("Close", "close_price"),
    ("Volume", "volume"),
) + tuple((name, name) for name in INDICATOR_COLUMNS)

UNIVERSE_SCHEMA = _fields(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("listed_on", DateType()),
    ("added_on", DateType()),
)

SECTOR_SCHEMA = _fields(("ticker", StringType()), ("sector", StringType()))
