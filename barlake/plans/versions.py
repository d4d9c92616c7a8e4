"""The stored history of bar versions, extended by each fetch run.

The table is partitioned by the bars' month. A run that delivers the last two weeks rewrites the folders of one or two months,
however long the history is. New folders are staged before they are swapped in, so that a stopped run is completed by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barlake.operators.deliveries import bar_versions, feed_bars
from barlake.schema import VERSION_SCHEMA
from barlake.sources.layers import finish_publish, publish_tickers, read_layer, write_layer

_STORED = StructType([*VERSION_SCHEMA.fields, StructField("month", StringType(), True)])


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.date_format("Date", "yyyy-MM"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the history at `path`."""
    return read_layer(spark, path, _STORED).select(*VERSION_SCHEMA.fieldNames())


def build_history(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write the versions of all bars in `feed` to `path`, replacing what is there, and read them back."""
    write_layer(_with_month(bar_versions(feed_bars(feed))), path, split_large_tickers=True, by="month")
    return read_history(spark, path)


def extend_history(spark: SparkSession, new_feed: DataFrame, path: str) -> DataFrame:
    """Add the deliveries in `new_feed` to the history at `path`, which is then the same as if built from all deliveries.

    A stored version counts as the delivery that started it, so versions and new deliveries are versioned together. This needs whole runs in
    the order they were fetched; after one that comes late, build the history again. A run that is added twice changes nothing.
    """
    finish_publish(spark, path, _STORED, "month")
    bars = _with_month(feed_bars(new_feed))
    stored = read_layer(spark, path, _STORED).join(bars.select("month").distinct(), "month", "left_semi")
    known = stored.withColumnRenamed("valid_from", "fetched_at")
    publish_tickers(spark, _with_month(bar_versions(known.unionByName(bars, allowMissingColumns=True))), path, _STORED, "month")
    return read_history(spark, path)


def known_at(history: DataFrame, moment) -> DataFrame:
    """The bars as they were known at `moment` (an aware datetime or timestamp string): each one's latest delivery up to then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
