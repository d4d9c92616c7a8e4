"""Landing and merging batches into the ticker-partitioned raw layer.

Only the folders of tickers in the batch are rewritten. They are staged beside the layer first, so
that the swap reads a stable copy, and a run stopped in the middle of it is completed by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.ingest import feed_to_raw
from barlake.schema import RAW_SCHEMA
from barlake.sources.layers import finish_publish, publish_tickers, read_layer, read_raw

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)


def land_raw_batch(spark: SparkSession, batch: DataFrame, raw_path: str) -> DataFrame:
    """Replace each delivered ticker's folder wholesale with the batch; other tickers stay.

    Days the batch lacks for a delivered ticker are gone afterwards. Writing the same batch twice
    gives the same layer. Returns the layer read back.
    """
    finish_publish(spark, raw_path, RAW_SCHEMA)
    publish_tickers(spark, batch.select(*RAW_COLUMNS), raw_path, RAW_SCHEMA)
    return read_raw(spark, raw_path)


def merge_raw_rows(target: DataFrame, batch: DataFrame, key=("ticker", "Date")) -> DataFrame:
    """Target rows of tickers in the batch whose key the batch lacks, plus every batch row.

    Keys compare exactly (a padded ticker never matches an unpadded one). Idempotent.
    """
    key = list(key)
    touched = target.join(batch.select("ticker").distinct(), "ticker", "left_semi")
    kept = touched.join(batch.select(*key).distinct(), key, "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS))


def upsert_raw_bars(spark: SparkSession, batch: DataFrame, raw_path: str) -> DataFrame:
    """Merge ``batch`` into the raw layer at ``raw_path`` in place, by (ticker, Date).

    Target rows with a (ticker, Date) of the batch are replaced by the batch rows of that pair;
    other target rows, duplicates included, stay; new pairs are inserted. Applying the same batch
    twice gives the same layer. Returns the layer read back.
    """
    finish_publish(spark, raw_path, RAW_SCHEMA)
    publish_tickers(spark, merge_raw_rows(read_raw(spark, raw_path), batch), raw_path, RAW_SCHEMA)
    # The stored types of the layer were checked when it was read above.
    return read_layer(spark, raw_path, RAW_SCHEMA)


def raw_rows_fetched_since(feed: DataFrame, cutoff) -> DataFrame:
    """Feed deliveries fetched at or after ``cutoff`` (an aware datetime or timestamp string)."""
    return feed.where(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp"))


def upsert_recent_deliveries(spark: SparkSession, feed: DataFrame, universe: DataFrame, sectors: DataFrame,
                             raw_path: str, fetched_since, start, end) -> DataFrame:
    """Ingest the deliveries fetched at or after ``fetched_since`` and merge them into the raw layer."""
    batch = feed_to_raw(raw_rows_fetched_since(feed, fetched_since), universe, sectors, start, end)
    return upsert_raw_bars(spark, batch, raw_path)
