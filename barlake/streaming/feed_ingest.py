"""Continuous ingest: feed deliveries streamed into the raw layer at the latest delivery of each bar.

Bars in the streamed raw layer carry three columns beyond the raw schema - the provider
``symbol``, the delivery time ``fetched_at`` and the ``_batch`` that wrote them - so a late
delivery can be compared with what is stored. Readers using the raw schema do not see them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from barlake.functions import symbol_to_ticker
from barlake.operators.ingest import latest_deliveries, select_feed, tag_sectors
from barlake.schema import FEED_SCHEMA, RAW_SCHEMA
from barlake.streaming.common import BUCKET, buckets_of, stage_and_publish, streamed_rows, with_bucket

STREAM_RAW_SCHEMA = StructType(
    list(RAW_SCHEMA.fields)
    + [
        StructField("symbol", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("_batch", LongType(), True),
    ]
)
_COLUMNS = STREAM_RAW_SCHEMA.fieldNames()


def merge_deliveries(spark: SparkSession, batch: DataFrame, batch_id: int, universe: DataFrame, sectors: DataFrame,
                     raw_path: str, stage_root: str, start: date, end: date) -> None:
    """Merge one micro-batch of deliveries into the raw layer.

    For each (symbol, Date) the stored rows and the batch rows are pooled and only those with the
    greatest ``fetched_at`` stay (ties, repeats included, all stay). Rows an earlier attempt of
    this batch stored are set aside first, so a replay gives the same layer.
    """
    def rows():
        selected = select_feed(batch, universe, start, end)
        fresh = with_bucket(tag_sectors(selected.withColumn("ticker", symbol_to_ticker("symbol")), sectors).select(
            *[F.lit(batch_id).cast("bigint").alias(c) if c == "_batch" else F.col(c) for c in _COLUMNS]
        ))
        stored = streamed_rows(spark, raw_path, STREAM_RAW_SCHEMA)
        touched = stored.where(F.col(BUCKET).isin(buckets_of(fresh))).where(
            F.col("_batch").isNull() | (F.col("_batch") != F.lit(batch_id))
        )
        return latest_deliveries(touched.unionByName(fresh)).select(*_COLUMNS)

    stage_and_publish(spark, rows, stage_root, batch_id, raw_path, STREAM_RAW_SCHEMA)


def start_feed_ingest(spark: SparkSession, source_path: str, universe: DataFrame, sectors: DataFrame, raw_path: str,
                      checkpoint_path: str, start: date, end: date, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet feed files under ``source_path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    stage_root = f"{checkpoint_path}/staged"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(spark, batch, batch_id, universe, sectors, raw_path, stage_root, start, end)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint_path}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
