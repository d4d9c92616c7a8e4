"""Continuous validation: raw bars streamed into the bronze layer, best bar per ticker and day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.clean import enforce_types, stamp_lineage
from barlake.operators.dedup import keep_best_bar
from barlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, RAW_SCHEMA
from barlake.streaming.common import BUCKET, append_rows, buckets_of, republish, stage_and_publish, streamed_rows, with_bucket


def merge_bars(spark: SparkSession, batch: DataFrame, batch_id: int, bronze_path: str, stage_root: str,
               ingested_at: datetime) -> None:
    """Clean a batch, keep its best bar per (ticker, Date), and merge with the stored best bars.

    The survivor ordering is a total order on the bar values, so the best of (stored, batch) is
    the best over everything seen, whatever batch each candidate came in. Buckets of tickers whose batch
    days are all new to the layer only have their best bars appended; buckets with a day already
    stored are rewritten through a stage slot. A replayed batch finds its appended days stored,
    so those buckets are rewritten with the same survivors: replaying changes nothing.
    """
    if republish(spark, stage_root, batch_id, bronze_path, BRONZE_SCHEMA):
        return
    fresh = with_bucket(stamp_lineage(enforce_types(batch), ingested_at).select(*BRONZE_COLUMNS))
    stored = streamed_rows(spark, bronze_path, BRONZE_SCHEMA)
    repeated = buckets_of(stored.join(fresh.select("ticker", "Date"), ["ticker", "Date"], "left_semi"))
    rewrite = F.col(BUCKET).isin(repeated)
    append_rows(keep_best_bar(fresh.where(~rewrite)).select(*BRONZE_COLUMNS), bronze_path)
    if not repeated:
        return

    def rows():
        return keep_best_bar(stored.where(rewrite).unionByName(fresh.where(rewrite))).select(*BRONZE_COLUMNS)

    stage_and_publish(spark, rows, stage_root, batch_id, bronze_path, BRONZE_SCHEMA)


def start_bronze_upsert(spark: SparkSession, source_path: str, bronze_path: str, checkpoint_path: str,
                        ingested_at: datetime, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    stage_root = f"{checkpoint_path}/staged"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_bars(spark, batch, batch_id, bronze_path, stage_root, ingested_at)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint_path}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
