"""Continuous indicators: validated bars streamed into the silver layer, recomputing what they reach.

For every ticker in a batch, the earliest new Date decides what is recomputed: the stored rows
on or after it (which a late bar can change) plus, as frame history, the ticker's last
``history_rows`` (49) stored rows before it - the most any indicator looks back. Since a bar's
indicators depend only on its ticker's previous 49 rows, the result equals a full recomputation
whatever order the bars arrive in.

Tickers whose new bars all come after their stored ones - the day-by-day case - only have the
new rows appended; a batch costs what it adds, not the ticker's history. Where a ticker receives a
bar older than a stored one, the bucket that holds it is rewritten through a stage slot. A replayed batch
finds its appended rows stored, treats those tickers as late, and recomputes them: idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.indicators import add_indicators
from barlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec
from barlake.streaming.common import BUCKET, append_rows, buckets_of, republish, stage_and_publish, streamed_rows, with_bucket


def _last_rows(rows: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("Date").desc()))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def _recompute(frames: DataFrame, first_new: DataFrame, spec: IndicatorSpec) -> DataFrame:
    return (
        add_indicators(frames.select(*BRONZE_COLUMNS), spec)
        .join(first_new, "ticker")
        .where(F.col("Date") >= F.col("_from"))
        .select(*SILVER_COLUMNS)
    )


def merge_indicator_rows(spark: SparkSession, batch: DataFrame, batch_id: int, silver_path: str, stage_root: str,
                         spec: IndicatorSpec = DEFAULT_INDICATORS) -> None:
    if republish(spark, stage_root, batch_id, silver_path, SILVER_SCHEMA):
        return
    fresh = with_bucket(batch.select(*BRONZE_COLUMNS))
    first_new = fresh.groupBy("ticker").agg(F.min("Date").alias("_from"))
    stored = streamed_rows(spark, silver_path, SILVER_SCHEMA).join(first_new, "ticker", "left")
    reached = F.coalesce(F.col("Date") >= F.col("_from"), F.lit(False))
    late = buckets_of(stored.where(reached))
    rewrite = F.col(BUCKET).isin(late)

    if set(buckets_of(fresh)) - set(late):
        history = _last_rows(stored.where(~rewrite & F.col("_from").isNotNull()), spec.history_rows).select(*BRONZE_COLUMNS)
        arriving = fresh.where(~rewrite).select(*BRONZE_COLUMNS)
        append_rows(_recompute(history.unionByName(arriving), first_new, spec), silver_path)
    if not late:
        return

    def rewritten():
        before = stored.where(rewrite & ~reached)
        after = stored.where(rewrite & reached).join(fresh.select("ticker", "Date"), ["ticker", "Date"], "left_anti")
        history = _last_rows(before.where(F.col("_from").isNotNull()), spec.history_rows)
        frames = [rows.select(*BRONZE_COLUMNS) for rows in (history, after, fresh.where(rewrite))]
        return before.select(*SILVER_COLUMNS).unionByName(_recompute(reduce(DataFrame.unionByName, frames), first_new, spec))

    stage_and_publish(spark, rewritten, stage_root, batch_id, silver_path, SILVER_SCHEMA)


def start_silver_update(spark: SparkSession, source_path: str, silver_path: str, checkpoint_path: str,
                        spec: IndicatorSpec = DEFAULT_INDICATORS, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    stage_root = f"{checkpoint_path}/staged"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_indicator_rows(spark, batch, batch_id, silver_path, stage_root, spec)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint_path}/offsets")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
