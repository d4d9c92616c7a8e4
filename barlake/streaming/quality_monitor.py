"""Continuous quality report: the ten checks kept current while raw bars stream in.

The running state is Spark's own streaming aggregation - the per-ticker counters, kept in the
checkpoint - so a restart neither loses nor double-counts a row. After every batch the whole
per-ticker table (one row per ticker) is folded into the ten-row report, which replaces the
previous report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.clean import enforce_types
from barlake.operators.quality import REPORT_COLUMNS, report_from_totals, ticker_counters, totals_from_tickers
from barlake.schema import RAW_SCHEMA
from barlake.settings import DEFAULT_LIMITS, QualityLimits


def start_quality_monitor(spark: SparkSession, source_path: str, report_path: str, checkpoint_path: str,
                          as_of: date, limits: QualityLimits = DEFAULT_LIMITS, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    per_ticker = ticker_counters(enforce_types(reader.parquet(source_path)), limits, as_of)

    def each(tickers: DataFrame, batch_id: int) -> None:
        report = report_from_totals(totals_from_tickers(tickers, limits), limits=limits)
        report.select(*REPORT_COLUMNS).coalesce(1).write.mode("overwrite").parquet(report_path)

    writer = (
        per_ticker.writeStream.outputMode("complete")
        .foreachBatch(each)
        .option("checkpointLocation", f"{checkpoint_path}/state")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
