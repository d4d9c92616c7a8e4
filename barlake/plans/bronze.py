"""Bronze job: clean and repair landed raw bars, report the quality checks, deduplicate, stamp
lineage and write the validated layer.

The checks are advisory (failing data is still written). The job runs two scans of the raw
layer: the layer write, and one aggregation that yields both the quality totals and the load
profile (grouped by the stored ticker string, then by the trimmed one). Deduplication counts and
the sector summary are read from the written layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import strip_spaces
from barlake.operators.clean import enforce_types, stamp_lineage
from barlake.operators.dedup import BEST_BARS_SQL, best_bars_sql, keep_best_bar
from barlake.operators.quality import SUMMED_COUNTERS, bar_counters, report_from_totals
from barlake.operators.reports import sector_summary
from barlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from barlake.settings import BRONZE_SOURCE, DEFAULT_LIMITS, QualityLimits
from barlake.sources.layers import layer_files, read_layer, read_raw, write_layer


@dataclass
class BronzeRun:
    bronze: DataFrame
    quality: DataFrame
    load: DataFrame
    dedup: DataFrame
    sectors: DataFrame
    files: DataFrame


def bronze_rows(raw: DataFrame, ingested_at: datetime | None = None, source: str = BRONZE_SOURCE) -> DataFrame:
    """Cleaned, deduplicated and stamped bars in the bronze column order."""
    best = keep_best_bar(enforce_types(raw))
    return stamp_lineage(best, ingested_at, source).select(*BRONZE_COLUMNS)


def bar_totals(raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS, as_of: date | None = None) -> DataFrame:
    """One row: the quality totals of the cleaned bars and the load profile of the stored ones."""
    as_of = as_of or date.today()
    counters = bar_counters(limits, as_of)
    clean = enforce_types(raw.withColumn("_stored_ticker", F.col("ticker")))
    per_stored = clean.groupBy("_stored_ticker").agg(*[e.alias(n) for n, e in counters.items()])
    per_ticker = per_stored.groupBy(strip_spaces("_stored_ticker").alias("ticker")).agg(
        *[F.sum(c).alias(c) for c in SUMMED_COUNTERS],
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.count(F.lit(1)).alias("stored_tickers"),
    )
    return per_ticker.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMED_COUNTERS],
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.count_if(F.col("rows") < F.lit(limits.min_rows_per_ticker)).alias("thin_tickers"),
        F.coalesce(F.sum("stored_tickers"), F.lit(0)).cast("bigint").alias("stored_tickers"),
    )


def bronze_job(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    as_of: date | None = None,
    ingested_at: datetime | None = None,
    limits: QualityLimits = DEFAULT_LIMITS,
    report_path: str | None = None,
    raw: DataFrame | None = None,
) -> BronzeRun:
    """Validate the raw layer at ``raw_path`` into the bronze layer at ``bronze_path``.

    The bronze layer is overwritten whole, partitioned by ticker with one file per ticker. Every
    row carries the same ``_ingested_at`` (the caller's, else the job start time), so a rerun
    with the same arguments writes the same layer. Reports are written under ``report_path``
    when given, else returned as lazy DataFrames. A caller that has just read the raw layer passes it as ``raw``, and its
    folders and file footers are not gone through again.
    """
    as_of = as_of or date.today()
    ingested_at = ingested_at or datetime.now(timezone.utc)
    raw = read_raw(spark, raw_path) if raw is None else raw
    write_layer(bronze_rows(raw, ingested_at), bronze_path, replace="all")
    bronze = read_layer(spark, bronze_path, BRONZE_SCHEMA)

    totals = bar_totals(raw, limits, as_of)
    if report_path is not None:
        totals.write.mode("overwrite").parquet(f"{report_path}/bar_totals")
        totals = spark.read.parquet(f"{report_path}/bar_totals")
    quality = report_from_totals(totals, limits=limits)
    load = totals.select("rows", F.col("stored_tickers").alias("tickers"))
    before = totals.select(F.col("rows").alias("rows_before"), F.lit(0).cast("bigint").alias("rows_after"))
    after = bronze.select(F.lit(0).cast("bigint").alias("rows_before"), F.lit(1).cast("bigint").alias("rows_after"))
    dedup = before.unionByName(after).agg(
        F.sum("rows_before").cast("bigint").alias("rows_before"),
        F.sum("rows_after").cast("bigint").alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    files = layer_files(spark, bronze_path, BRONZE_SCHEMA)
    reports = {"quality": quality, "load": load, "dedup": dedup, "sectors": sector_summary(bronze), "files": files}
    if report_path is not None:
        for name, report in reports.items():
            report.coalesce(1).write.mode("overwrite").parquet(f"{report_path}/{name}")
            reports[name] = spark.read.parquet(f"{report_path}/{name}")
    return BronzeRun(bronze=bronze, **reports)


# Reference SQL (DuckDB): the bronze rows of the raw bars, stamped with the named queries' run time.
def bronze_sql(source: str = "raw_bars") -> str:
    return f"""
SELECT ticker, "Date", "Open", "High", "Low", "Close", "Volume", sector,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _ingested_at, 'bronze_ingest_v1' AS _source
FROM ({best_bars_sql(source)})
"""


BRONZE_JOB_SQL = bronze_sql()

WRITE_AUDIT_SQL = f"""
SELECT ticker, count(*) AS rows, CAST(1 AS BIGINT) AS files FROM ({BEST_BARS_SQL}) GROUP BY ticker
"""
