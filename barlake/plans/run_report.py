"""The bronze and silver jobs with one saved report of what each read, removed, checked and wrote."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.quality import CHECK_NAMES
from barlake.operators.reports import sector_ranking
from barlake.plans.bronze import bronze_job
from barlake.plans.silver import silver_job


def _written(files: DataFrame) -> DataFrame:
    return files.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.count(F.lit(1)).alias("tickers_written"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files_written"),
    )


def run_report(spark: SparkSession, raw_path: str, root: str, as_of: date | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Run both jobs into ``root``/bronze and ``root``/silver; one row per job, saved as ``root``/reports/run.

    ``failed_checks`` lists the failed quality checks in their usual order, NULL for the silver job. The jobs' own reports
    and the sector ranking are saved beside it.
    """
    bronze = bronze_job(spark, raw_path, f"{root}/bronze", as_of=as_of, ingested_at=ingested_at, report_path=f"{root}/reports/bronze")
    silver = silver_job(spark, f"{root}/bronze", f"{root}/silver", report_path=f"{root}/reports/silver")
    sector_ranking(bronze.sectors).write.mode("overwrite").parquet(f"{root}/reports/sector_ranking")

    failed = bronze.quality.agg(F.collect_set(F.when(~F.col("passed"), F.col("check_name"))).alias("failed"))
    in_order = F.filter(F.lit(list(CHECK_NAMES)), lambda name: F.array_contains("failed", name))
    read = lambda load: load.select(F.col("rows").alias("rows_read"), F.col("tickers").alias("tickers_read"))
    facts = {
        "bronze": [read(bronze.load), bronze.dedup.select("rows_removed"), failed.select(in_order.alias("failed_checks")), _written(bronze.files)],
        "silver": [read(silver.load), _written(silver.files).withColumn("rows_removed", F.lit(0).cast("bigint"))],
    }
    # Each fact is one row; the greatest value per job brings them together.
    rows = None
    for job, parts in facts.items():
        for part in parts:
            part = part.select(F.lit(job).alias("job"), "*")
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    columns = ["rows_read", "tickers_read", "rows_removed", "failed_checks", "rows_written", "tickers_written", "files_written"]
    rows.groupBy("job").agg(*(F.max(c).alias(c) for c in columns)).coalesce(1).write.mode("overwrite").parquet(f"{root}/reports/run")
    return spark.read.parquet(f"{root}/reports/run")
