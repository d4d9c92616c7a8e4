"""Gold job: monthly figures per ticker from the staging model, stored for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.operators.analytics import monthly_bars


def gold_job(staging: DataFrame, gold_path: str) -> DataFrame:
    """Write the monthly bars of the staging model to ``gold_path``, replacing the earlier table, and read them back."""
    monthly_bars(staging).write.mode("overwrite").parquet(gold_path)
    return staging.sparkSession.read.parquet(gold_path)
