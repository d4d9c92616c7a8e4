"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.sources.layers import work_area


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the session's checkpoint folder and return a read of it.

    The rows are computed once, later plans start from files that outlive any executor, and Spark
    knows their size when it plans joins. The files stay until the checkpoint folder is cleaned.
    """
    path = f"{work_area(df.sparkSession, 'llm')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
