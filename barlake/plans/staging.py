"""The staging model: the silver layer under business column names, published for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schema import SILVER_SCHEMA, STAGING_NAMES
from barlake.settings import STAGING_VIEW
from barlake.sources.layers import read_layer_files


def staging_rows(silver: DataFrame) -> DataFrame:
    """The sixteen staging columns, in order; lineage columns dropped, no value changed."""
    return silver.select(*[F.col(src).alias(dst) for src, dst in STAGING_NAMES])


def publish_staging(spark: SparkSession, silver_path: str, name: str = STAGING_VIEW, as_table: bool = False) -> DataFrame:
    """Publish the silver layer's files as the staging model ``name``.

    Every data file under the layer is read with ticker taken from its folder name as a string.
    By default the model is a view of the current session over the files that the layer holds now: publish it again
    after the layer is rewritten. ``as_table=True`` stores it as a catalog table, which outlasts both.
    """
    rows = staging_rows(read_layer_files(spark, silver_path, SILVER_SCHEMA))
    if as_table:
        rows.write.mode("overwrite").saveAsTable(name)
    else:
        rows.createOrReplaceTempView(name)
    return spark.table(name)
