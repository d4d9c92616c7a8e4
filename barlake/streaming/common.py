"""Layers kept by streams, and staging and publishing of their per-batch rewrites.

A batch usually brings rows of every ticker. A streamed layer therefore keeps its tickers in a fixed number of folders,
`bucket=0` and so on: a batch then writes a file for each bucket instead of one for each ticker. The ticker is stored in the
files, so the readers of layers read both layouts. Only its stream writes to such a layer.

A batch's rewritten buckets are first written to a stage slot as plain files, then swapped into the
target layer with a dynamic overwrite. A one-row marker beside the slot records which batch the
slot holds. Two slots alternate (Spark only ever replays the latest batch), and a slot is emptied
once its rows are published, so staging never holds more than two batches.

Replays are safe at every step: if the marker names the replayed batch, its staged rows are
republished (an emptied slot publishes nothing, because the layer already holds them);
otherwise the batch is staged afresh.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from barlake.sources.layers import append_layer, empty_folder, read_layer, write_layer

BUCKET = "bucket"
BUCKETS = 64
_MARKER_SCHEMA = StructType([StructField("batch_id", LongType(), True)])


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        condition = err.getCondition() if hasattr(err, "getCondition") else None
        if condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def layer_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The layer at ``path`` (columns in ``schema`` order), or an empty frame before its first write."""
    layer = _read_or_none(spark, path, schema)
    if layer is None:
        return spark.createDataFrame([], schema)
    return layer.select(*schema.fieldNames())


def with_bucket(df: DataFrame) -> DataFrame:
    """``df`` with the number of the folder its ticker belongs to."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)).cast("int"))


def streamed_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The streamed layer at ``path`` with its bucket column, which filters read only the wanted folders by."""
    return layer_or_empty(spark, path, StructType([*schema.fields, StructField(BUCKET, IntegerType(), True)]))


def buckets_of(df: DataFrame) -> list[int]:
    """The buckets that occur in ``df``, at most ``BUCKETS``."""
    return [row[0] for row in df.select(BUCKET).distinct().collect()]


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a streamed layer."""
    append_layer(with_bucket(df), path, BUCKET)


def _publish(df: DataFrame, path: str) -> None:
    # A bucket grows with the layer, so several tasks share a large one.
    write_layer(with_bucket(df), path, replace="tickers", split_large_tickers=True, by=BUCKET)


def _staged_batch(spark: SparkSession, marker_path: str) -> int | None:
    marker = _read_or_none(spark, marker_path, _MARKER_SCHEMA)
    rows = [] if marker is None else marker.limit(1).collect()
    return rows[0].batch_id if rows else None


def republish(spark: SparkSession, stage_root: str, batch_id: int, target_path: str, schema: StructType) -> bool:
    """Publish the batch's staged rows again if it was staged before; tells whether it was."""
    slot = f"{stage_root}/slot={batch_id % 2}"
    if _staged_batch(spark, f"{slot}.batch") != batch_id:
        return False
    _publish(layer_or_empty(spark, slot, schema), target_path)
    return True


def stage_and_publish(spark: SparkSession, rows_for_batch, stage_root: str, batch_id: int, target_path: str,
                      schema: StructType) -> None:
    """Stage the rows ``rows_for_batch()`` builds for ``batch_id``, all rows of each bucket it changes, then publish them."""
    slot = f"{stage_root}/slot={batch_id % 2}"
    marker = f"{slot}.batch"
    if _staged_batch(spark, marker) != batch_id:
        rows_for_batch().write.mode("overwrite").parquet(slot)
        spark.createDataFrame([(batch_id,)], _MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(marker)
    _publish(read_layer(spark, slot, schema), target_path)
    empty_folder(spark, slot, schema)
