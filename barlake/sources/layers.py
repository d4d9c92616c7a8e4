"""Ticker-partitioned Parquet layers: raw, bronze and silver.

Writes are partitioned by ticker with one data file per ticker folder: the rows are
hash-partitioned on ticker into the session's shuffle partition count first, so each ticker is
written by exactly one task and the folders are written in parallel. A whole-layer
write replaces the layer (static overwrite); a landing write replaces only the folders of the
tickers it carries (dynamic overwrite), which Spark stages and moves at job commit, so a rerun
after a failure gives the same layer. Reads always use an explicit schema, so tickers come back
as the strings that were written (``000075`` stays ``000075``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from barlake.schema import FEED_SCHEMA, RAW_SCHEMA

PARTITION_COLUMN = "ticker"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within it, a read lists a layer's folders in a few tasks for each core.

    Spark starts a task for every folder, up to 10,000, and for a folder of one file starting the task takes far longer
    than listing it.
    """
    before = spark.conf.get(LISTING_TASKS, None)
    most = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, str(min(most, int(before)) if before else most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw bars with the fixed eight-column schema and no schema merging.

    A file lacking a column yields NULL in it; a column of another physical type fails the read.
    Works for flat files holding a ticker column and for ticker-partitioned folders alike.
    """
    with _shared_listing(spark):
        _require_stored_types(spark, path, RAW_SCHEMA)
        return spark.read.schema(RAW_SCHEMA).option("mergeSchema", "false").parquet(path).select(*RAW_SCHEMA.fieldNames())


def _require_stored_types(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if a file stores a column in another type: Spark would widen a smaller one without a word.

    Only the footers are read, in parallel; files that differ among themselves already fail to merge.
    """
    try:
        stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return
    wanted = {f.name: f.dataType for f in schema}
    wrong = [f"{f.name} is {f.dataType.simpleString()}" for f in stored if f.name in wanted and f.dataType != wanted[f.name]]
    if wrong:
        raise TypeError(f"{path} does not have the expected column types: {', '.join(wrong)}")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed deliveries with the fixed feed schema."""
    return spark.read.schema(FEED_SCHEMA).option("mergeSchema", "false").parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType, tickers: Iterable[str] | None = None) -> DataFrame:
    """A ticker-partitioned layer; with ``tickers``, only those folders are read."""
    with _shared_listing(spark):
        df = spark.read.schema(schema).option("mergeSchema", "false").parquet(path).select(*schema.fieldNames())
    if tickers is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin(list(tickers)))
    return df


def read_layer_files(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every data file one folder level below ``root``, with ticker taken from the folder names."""
    with _shared_listing(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", root)
            .option("mergeSchema", "false")
            .parquet(f"{root.rstrip('/')}/*/*.parquet")
            .select(*schema.fieldNames())
        )


def write_layer(df: DataFrame, path: str, replace: str = "all", split_large_tickers: bool = False,
                by: str = PARTITION_COLUMN) -> None:
    """Write ``df`` partitioned by ticker (or another column, ``by``), one file per ticker folder.

    ``replace="all"`` overwrites the whole layer (tickers absent now disappear);
    ``replace="tickers"`` overwrites only the folders of tickers present in ``df``.
    ``split_large_tickers=True`` gives up the one-file rule for tickers whose rows outgrow a
    shuffle partition: the rows are rebalanced by ticker, and adaptive execution splits an
    oversized ticker over several tasks (and files) instead of one.
    """
    if replace not in ("all", "tickers"):
        raise ValueError("replace must be 'all' or 'tickers'")
    if split_large_tickers:
        spread = df.hint("rebalance", by)
    else:
        spread = df.repartition(_write_tasks(df), by)
    (
        spread
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace == "all" else "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy(by)
        .parquet(path)
    )


def append_layer(df: DataFrame, path: str, by: str = PARTITION_COLUMN) -> None:
    """Append rows to a layer partitioned by ticker, or by ``by`` (new files beside the existing ones)."""
    df.repartition(_write_tasks(df), by).write.mode("append").partitionBy(by).parquet(path)


def _write_tasks(df: DataFrame) -> int:
    """Write tasks: the session's shuffle partition count, so writing many small ticker folders is
    not squeezed into the one task adaptive coalescing would leave for a small layer."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(1, int(setting))
    except (TypeError, ValueError):
        return df.sparkSession.sparkContext.defaultParallelism


def layer_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Per ticker folder of a written layer: rows stored and number of data files."""
    df = read_layer(spark, path, schema)
    return df.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def empty_folder(spark: SparkSession, path: str, schema: StructType) -> None:
    """Replace the contents of a staging folder the calling job wrote with an empty dataset."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    spark.range(0, 0, 1, 1).select(*columns).write.mode("overwrite").parquet(path)


_PENDING_SCHEMA = StructType([StructField("pending", BooleanType(), True)])


def _pending(spark: SparkSession, path: str) -> bool:
    try:
        rows = spark.read.schema(_PENDING_SCHEMA).parquet(f"{path}.pending/marker").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return any(row.pending for row in rows)


def _mark(spark: SparkSession, path: str, pending: bool) -> None:
    spark.range(1).select(F.lit(pending).alias("pending")).write.mode("overwrite").parquet(f"{path}.pending/marker")


def finish_publish(spark: SparkSession, path: str, schema: StructType, by: str = PARTITION_COLUMN) -> None:
    """Complete a ``publish_tickers`` that was stopped halfway. Call it before reading a layer to change it."""
    path = path.rstrip("/")
    if _pending(spark, path):
        write_layer(read_layer(spark, f"{path}.pending/rows", schema), path, "tickers", by != PARTITION_COLUMN, by)
        _mark(spark, path, False)


def publish_tickers(spark: SparkSession, df: DataFrame, path: str, schema: StructType, by: str = PARTITION_COLUMN) -> None:
    """Replace the folders of the tickers (or values of another column, ``by``) in ``df``, all or nothing.

    Swapping folders deletes each before its new one is in place. The rows are therefore first written beside the
    layer, in ``<path>.pending``, and marked; after a stop ``finish_publish`` repeats the swap from there. Pending rows
    are plain files: a folder for each ticker would cost as much as the swap itself.
    """
    path = path.rstrip("/")
    df.write.mode("overwrite").parquet(f"{path}.pending/rows")
    _mark(spark, path, True)
    finish_publish(spark, path, schema, by)
    empty_folder(spark, f"{path}.pending/rows", schema)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_area(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the checkpoint root for one run's intermediate layers."""
    return f"{checkpoint_root(spark)}/barlake/{label}-{uuid.uuid4().hex}"
