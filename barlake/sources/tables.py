"""Named bar tables in a folder of Parquet datasets (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.schema import BRONZE_SCHEMA, FEED_SCHEMA, RAW_SCHEMA, SECTOR_SCHEMA, UNIVERSE_SCHEMA

TABLE_SCHEMAS: dict[str, StructType] = {
    "bar_feed": FEED_SCHEMA,
    "symbol_universe": UNIVERSE_SCHEMA,
    "sector_map": SECTOR_SCHEMA,
    "raw_bars": RAW_SCHEMA,
    "bronze_bars": BRONZE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bar table with its fixed schema (a physical type mismatch fails the read)."""
    reader = spark.read.option("mergeSchema", "false")
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class BarTables:
    """The bar tables of one folder, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def feed(self) -> DataFrame:
        return self.read("bar_feed")

    @property
    def universe(self) -> DataFrame:
        return self.read("symbol_universe")

    @property
    def sectors(self) -> DataFrame:
        return self.read("sector_map")

    @property
    def raw(self) -> DataFrame:
        return self.read("raw_bars")

    @property
    def bronze(self) -> DataFrame:
        return self.read("bronze_bars")
