"""Places of rows in an order over a whole table, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import stage

#: The number that `monotonically_increasing_id` gives a row is that of its partition, shifted by so many bits, plus its own.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """`rows` with `place`, from 0, in the given order over the whole table; rows that tie follow one another in any order.

    The rows are range-partitioned and sorted, so however many share a key, no task holds more than its range. Finding
    the ranges reads `rows` once more. The result is a staged table. `rows` must not have a column `place`.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stage(ranged.withColumn("place", F.monotonically_increasing_id()))
    part, row = F.shiftright("place", _ROW_BITS), F.col("place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per partition.
    sizes = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return dealt.join(F.broadcast(starts), part == F.col("part")).withColumn("place", F.col("start") + row).drop("part", "start")
