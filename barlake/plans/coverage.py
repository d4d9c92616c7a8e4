"""How many different tickers the feed delivered over any range of days, from one small stored summary per day.

A summary is a sketch of the day's tickers. Sketches of several days merge into that of all, so a ticker delivered on each of them counts
once. The table is partitioned by month, and a fetch run rewrites only the months of the days it delivers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from barlake.functions import strip_spaces, symbol_to_ticker
from barlake.sources.layers import finish_publish, publish_tickers, read_layer, write_layer

#: Sketches of 2^14 registers err by 0.8 % (standard deviation); small counts are exact.
LOG_REGISTERS = 14
#: Days merged beforehand, so that a year takes some 50 sketches instead of 365.
BLOCK_DAYS = 16
_SCHEMA = StructType([StructField("Date", DateType()), StructField("tickers", BinaryType()), StructField("month", StringType())])


def _summaries(feed: DataFrame) -> DataFrame:
    bars = feed.select(F.to_date("Date").alias("Date"), strip_spaces(symbol_to_ticker("symbol")).alias("ticker"))
    found = bars.groupBy("Date").agg(F.hll_sketch_agg("ticker", LOG_REGISTERS).alias("tickers"))
    return found.withColumn("month", F.date_format("Date", "yyyy-MM"))


def build_coverage(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Store a summary of every day in `feed` at `path`, replacing what is there, and read them back."""
    write_layer(_summaries(feed), path, by="month")
    return read_layer(spark, path, _SCHEMA)


def extend_coverage(spark: SparkSession, new_feed: DataFrame, path: str) -> DataFrame:
    """Add further deliveries. In whatever order they come, or if they come twice, the counts are those of a full build."""
    finish_publish(spark, path, _SCHEMA, "month")
    new = _summaries(new_feed)
    stored = read_layer(spark, path, _SCHEMA).join(new.select("month").distinct(), "month", "left_semi")
    merged = stored.unionByName(new).groupBy("Date", "month").agg(F.hll_union_agg("tickers").alias("tickers"))
    publish_tickers(spark, merged, path, _SCHEMA, "month")
    return read_layer(spark, path, _SCHEMA)


def _pieces(days: int) -> Column:
    """The blocks and single days that make up the `days` days ending with `day`, as (size, number)."""
    last = F.col("day")
    first = last - (days - 1)
    past = F.floor((last + 1) / BLOCK_DAYS)
    full = lambda block: (block * BLOCK_DAYS >= first) & (block < past)
    piece = lambda size, number: F.struct(F.lit(size).alias("size"), number.cast("long").alias("number"))
    single = F.filter(F.sequence(first, last), lambda d: ~full(F.floor(d / BLOCK_DAYS)))
    blocks = F.filter(F.sequence(F.floor(first / BLOCK_DAYS), F.floor(last / BLOCK_DAYS)), full)
    return F.concat(F.transform(single, lambda d: piece(1, d)), F.transform(blocks, lambda b: piece(BLOCK_DAYS, b)))


def rolling_coverage(coverage: DataFrame, windows: tuple[int, ...] = (1, 30, 365)) -> DataFrame:
    """Per stored day, the different tickers of the 1, 30 and 365 days that end with it, as `tickers_<n>d`."""
    days = coverage.select("Date", F.unix_date("Date").alias("day"), "tickers")
    sizes = {1: F.col("day"), BLOCK_DAYS: F.floor(F.col("day") / BLOCK_DAYS)}
    merged = reduce(DataFrame.unionAll, (
        days.groupBy(F.struct(F.lit(size).alias("size"), number.cast("long").alias("number")).alias("piece")).agg(F.hll_union_agg("tickers").alias("tickers"))
        for size, number in sizes.items()
    ))
    asked = reduce(DataFrame.unionAll, (days.select("Date", F.lit(n).alias("window"), F.explode(_pieces(n)).alias("piece")) for n in windows))
    counts = asked.join(merged, "piece").groupBy("Date", "window").agg(F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n"))
    return counts.groupBy("Date").agg(*(F.max(F.when(F.col("window") == n, F.col("n"))).alias(f"tickers_{n}d") for n in windows))
