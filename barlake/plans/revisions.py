"""Restating the layers after later deliveries revised bars: the corrected bars in bronze, and in silver the rows they reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators.deliveries import REVISED_BARS_SQL, feed_bars, revised_bars
from barlake.operators.indicators import add_indicators, silver_sql
from barlake.schema import BAR_VALUE_COLUMNS, BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from barlake.settings import DEFAULT_INDICATORS, IndicatorSpec
from barlake.sources.layers import finish_publish, publish_tickers, read_layer, work_area


def restated_rows(bars: DataFrame, changed: str, spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """The silver rows that the bars marked in the column `changed` reach: each of them and the `history_rows` after it.

    Rows are marked by their place in the ticker's series, so overlapping ranges merge. Only they and the rows that
    their frames look back on are computed; the values equal those of a full recomputation.
    """
    series = Window.partitionBy("ticker").orderBy("Date")
    reached = F.max(F.coalesce(changed, F.lit(False))).over(series.rowsBetween(-spec.history_rows, 0))
    bars = bars.withColumn("_reached", reached)
    bars = bars.withColumn("_read", F.max("_reached").over(series.rowsBetween(0, spec.history_rows))).where("_read")
    return add_indicators(bars.select(*BRONZE_COLUMNS, "_reached"), spec).where("_reached").select(*SILVER_COLUMNS)


def restate_revised_bars(spark: SparkSession, feed: DataFrame, bronze_path: str, silver_path: str,
                         spec: IndicatorSpec = DEFAULT_INDICATORS) -> DataFrame:
    """Correct every bronze bar whose Close a later delivery revised, restate the silver rows it reaches, and return these.

    A corrected bar takes its values from the latest delivery; no bar is added. Only folders of tickers with revised bars are
    rewritten, and in them all other rows keep their values. The feed alone decides what is revised, so a rerun, also
    after a stop between the two layers, gives the same layers.
    """
    finish_publish(spark, bronze_path, BRONZE_SCHEMA)
    finish_publish(spark, silver_path, SILVER_SCHEMA)
    area = work_area(spark, "revisions")
    revised_bars(feed_bars(feed)).write.parquet(f"{area}/revised")
    revised = spark.read.parquet(f"{area}/revised").select("ticker", "Date", F.struct(*BAR_VALUE_COLUMNS).alias("_latest"))
    tickers = revised.select("ticker").distinct()

    def bronze() -> DataFrame:
        return read_layer(spark, bronze_path, BRONZE_SCHEMA).join(tickers, "ticker", "left_semi")

    latest = {c: F.when(F.col("_latest").isNotNull(), F.col("_latest")[c]).otherwise(F.col(c)) for c in BAR_VALUE_COLUMNS}
    corrected = bronze().join(revised, ["ticker", "Date"], "left").withColumns(latest)
    publish_tickers(spark, corrected.select(*BRONZE_COLUMNS), bronze_path, BRONZE_SCHEMA)

    marked = bronze().join(revised.select("ticker", "Date", F.lit(True).alias("_revised")), ["ticker", "Date"], "left")
    restated_rows(marked, "_revised", spec).write.parquet(f"{area}/restated")
    restated = spark.read.schema(SILVER_SCHEMA).parquet(f"{area}/restated")
    silver = read_layer(spark, silver_path, SILVER_SCHEMA).join(restated.select("ticker").distinct(), "ticker", "left_semi")
    kept = silver.join(restated.select("ticker", "Date"), ["ticker", "Date"], "left_anti")
    publish_tickers(spark, kept.select(*SILVER_COLUMNS).unionByName(restated), silver_path, SILVER_SCHEMA)
    return restated


# Reference SQL (DuckDB).
_CORRECTED_SQL = f"""
SELECT b.ticker, b."Date", {", ".join(f'CASE WHEN r.ticker IS NULL THEN b."{c}" ELSE r."{c}" END AS "{c}"' for c in BAR_VALUE_COLUMNS)},
       b.sector, b._ingested_at, b._source, r.ticker IS NOT NULL AS revised
FROM bronze_bars b LEFT JOIN ({REVISED_BARS_SQL}) r ON r.ticker = b.ticker AND r."Date" = b."Date"
"""

REVISION_RESTATEMENT_SQL = f"""
WITH corrected AS ({_CORRECTED_SQL}),
reached AS (
  SELECT ticker, "Date" FROM corrected
  QUALIFY max(revised) OVER (PARTITION BY ticker ORDER BY "Date" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT s.* FROM ({silver_sql("corrected")}) s JOIN reached r ON r.ticker = s.ticker AND r."Date" = s."Date"
"""
