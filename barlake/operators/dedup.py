"""One bar per ticker and trading day, and audits of the duplicates.

Deduplication is an aggregation, not a ranking window: ``max`` over a struct whose fields follow
the survivor ordering (Volume, then Close, High, Low, Open, sector, all descending with NULL last
and NaN above every number - exactly Spark's struct ordering). Being an aggregate it is combined
map-side, so a (ticker, Date) delivered millions of times is reduced in every input task before
the shuffle instead of being sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import is_number
from barlake.operators.clean import CLEAN_RAW_SQL, clean_raw_sql

SURVIVOR_ORDER = ("Volume", "Close", "High", "Low", "Open", "sector")
BAR_KEY = ("ticker", "Date")


def keep_best_bar(
    bars: DataFrame,
    key: Sequence[str] = BAR_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """Keep the highest-ranked row per key, with the fixed tie-break of ``order``.

    Columns outside ``key`` and ``order`` follow the ordering columns in the struct, so rows equal
    in all ordering columns are still chosen deterministically. Column order of the input is kept.
    Independent of input order and idempotent.
    """
    key = list(key)
    rest = [c for c in bars.columns if c not in key and c not in order]
    ranked = list(order) + rest
    best = bars.groupBy(*key).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*[F.col(c) if c in key else F.col("_best")[c].alias(c) for c in bars.columns])


def dedup_stats(bars: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Rows before, distinct keys after (NULL a value of its own) and rows removed."""
    per_key = bars.groupBy(*key).count()
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def dedup_conflicts(bars: DataFrame) -> DataFrame:
    """Per (ticker, Date) with two or more rows: how the copies differ and whether volume ties.

    Two pre-aggregated levels: per (ticker, Date, Volume), then per (ticker, Date), so the largest
    group of copies is combined map-side at each level.
    """
    others = [c for c in bars.columns if c not in ("ticker", "Date", "Volume")]
    close_ok = F.when(is_number("Close"), F.col("Close"))
    per_volume = bars.groupBy("ticker", "Date", "Volume").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*others)).alias("distinct_n"),
        F.min(close_ok).alias("lo"),
        F.max(close_ok).alias("hi"),
    )
    top = F.max(F.struct(F.col("Volume").isNotNull(), F.col("Volume"), F.col("n")))
    per_bar = per_volume.groupBy("ticker", "Date").agg(
        F.sum("n").alias("rows"),
        F.sum("distinct_n").alias("distinct_rows"),
        top.alias("_top"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_bar.where(F.col("rows") >= 2).select(
        "ticker",
        "Date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.when(F.col("_top.Volume").isNull(), F.lit(0)).otherwise(F.col("_top.n")).cast("bigint").alias("top_volume_rows"),
        (F.when(F.col("_top.Volume").isNull(), F.lit(0)).otherwise(F.col("_top.n")) > 1).alias("volume_tie"),
        (F.col("hi") - F.col("lo")).alias("close_spread"),
    )


# Reference SQL (DuckDB).
def best_bars_sql(source: str = "raw_bars") -> str:
    """Cleaned and deduplicated bars of a raw table."""
    return f"""
WITH clean AS ({clean_raw_sql(source)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY "Volume" DESC NULLS LAST, "Close" DESC NULLS LAST,
             "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, sector DESC NULLS LAST) AS _rn
  FROM clean)
SELECT "Date", "Open", "High", "Low", "Close", "Volume", ticker, sector FROM ranked WHERE _rn = 1
"""


BEST_BARS_SQL = best_bars_sql()

DEDUP_STATS_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
k AS (SELECT ticker, "Date", count(*) AS n FROM clean GROUP BY ticker, "Date")
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before, count(*) AS rows_after,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS rows_removed
FROM k
"""

DEDUP_CONFLICTS_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
g AS (
  SELECT ticker, "Date", count(*) AS rows, max("Volume") AS top_volume,
         max(CASE WHEN NOT isnan("Close") THEN "Close" END) - min(CASE WHEN NOT isnan("Close") THEN "Close" END) AS close_spread
  FROM clean GROUP BY ticker, "Date" HAVING count(*) >= 2),
d AS (SELECT ticker, "Date", count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM clean) GROUP BY ticker, "Date"),
t AS (
  SELECT c.ticker, c."Date", count(*) FILTER (WHERE c."Volume" = g.top_volume) AS top_volume_rows
  FROM clean c JOIN g ON c.ticker IS NOT DISTINCT FROM g.ticker AND c."Date" = g."Date"
  GROUP BY c.ticker, c."Date")
SELECT g.ticker, g."Date", g.rows, d.distinct_rows, t.top_volume_rows, t.top_volume_rows > 1 AS volume_tie, g.close_spread
FROM g
JOIN d ON d.ticker IS NOT DISTINCT FROM g.ticker AND d."Date" = g."Date"
JOIN t ON t.ticker IS NOT DISTINCT FROM g.ticker AND t."Date" = g."Date"
"""
