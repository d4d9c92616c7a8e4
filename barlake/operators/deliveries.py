"""What the feed's repeated deliveries of a bar say together: its versions, its revisions and one price level for all runs.

A bar is delivered again by every fetch run that covers its day, each time on that run's dividend adjustment. These operators
take the feed as `feed_bars` cleans it. A (ticker, Date) has at most one delivery per run, so windows over it stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import is_number, symbol_to_ticker
from barlake.operators.clean import enforce_types
from barlake.operators.dedup import keep_best_bar
from barlake.schema import BAR_VALUE_COLUMNS, PRICE_COLUMNS
from barlake.settings import EXCHANGE_SUFFIX

#: Which of several deliveries counts, as for bars of the validated layer; the feed has no sector.
BEST = ("Volume", "Close", "High", "Low", "Open")


def feed_bars(feed: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """All deliveries as clean bars: `Date`, the values, `ticker`, `run_id`, `fetched_at`."""
    tagged = feed.select("Date", *BAR_VALUE_COLUMNS, symbol_to_ticker("symbol", suffix).alias("ticker"), F.lit(None).cast("string").alias("sector"), "run_id", "fetched_at")
    return enforce_types(tagged).drop("sector")


def bar_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of every bar: its values, `version` from 1, and from when to when it was the latest known.

    `deliveries` has `ticker`, `Date`, the values and `fetched_at`. A version starts with the first delivery of a bar and with each
    that differs from the one before in any value (NULL equals NULL, NaN equals NaN). `valid_to` is NULL for the newest.
    """
    each = keep_best_bar(deliveries.select("ticker", "Date", *BAR_VALUE_COLUMNS, "fetched_at"), ("ticker", "Date", "fetched_at"), BEST)
    in_order = Window.partitionBy("ticker", "Date").orderBy("fetched_at")
    values = F.struct(*BAR_VALUE_COLUMNS)
    starts = each.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    return starts.select(
        "ticker", "Date", F.row_number().over(in_order).cast("bigint").alias("version"), *BAR_VALUE_COLUMNS,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"),
    )


def revised_bars(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of every bar that an earlier fetch delivered with another Close; deliveries without a Close don't count."""
    priced = deliveries.where(is_number("Close"))
    each = priced.groupBy("ticker", "Date", "fetched_at").agg(F.min("Close").alias("least"), F.max("Close").alias("most"), F.max(F.struct(*BEST)).alias("best"))
    bar = Window.partitionBy("ticker", "Date")
    compared = each.withColumn("latest", F.max(F.struct("fetched_at", "best")).over(bar))
    close = F.col("latest.best.Close")
    earlier = (F.col("fetched_at") < F.col("latest.fetched_at")) & ((F.col("least") != close) | (F.col("most") != close))
    found = compared.groupBy("ticker", "Date").agg(F.max(earlier).alias("revised"), F.first("latest").alias("latest")).where("revised")
    return found.select("ticker", "Date", *(F.col(f"latest.best.{c}").alias(c) for c in BAR_VALUE_COLUMNS))


def rebased_bars(deliveries: DataFrame) -> DataFrame:
    """One row per bar, as its last run delivered it, with prices brought to the adjustment of the ticker's newest run.

    The step from a run to the ticker's next one is the median ratio of their closes over the days that both delivered, or 1
    without such days. A run's `factor` is the product of the steps from it to the newest run. Volume, NULL and NaN stay.
    """
    runs = deliveries.groupBy("ticker", "run_id").agg(F.max("fetched_at").alias("fetched_at"))
    order = Window.partitionBy("ticker").orderBy("fetched_at", "run_id")
    runs = runs.select("ticker", "run_id", F.row_number().over(order).alias("run"))
    each = keep_best_bar(deliveries.select("ticker", "Date", *BAR_VALUE_COLUMNS, "run_id"), ("ticker", "Date", "run_id"), BEST).join(runs, ["ticker", "run_id"])

    usable = F.when(is_number("Close") & (F.col("Close") > 0), F.col("Close"))
    later = F.lead(F.struct("run", usable.alias("Close"))).over(Window.partitionBy("ticker", "Date").orderBy("run"))
    ratio = F.when(F.col("later.run") == F.col("run") + 1, F.col("later.Close") / usable)
    steps = each.withColumn("later", later).groupBy("ticker", "run").agg(F.median(ratio).alias("step"))
    from_newest = Window.partitionBy("ticker").orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, 0)
    factors = steps.select("ticker", "run", F.product(F.coalesce("step", F.lit(1.0))).over(from_newest).alias("factor"))

    last = each.groupBy("ticker", "Date").agg(F.max(F.struct("run", "run_id", *BAR_VALUE_COLUMNS)).alias("last"))
    bars = last.select("ticker", "Date", "last.*").join(factors, ["ticker", "run"])
    scaled: list[Column] = [(F.col(c) * F.col("factor")).alias(c) for c in PRICE_COLUMNS]
    return bars.select("ticker", "Date", *scaled, "Volume", "run_id", "factor")


# Reference SQL (DuckDB).
FEED_BARS_SQL = """
SELECT trim(replace(symbol, '.AX', ''), ' ') AS ticker, CAST("Date" AS DATE) AS "Date", "Open",
       CASE WHEN "High" < "Close" THEN "Close" ELSE "High" END AS "High",
       CASE WHEN "Low" > "Close" THEN "Close" ELSE "Low" END AS "Low", "Close", "Volume", run_id, fetched_at
FROM bar_feed
"""

_BEST_SQL = '"Volume" DESC NULLS LAST, "Close" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Open" DESC NULLS LAST'

BAR_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, "Date", fetched_at ORDER BY {_BEST_SQL}) AS _rn FROM ({FEED_BARS_SQL})),
compared AS (
  SELECT *, row_number() OVER w AS _n, lag("Open") OVER w AS _o, lag("High") OVER w AS _h, lag("Low") OVER w AS _l,
         lag("Close") OVER w AS _c, lag("Volume") OVER w AS _v
  FROM ranked WHERE _rn = 1 WINDOW w AS (PARTITION BY ticker, "Date" ORDER BY fetched_at)),
starts AS (
  SELECT * FROM compared
  WHERE _n = 1 OR "Open" IS DISTINCT FROM _o OR "High" IS DISTINCT FROM _h OR "Low" IS DISTINCT FROM _l
     OR "Close" IS DISTINCT FROM _c OR "Volume" IS DISTINCT FROM _v)
SELECT ticker, "Date", row_number() OVER w AS version, "Open", "High", "Low", "Close", "Volume",
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ticker, "Date" ORDER BY fetched_at)
"""

REVISED_BARS_SQL = f"""
WITH priced AS (SELECT * FROM ({FEED_BARS_SQL}) WHERE "Close" IS NOT NULL AND NOT isnan("Close")),
latest AS (
  SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY ticker, "Date" ORDER BY fetched_at DESC, {_BEST_SQL}) = 1)
SELECT l.ticker, l."Date", l."Open", l."High", l."Low", l."Close", l."Volume" FROM latest l
WHERE EXISTS (SELECT 1 FROM priced p WHERE p.ticker = l.ticker AND p."Date" = l."Date" AND p.fetched_at < l.fetched_at AND p."Close" <> l."Close")
"""

REBASED_BARS_SQL = f"""
WITH f AS ({FEED_BARS_SQL}),
runs AS (
  SELECT ticker, run_id, row_number() OVER (PARTITION BY ticker ORDER BY max(fetched_at), run_id) AS run FROM f GROUP BY ticker, run_id),
each AS (
  SELECT f.*, r.run FROM f JOIN runs r ON r.ticker = f.ticker AND r.run_id = f.run_id
  QUALIFY row_number() OVER (PARTITION BY f.ticker, "Date", f.run_id ORDER BY {_BEST_SQL}) = 1),
steps AS (
  SELECT a.ticker, a.run, median(b."Close" / a."Close") AS step
  FROM each a JOIN each b ON b.ticker = a.ticker AND b."Date" = a."Date" AND b.run = a.run + 1
  WHERE a."Close" > 0 AND b."Close" > 0 AND NOT isnan(a."Close") AND NOT isnan(b."Close") GROUP BY a.ticker, a.run),
factors AS (
  SELECT r.ticker, r.run, coalesce(product(s.step), 1.0) AS factor
  FROM runs r LEFT JOIN steps s ON s.ticker = r.ticker AND s.run >= r.run GROUP BY r.ticker, r.run),
last AS (SELECT * FROM each QUALIFY row_number() OVER (PARTITION BY ticker, "Date" ORDER BY run DESC) = 1)
SELECT l.ticker, l."Date", "Open" * factor AS "Open", "High" * factor AS "High", "Low" * factor AS "Low", "Close" * factor AS "Close",
       "Volume", l.run_id, factor
FROM last l JOIN factors k ON k.ticker = l.ticker AND k.run = l.run
"""
