"""Trading days: the exchange's sessions as the bars show them, and plain weekday arithmetic without a holiday list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import date_lit

# A Monday: weekday counts are taken from here.
_EPOCH_MONDAY = "1970-01-05"


def weekdays_before(day: Column) -> Column:
    """Number of weekdays from the epoch Monday up to, not including, ``day``."""
    n = F.datediff(day, date_lit(_EPOCH_MONDAY))
    rem = F.pmod(n, F.lit(7))
    weeks = ((n - rem) / F.lit(7)).cast("int")
    return weeks * 5 + F.least(rem, F.lit(5))


def weekdays_between(after: Column, before: Column) -> Column:
    """Weekdays strictly between two dates (0 when they are adjacent or out of order)."""
    return F.greatest(weekdays_before(before) - weekdays_before(F.date_add(after, 1)), F.lit(0))


def trading_calendar(bars: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last bar: whether it was a session, and the sessions around it.

    A ticker is active from its first to its last bar. A day on which at least half of the active tickers, and at least one, have a bar
    is a session. Days between two sessions are counted by the difference of their `session_number`. All windows run
    over one row per day, not over bars.
    """
    spans = bars.groupBy("ticker").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    step = lambda day, n: F.struct(day.alias("Date"), F.lit(n).alias("step"))
    steps = spans.select(F.inline(F.array(step(F.col("first"), 1), step(F.date_add("last", 1), -1))))
    steps = steps.groupBy("Date").agg(F.sum("step").alias("step"))
    traded = bars.select("ticker", "Date").distinct().groupBy("Date").agg(F.count("*").alias("traded"))
    days = bars.agg(F.min("Date").alias("first"), F.max("Date").alias("last")).select(F.explode(F.sequence("first", "last")).alias("Date"))

    so_far = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("Date")).rowsBetween(Window.unboundedPreceding, -1)
    counted = days.join(steps, "Date", "left").join(traded, "Date", "left").select(
        "Date", F.sum(F.coalesce("step", F.lit(0))).over(so_far).alias("active"), F.coalesce("traded", F.lit(0)).alias("traded")
    )
    session_day = F.when(F.col("session"), F.col("Date"))
    return counted.withColumn("session", (F.col("traded") > 0) & (2 * F.col("traded") >= F.col("active"))).select(
        "Date", "active", "traded", "session", F.sum(F.col("session").cast("bigint")).over(so_far).alias("session_number"),
        F.max(session_day).over(before).alias("previous_session"), F.min(session_day).over(after).alias("next_session"),
    )


def session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker, the sessions without a bar between its first and last bar, and the most of them in a row.

    Unlike a count of weekdays, holidays are no gaps. A bar on a day that was no session closes a gap like any other.
    """
    numbered = bars.select("ticker", "Date").distinct().join(calendar.select("Date", "session", "session_number"), "Date")
    earlier = F.lag("session_number").over(Window.partitionBy("ticker").orderBy("Date"))
    missed = F.col("session_number") - F.col("session").cast("bigint") - earlier
    return numbered.select("ticker", "Date", F.coalesce(missed, F.lit(0)).alias("missed")).groupBy("ticker").agg(
        F.count("*").alias("bars"), F.sum("missed").alias("missing_sessions"), F.max("missed").alias("longest_gap"))


# Reference SQL (DuckDB).
TRADING_CALENDAR_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min("Date"), max("Date"), INTERVAL 1 DAY)) AS DATE) AS "Date" FROM bronze_bars),
spans AS (SELECT ticker, min("Date") AS a, max("Date") AS b FROM bronze_bars GROUP BY ticker),
actives AS (SELECT d."Date", count(s.ticker) AS active FROM days d LEFT JOIN spans s ON d."Date" BETWEEN s.a AND s.b GROUP BY d."Date"),
traded AS (SELECT "Date", count(DISTINCT ticker) AS n FROM bronze_bars GROUP BY "Date"),
c AS (
  SELECT a."Date", active, coalesce(n, 0) AS traded, coalesce(n, 0) > 0 AND 2 * coalesce(n, 0) >= active AS session
  FROM actives a LEFT JOIN traded t ON t."Date" = a."Date")
SELECT c."Date", active, traded, session, (SELECT count(*) FROM c s WHERE s.session AND s."Date" <= c."Date") AS session_number,
       (SELECT max(s."Date") FROM c s WHERE s.session AND s."Date" < c."Date") AS previous_session,
       (SELECT min(s."Date") FROM c s WHERE s.session AND s."Date" > c."Date") AS next_session
FROM c
"""

SESSION_GAPS_SQL = f"""
WITH calendar AS ({TRADING_CALENDAR_SQL}),
bars AS (SELECT DISTINCT ticker, "Date" FROM bronze_bars),
pairs AS (SELECT ticker, "Date", lag("Date") OVER (PARTITION BY ticker ORDER BY "Date") AS earlier FROM bars),
missed AS (
  SELECT p.ticker, p."Date", count(c."Date") AS missed
  FROM pairs p LEFT JOIN calendar c ON c.session AND c."Date" > p.earlier AND c."Date" < p."Date" GROUP BY p.ticker, p."Date")
SELECT ticker, count(*) AS bars, CAST(sum(missed) AS BIGINT) AS missing_sessions, max(missed) AS longest_gap FROM missed GROUP BY ticker
"""
