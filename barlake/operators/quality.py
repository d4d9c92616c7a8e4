"""The ten bar quality checks, their one-scan report, and per-ticker and per-run breakdowns.

The checks are advisory: they never remove a row. The report is one aggregation over the cleaned
bars - per ticker first (which the minimum-rows check needs), then over the small per-ticker
table - so all ten checks share a single scan, each combined map-side, instead of ten actions.
Empty input still gives ten rows: counts are 0, undefined rates and dates are NULL and fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import date_lit, utc_wall_clock
from barlake.operators.clean import CLEAN_RAW_SQL
from barlake.settings import DEFAULT_LIMITS, QualityLimits

CHECK_NAMES = (
    "row_count",
    "null_close",
    "null_volume",
    "price_range",
    "high_gte_low",
    "high_gte_close",
    "date_range",
    "min_rows_per_ticker",
    "no_future_dates",
    "volume_positive",
)

REPORT_COLUMNS = ("check_name", "passed", "observed", "threshold", "min_date", "max_date")
CHECK_COLUMNS = ("check_name", "passed", "observed", "threshold")
DATE_CHECK_COLUMNS = ("check_name", "passed", "min_date", "max_date")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _out_of_range(limits: QualityLimits) -> Column:
    close = F.col("Close")
    return (close <= F.lit(limits.min_close)) | (close >= F.lit(limits.max_close))


def _high_below_close(limits: QualityLimits) -> Column:
    return F.col("High").isNotNull() & (F.col("High") < F.col("Close") - F.lit(limits.high_close_tolerance))


def bar_counters(limits: QualityLimits, as_of: date) -> dict[str, Column]:
    """Row-level counters every check is finished from (aggregate expressions)."""
    return {
        "rows": F.count(F.lit(1)),
        "null_close": _count_if(F.col("Close").isNull()),
        "null_volume": _count_if(F.col("Volume").isNull()),
        "price_range": _count_if(_out_of_range(limits)),
        "high_lt_low": _count_if(F.col("High") < F.col("Low")),
        "high_lt_close": _count_if(_high_below_close(limits)),
        "early_dates": _count_if(F.col("Date") < date_lit(limits.min_date)),
        "future_dates": _count_if(F.col("Date") > date_lit(as_of)),
        "negative_volume": _count_if(F.col("Volume") < 0),
        "min_date": F.min("Date"),
        "max_date": F.max("Date"),
    }


SUMMED_COUNTERS = ("rows", "null_close", "null_volume", "price_range", "high_lt_low", "high_lt_close",
           "early_dates", "future_dates", "negative_volume")


def ticker_counters(clean: DataFrame, limits: QualityLimits = DEFAULT_LIMITS, as_of: date | None = None) -> DataFrame:
    """One row per ticker (NULL a ticker of its own) with every counter."""
    as_of = as_of or date.today()
    counters = bar_counters(limits, as_of)
    return clean.groupBy("ticker").agg(*[expr.alias(name) for name, expr in counters.items()])


def totals_from_tickers(per_ticker: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Whole-table counters from the per-ticker table (one row, zeros on empty input)."""
    return per_ticker.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMED_COUNTERS],
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.count_if(F.col("rows") < F.lit(limits.min_rows_per_ticker)).alias("thin_tickers"),
    )


def _check(name: str, t: dict[str, Column], limits: QualityLimits) -> tuple[Column, Column, Column]:
    """(passed, observed, threshold) of one check over the totals row."""
    def count_check(observed: Column, threshold: float) -> tuple[Column, Column, Column]:
        return observed == 0, observed.cast("double"), F.lit(float(threshold))

    def rate_check(count: Column, threshold: float) -> tuple[Column, Column, Column]:
        rate = F.try_divide(count.cast("double"), t["rows"].cast("double"))
        return F.coalesce(rate <= F.lit(threshold), F.lit(False)), rate, F.lit(float(threshold))

    if name == "row_count":
        return t["rows"] >= 1, t["rows"].cast("double"), F.lit(1.0)
    if name == "null_close":
        return rate_check(t["null_close"], limits.max_null_rate_close)
    if name == "null_volume":
        return rate_check(t["null_volume"], limits.max_null_rate_volume)
    if name == "price_range":
        return count_check(t["price_range"], 0)
    if name == "high_gte_low":
        return count_check(t["high_lt_low"], 0)
    if name == "high_gte_close":
        return count_check(t["high_lt_close"], limits.high_close_tolerance)
    if name == "date_range":
        passed = F.coalesce(t["min_date"] >= date_lit(limits.min_date), F.lit(False))
        return passed, F.lit(None).cast("double"), F.lit(None).cast("double")
    if name == "min_rows_per_ticker":
        return count_check(t["thin_tickers"], limits.min_rows_per_ticker)
    if name == "no_future_dates":
        return count_check(t["future_dates"], 0)
    if name == "volume_positive":
        return count_check(t["negative_volume"], 0)
    raise ValueError(f"unknown check {name!r}")


def report_from_totals(totals: DataFrame, checks: Sequence[str] = CHECK_NAMES,
                       limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Explode the one-row totals into one row per check, plus the all-passed verdict."""
    t = {c: F.col(c) for c in totals.columns}
    rows = []
    verdict = F.lit(True)
    for name in checks:
        passed, observed, threshold = _check(name, t, limits)
        is_dates = name == "date_range"
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                passed.alias("passed"),
                observed.alias("observed"),
                threshold.alias("threshold"),
                (t["min_date"] if is_dates else F.lit(None).cast("date")).alias("min_date"),
                (t["max_date"] if is_dates else F.lit(None).cast("date")).alias("max_date"),
            )
        )
        verdict = verdict & passed
    return totals.select(F.inline(F.array(*rows)), verdict.alias("all_passed"))


def quality_report(clean: DataFrame, limits: QualityLimits = DEFAULT_LIMITS, as_of: date | None = None,
                   checks: Sequence[str] = CHECK_NAMES) -> DataFrame:
    """The quality report over cleaned bars before deduplication (one scan).

    Columns: check_name, passed, observed, threshold, min_date, max_date, all_passed.
    When only global checks are asked for, the per-ticker level is skipped.
    """
    as_of = as_of or date.today()
    if "min_rows_per_ticker" in checks:
        totals = totals_from_tickers(ticker_counters(clean, limits, as_of), limits)
    else:
        counters = bar_counters(limits, as_of)
        totals = clean.agg(
            *[F.coalesce(counters[c], F.lit(0)).cast("bigint").alias(c) for c in SUMMED_COUNTERS],
            counters["min_date"].alias("min_date"),
            counters["max_date"].alias("max_date"),
        )
    return report_from_totals(totals, checks, limits)


def single_check(clean: DataFrame, name: str, limits: QualityLimits = DEFAULT_LIMITS,
                 as_of: date | None = None) -> DataFrame:
    """One check as one row: check_name, passed, observed, threshold (dates for date_range)."""
    report = quality_report(clean, limits, as_of, checks=(name,))
    return report.select(*(DATE_CHECK_COLUMNS if name == "date_range" else CHECK_COLUMNS))


def quality_by_ticker(clean: DataFrame, limits: QualityLimits = DEFAULT_LIMITS, as_of: date | None = None) -> DataFrame:
    """The row-level checks broken down by ticker; summing a count over tickers gives the total."""
    per_ticker = ticker_counters(clean, limits, as_of)
    return per_ticker.select(
        "ticker",
        "rows",
        "null_close",
        "null_volume",
        "price_range",
        "high_lt_low",
        "early_dates",
        "future_dates",
        "negative_volume",
        (F.col("rows") < F.lit(limits.min_rows_per_ticker)).alias("thin"),
    )


def thin_tickers(clean: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Tickers with fewer rows than the minimum, with their distinct days and date span."""
    per_ticker = clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Date").alias("days"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )
    return per_ticker.where(F.col("rows") < F.lit(limits.min_rows_per_ticker))


VIOLATION_RULES = (
    "null_close", "null_volume", "price_range", "high_gte_low", "high_gte_close",
    "date_range", "no_future_dates", "volume_positive",
)


def violation_rows(clean: DataFrame, limits: QualityLimits = DEFAULT_LIMITS, as_of: date | None = None) -> DataFrame:
    """Every bar breaking a row-level rule, with the broken rules in a fixed order."""
    as_of = as_of or date.today()
    rules = {
        "null_close": F.col("Close").isNull(),
        "null_volume": F.col("Volume").isNull(),
        "price_range": _out_of_range(limits),
        "high_gte_low": F.col("High") < F.col("Low"),
        "high_gte_close": _high_below_close(limits),
        "date_range": F.col("Date") < date_lit(limits.min_date),
        "no_future_dates": F.col("Date") > date_lit(as_of),
        "volume_positive": F.col("Volume") < 0,
    }
    broken = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in VIOLATION_RULES]))
    return (
        clean.withColumn("violations", broken)
        .where(F.size("violations") > 0)
        .select("ticker", "Date", "Open", "High", "Low", "Close", "Volume", "sector", "violations")
    )


def quality_by_fetch_run(feed: DataFrame, limits: QualityLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per fetch run, as delivered: missing, impossible and out-of-range values."""
    return feed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        _count_if(F.col("Close").isNull()).alias("null_close"),
        _count_if(F.col("Volume").isNull()).alias("null_volume"),
        _count_if(_out_of_range(limits)).alias("price_range"),
        _count_if(F.col("High") < F.col("Low")).alias("high_lt_low"),
        _count_if(_high_below_close(limits)).alias("high_lt_close"),
        _count_if(F.col("Volume") < 0).alias("negative_volume"),
        _count_if(F.col("Date") > utc_wall_clock("fetched_at")).alias("after_fetch"),
    )


# Reference SQL (DuckDB). Thresholds are the defaults; the reference date is 2027-01-01.
_PER_TICKER_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
per_ticker AS (
  SELECT ticker,
         count(*) AS n,
         count(*) FILTER (WHERE "Close" IS NULL) AS null_close,
         count(*) FILTER (WHERE "Volume" IS NULL) AS null_volume,
         count(*) FILTER (WHERE "Close" <= 0.001 OR "Close" >= 5000.0) AS price_range,
         count(*) FILTER (WHERE "High" < "Low") AS high_lt_low,
         count(*) FILTER (WHERE "High" IS NOT NULL AND "High" < "Close" - 0.01) AS high_lt_close,
         count(*) FILTER (WHERE "Date" < DATE '2020-01-01') AS early_dates,
         count(*) FILTER (WHERE "Date" > DATE '2027-01-01') AS future_dates,
         count(*) FILTER (WHERE "Volume" < 0) AS negative_volume,
         min("Date") AS min_date,
         max("Date") AS max_date
  FROM clean GROUP BY ticker),
t AS (
  SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
         CAST(coalesce(sum(null_close), 0) AS BIGINT) AS null_close,
         CAST(coalesce(sum(null_volume), 0) AS BIGINT) AS null_volume,
         CAST(coalesce(sum(price_range), 0) AS BIGINT) AS price_range,
         CAST(coalesce(sum(high_lt_low), 0) AS BIGINT) AS high_lt_low,
         CAST(coalesce(sum(high_lt_close), 0) AS BIGINT) AS high_lt_close,
         CAST(coalesce(sum(future_dates), 0) AS BIGINT) AS future_dates,
         CAST(coalesce(sum(negative_volume), 0) AS BIGINT) AS negative_volume,
         min(min_date) AS min_date, max(max_date) AS max_date,
         count(*) FILTER (WHERE n < 200) AS thin
  FROM per_ticker)
"""

_CHECK_ROWS_SQL = """
  SELECT 'row_count' AS check_name, n >= 1 AS passed, CAST(n AS DOUBLE) AS observed, 1.0::DOUBLE AS threshold,
         NULL::DATE AS min_date, NULL::DATE AS max_date FROM t
  UNION ALL SELECT 'null_close', coalesce(null_close / nullif(n, 0) <= 0.01, false), null_close / nullif(n, 0), 0.01, NULL, NULL FROM t
  UNION ALL SELECT 'null_volume', coalesce(null_volume / nullif(n, 0) <= 0.05, false), null_volume / nullif(n, 0), 0.05, NULL, NULL FROM t
  UNION ALL SELECT 'price_range', price_range = 0, price_range, 0.0, NULL, NULL FROM t
  UNION ALL SELECT 'high_gte_low', high_lt_low = 0, high_lt_low, 0.0, NULL, NULL FROM t
  UNION ALL SELECT 'high_gte_close', high_lt_close = 0, high_lt_close, 0.01, NULL, NULL FROM t
  UNION ALL SELECT 'date_range', coalesce(min_date >= DATE '2020-01-01', false), NULL, NULL, min_date, max_date FROM t
  UNION ALL SELECT 'min_rows_per_ticker', thin = 0, thin, 200.0, NULL, NULL FROM t
  UNION ALL SELECT 'no_future_dates', future_dates = 0, future_dates, 0.0, NULL, NULL FROM t
  UNION ALL SELECT 'volume_positive', negative_volume = 0, negative_volume, 0.0, NULL, NULL FROM t
"""

QUALITY_REPORT_SQL = f"""{_PER_TICKER_SQL},
checks AS ({_CHECK_ROWS_SQL})
SELECT *, bool_and(passed) OVER () AS all_passed FROM checks
"""


def single_check_sql(name: str) -> str:
    """Reference SQL of one check, taken from the report statement."""
    columns = ", ".join(DATE_CHECK_COLUMNS if name == "date_range" else CHECK_COLUMNS)
    return f"""{_PER_TICKER_SQL},
checks AS ({_CHECK_ROWS_SQL})
SELECT {columns} FROM checks WHERE check_name = '{name}'
"""


ROW_COUNT_CHECK_SQL = single_check_sql("row_count")
NULL_CLOSE_CHECK_SQL = single_check_sql("null_close")
NULL_VOLUME_CHECK_SQL = single_check_sql("null_volume")
PRICE_RANGE_CHECK_SQL = single_check_sql("price_range")
HIGH_GTE_LOW_CHECK_SQL = single_check_sql("high_gte_low")
HIGH_GTE_CLOSE_CHECK_SQL = single_check_sql("high_gte_close")
DATE_RANGE_CHECK_SQL = single_check_sql("date_range")
MIN_ROWS_CHECK_SQL = single_check_sql("min_rows_per_ticker")
NO_FUTURE_DATES_CHECK_SQL = single_check_sql("no_future_dates")
VOLUME_POSITIVE_CHECK_SQL = single_check_sql("volume_positive")

QUALITY_BY_TICKER_SQL = f"""{_PER_TICKER_SQL}
SELECT ticker, n AS rows, null_close, null_volume, price_range, high_lt_low, early_dates, future_dates,
       negative_volume, n < 200 AS thin
FROM per_ticker
"""

THIN_TICKERS_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL})
SELECT ticker, count(*) AS rows, count(DISTINCT "Date") AS days, min("Date") AS first_date, max("Date") AS last_date
FROM clean GROUP BY ticker HAVING count(*) < 200
"""

VIOLATION_ROWS_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN "Close" IS NULL THEN 'null_close' END,
      CASE WHEN "Volume" IS NULL THEN 'null_volume' END,
      CASE WHEN "Close" <= 0.001 OR "Close" >= 5000.0 THEN 'price_range' END,
      CASE WHEN "High" < "Low" THEN 'high_gte_low' END,
      CASE WHEN "High" IS NOT NULL AND "High" < "Close" - 0.01 THEN 'high_gte_close' END,
      CASE WHEN "Date" < DATE '2020-01-01' THEN 'date_range' END,
      CASE WHEN "Date" > DATE '2027-01-01' THEN 'no_future_dates' END,
      CASE WHEN "Volume" < 0 THEN 'volume_positive' END], lambda x: x IS NOT NULL) AS violations
  FROM clean)
SELECT ticker, "Date", "Open", "High", "Low", "Close", "Volume", sector, violations
FROM flagged WHERE len(violations) > 0
"""

QUALITY_BY_FETCH_RUN_SQL = """
SELECT run_id,
       count(*) AS rows,
       count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE "Close" IS NULL) AS null_close,
       count(*) FILTER (WHERE "Volume" IS NULL) AS null_volume,
       count(*) FILTER (WHERE "Close" <= 0.001 OR "Close" >= 5000.0) AS price_range,
       count(*) FILTER (WHERE "High" < "Low") AS high_lt_low,
       count(*) FILTER (WHERE "High" < "Close" - 0.01) AS high_lt_close,
       count(*) FILTER (WHERE "Volume" < 0) AS negative_volume,
       count(*) FILTER (WHERE "Date" > timezone('UTC', fetched_at)) AS after_fetch
FROM bar_feed GROUP BY run_id
"""
