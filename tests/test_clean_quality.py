"""Cleaning, repair, deduplication and quality checks on small, odd inputs."""

import math
import random
from datetime import date, datetime

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from barlake.operators.clean import enforce_types, high_repairs, low_repairs
from barlake.operators.dedup import dedup_stats, keep_best_bar
from barlake.operators.quality import CHECK_NAMES, quality_report, single_check, violation_rows
from barlake.schema import RAW_SCHEMA
from barlake.sources.layers import read_raw
from tests.bars import raw_frame

NAN = float("nan")
AS_OF = date(2027, 1, 1)


def test_repair_raises_high_and_lowers_low(spark):
    row = enforce_types(raw_frame(spark, [{"High": 9.0, "Low": 11.0, "Close": 10.0}])).collect()[0]
    assert (row.High, row.Low) == (10.0, 10.0)


def test_repair_keeps_nulls(spark):
    rows = enforce_types(raw_frame(spark, [
        {"High": None, "Low": 5.0, "Close": 10.0},
        {"High": 9.0, "Low": 11.0, "Close": None},
    ])).collect()
    assert rows[0].High is None
    assert (rows[1].High, rows[1].Low) == (9.0, 11.0)


def test_repair_with_nan(spark):
    highs = high_repairs(raw_frame(spark, [{"High": 5.0, "Close": NAN}, {"High": NAN, "Close": 5.0}])).collect()
    assert math.isnan(highs[0].High) and highs[0].repaired
    assert math.isnan(highs[1].High) and not highs[1].repaired
    lows = low_repairs(raw_frame(spark, [{"Low": NAN, "Close": 5.0}])).collect()
    assert lows[0].Low == 5.0 and lows[0].repaired


def test_trim_strips_spaces_only(spark):
    # Labels padded with spaces, a tab and a no-break space, made up for the test.
    row = enforce_types(raw_frame(spark, [{"ticker": "  AB\t ", "sector": " Energy  ", "Close": 1.0}])).collect()[0]
    assert row.ticker == "AB\t"
    assert row.sector == " Energy"


def test_enforce_types_is_idempotent(spark):
    raw = raw_frame(spark, [{"High": 9.0, "Low": 11.0, "Close": 10.0, "Date": datetime(2024, 1, 2, 10, 0)}])
    once = enforce_types(raw)
    again = enforce_types(once.withColumn("Date", once.Date.cast("timestamp_ntz")))
    assert once.collect() == again.collect()
    assert once.collect()[0].Date == date(2024, 1, 2)


def test_missing_sector_column_reads_null(spark, scratch):
    spark.createDataFrame([(datetime(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5, "AAA")],
                          "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, ticker string"
                          ).write.parquet(f"{scratch}/raw")
    row = read_raw(spark, f"{scratch}/raw").collect()[0]
    assert row.sector is None and row.ticker == "AAA"


def test_dedup_prefers_volume_then_close(spark):
    bars = enforce_types(raw_frame(spark, [
        {"Volume": 100, "Close": 1.0}, {"Volume": 200, "Close": 2.0}, {"Volume": None, "Close": 3.0},
        {"ticker": "BBB", "Volume": 50, "Close": 10.0}, {"ticker": "BBB", "Volume": 50, "Close": 11.0},
        {"ticker": "CCC", "Volume": 50, "Close": 10.0}, {"ticker": "CCC", "Volume": 50, "Close": NAN},
    ]))
    got = {r.ticker: r for r in keep_best_bar(bars).collect()}
    assert got["AAA"].Volume == 200
    assert got["BBB"].Close == 11.0
    assert math.isnan(got["CCC"].Close)


def _random_bars(spark, seed, n=60):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append({
            "ticker": rnd.choice(["A", "B"]),
            "Date": date(2024, 1, rnd.randint(1, 5)),
            "Volume": rnd.choice([None, 1, 2, 3]),
            "Close": rnd.choice([None, 1.0, 2.0, NAN]),
            "High": rnd.choice([None, 2.5]),
            "Low": rnd.choice([None, 0.5]),
            "Open": rnd.choice([None, 1.5]),
            "sector": rnd.choice([None, "X", "Y"]),
        })
    return rows


def _canon(rows):
    return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rows)


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_dedup_is_order_independent_and_idempotent(spark, seed):
    rows = _random_bars(spark, seed)
    forward = keep_best_bar(enforce_types(raw_frame(spark, rows))).collect()
    backward = keep_best_bar(enforce_types(raw_frame(spark, list(reversed(rows))))).collect()
    assert _canon(forward) == _canon(backward)
    twice = keep_best_bar(keep_best_bar(enforce_types(raw_frame(spark, rows)))).collect()
    assert _canon(twice) == _canon(forward)
    assert len({(r.ticker, r.Date) for r in forward}) == len(forward)


def test_empty_input_gives_ten_rows(spark):
    empty = enforce_types(spark.createDataFrame([], RAW_SCHEMA))
    report = {r.check_name: r for r in quality_report(empty, as_of=AS_OF).collect()}
    assert list(report) == list(CHECK_NAMES)
    failed = {name for name, r in report.items() if not r.passed}
    assert failed == {"row_count", "null_close", "null_volume", "date_range"}
    assert all(r.all_passed is False for r in report.values())
    assert dedup_stats(empty).collect()[0].asDict() == {"rows_before": 0, "rows_after": 0, "rows_removed": 0}


def _bars(n, **override):
    return [dict({"Date": date(2024, 1, 1), "Close": 10.0, "Volume": 5, "High": 11.0, "Low": 9.0}, **override)
            for _ in range(n)]


def test_null_close_rate_limits(spark):
    one = enforce_types(raw_frame(spark, _bars(99) + _bars(1, Close=None)))
    two = enforce_types(raw_frame(spark, _bars(98) + _bars(2, Close=None)))
    assert single_check(one, "null_close", as_of=AS_OF).collect()[0].passed
    assert not single_check(two, "null_close", as_of=AS_OF).collect()[0].passed


def test_min_rows_per_ticker_boundary(spark):
    ok = enforce_types(raw_frame(spark, _bars(200)))
    thin = enforce_types(raw_frame(spark, _bars(199)))
    assert single_check(ok, "min_rows_per_ticker", as_of=AS_OF).collect()[0].passed
    assert not single_check(thin, "min_rows_per_ticker", as_of=AS_OF).collect()[0].passed


def test_price_bounds_fail(spark):
    for close in (0.001, 5000.0, NAN):
        bars = enforce_types(raw_frame(spark, _bars(1, Close=close, High=None, Low=None)))
        row = single_check(bars, "price_range", as_of=AS_OF).collect()[0]
        assert not row.passed and row.observed == 1.0


def test_high_gte_close_fails_only_unrepaired(spark):
    unrepaired = raw_frame(spark, _bars(1, High=9.0, Close=10.0)).withColumn("Date", F.to_date("Date"))
    assert not single_check(unrepaired, "high_gte_close", as_of=AS_OF).collect()[0].passed
    assert single_check(enforce_types(raw_frame(spark, _bars(1, High=9.0, Close=10.0))), "high_gte_close",
                        as_of=AS_OF).collect()[0].passed


def test_violation_rules_in_order(spark):
    bars = enforce_types(raw_frame(spark, _bars(1, Close=None, Volume=-1, Date=date(2019, 5, 1), High=1.0, Low=2.0)))
    row = violation_rows(bars, as_of=AS_OF).collect()[0]
    assert row.violations == ["null_close", "high_gte_low", "date_range", "volume_positive"]
