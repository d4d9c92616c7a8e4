"""Versions, revisions and rebased prices of repeatedly delivered bars. The deliveries are made up for the tests."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from barlake.operators.calendar import session_gaps, trading_calendar
from barlake.operators.deliveries import feed_bars, rebased_bars
from barlake.operators.ingest import flatten_provider_frame
from barlake.operators.signals import signal_backtest
from barlake.plans.coverage import build_coverage, extend_coverage, rolling_coverage
from barlake.plans.revisions import restate_revised_bars
from barlake.plans.silver import silver_rows
from barlake.plans.versions import build_history, extend_history, known_at, read_history
from barlake.schema import BAR_VALUE_COLUMNS, BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA
from barlake.sources.layers import read_layer, write_layer
from barlake.sources.tables import BarTables
from tests.reference import data_folder


def fetched(day):
    return datetime(2026, 3, day, tzinfo=timezone.utc)


def feed(spark, rows):
    """Rows of (symbol, day of January, Close, run), each fetched on the run's day of March."""
    full = [(s, datetime(2026, 1, d), c, c, c, c, 10, run, fetched(run)) for s, d, c, run in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_history_extended_run_by_run_equals_a_full_build(spark, scratch):
    deliveries = BarTables(spark, data_folder("sf0.001")).feed
    times = [r.t for r in deliveries.select(F.date_trunc("month", "fetched_at").alias("t")).distinct().orderBy("t").collect()]
    cuts = [times[len(times) // 2], times[-2]]
    build_history(spark, deliveries.where(F.col("fetched_at") < cuts[0]), f"{scratch}/steps")
    extend_history(spark, deliveries.where((F.col("fetched_at") >= cuts[0]) & (F.col("fetched_at") < cuts[1])), f"{scratch}/steps")
    extend_history(spark, deliveries.where(F.col("fetched_at") >= cuts[1]), f"{scratch}/steps")
    whole = build_history(spark, deliveries, f"{scratch}/whole")
    assert same(read_history(spark, f"{scratch}/steps"), whole)
    assert same(extend_history(spark, deliveries.where(F.col("fetched_at") >= cuts[1]), f"{scratch}/steps"), whole)


def test_values_that_return_are_a_new_version(spark, scratch):
    nan = float("nan")
    rows = [("A.AX", 5, 1.0, 1), ("A.AX", 5, 2.0, 2), ("A.AX", 5, 1.0, 3), ("A.AX", 5, 1.0, 4), ("B", 5, nan, 1), ("B", 5, nan, 2), ("B", 5, None, 3), ("B", 5, None, 4)]
    history = build_history(spark, feed(spark, rows), f"{scratch}/history")
    found = {(r.ticker, r.version): (r.Close, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()}
    assert str(found.pop(("B", 1))) == "(nan, 1, 3)"
    assert found == {("A", 1): (1.0, 1, 2), ("A", 2): (2.0, 2, 3), ("A", 3): (1.0, 3, None), ("B", 2): (None, 3, None)}
    assert {(r.ticker, r.Close) for r in known_at(history, fetched(2)).where("ticker = 'A'").collect()} == {("A", 2.0)}


def test_prices_are_rebased_by_the_median_step(spark):
    rows = [("A", d, 100.0 + d, 1) for d in range(1, 6)]
    rows += [("A", d, (100.0 + d) * f, 2) for d, f in ((3, 0.5), (4, 0.5), (5, 0.9))] + [("A", 6, 7.0, 2)]
    rows += [("A", 8, 3.0, 3), ("B", 1, 0.0, 1), ("B", 1, None, 2)]
    found = {(r.ticker, r.Date.day): (r.Close, r.run_id, r.factor) for r in rebased_bars(feed_bars(feed(spark, rows))).collect()}
    # Runs 2 and 3 share no day, so the step between them is 1.
    assert found[("A", 1)] == (50.5, 1, 0.5) and found[("A", 4)] == (52.0, 2, 1.0)
    assert found[("A", 8)] == (3.0, 3, 1.0) and found[("B", 1)] == (None, 2, 1.0) and len(found) == 8


def test_revisions_change_only_the_rows_they_reach(spark, scratch):
    t = BarTables(spark, data_folder("sf0.001"))
    before = silver_rows(t.bronze)
    write_layer(t.bronze, f"{scratch}/bronze")
    write_layer(before, f"{scratch}/silver")
    ticker, day = t.bronze.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first().ticker, date(2025, 3, 3)
    bar = t.bronze.where((F.col("ticker") == ticker) & (F.col("Date") >= F.lit(day))).orderBy("Date").first()
    revised = [(f"{ticker}.AX", datetime.combine(bar.Date, datetime.min.time()), 9.0, 9.0, 9.0, c, 5, run, fetched(run)) for c, run in ((8.0, 1), (9.0, 2))]
    deliveries = spark.createDataFrame(revised, FEED_SCHEMA)

    restated = restate_revised_bars(spark, deliveries, f"{scratch}/bronze", f"{scratch}/silver")
    reached = before.where((F.col("ticker") == ticker) & (F.col("Date") >= F.lit(bar.Date))).orderBy("Date").limit(50)
    assert same(restated.select("ticker", "Date"), reached.select("ticker", "Date"))
    for _ in range(2):
        bronze, silver = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA), read_layer(spark, f"{scratch}/silver", SILVER_SCHEMA)
        assert [tuple(r) for r in bronze.exceptAll(t.bronze).select(*BAR_VALUE_COLUMNS).collect()] == [(9.0, 9.0, 9.0, 9.0, 5)]
        assert same(silver, silver_rows(bronze))
        assert same(restate_revised_bars(spark, deliveries, f"{scratch}/bronze", f"{scratch}/silver"), restated)


def test_backtest_always_has_seven_signals(spark):
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    found = signal_backtest(silver).collect()
    assert len(found) == 7 and all((r.events, r.completed, r.mean_return, r.win_rate) == (0, 0, None, None) for r in found)


def test_holidays_are_no_sessions(spark):
    days = [5, 6, 8, 9, 12]
    bars = [(t, date(2026, 1, d)) for t in "ABC" for d in days if (t, d) not in (("A", 6), ("A", 8))] + [("B", date(2026, 1, 10)), ("B", date(2026, 1, 5))]
    bars = spark.createDataFrame(bars, "ticker string, Date date")
    calendar = trading_calendar(bars)
    found = {r.Date.day: r for r in calendar.collect()}
    assert sorted(d for d in found if found[d].session) == days and len(found) == 8
    assert (found[7].session_number, found[7].previous_session.day, found[7].next_session.day) == (2, 6, 8)
    assert {(r.ticker, r.missing_sessions, r.longest_gap) for r in session_gaps(bars, calendar).collect()} == {("A", 2, 2), ("B", 0, 0), ("C", 0, 0)}
    assert trading_calendar(bars.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [0, 3])
def test_frames_of_all_symbols_flatten_by_one_expression(spark, rows):
    flat = feed(spark, [(f"S{k}.AX", 5, None if k else 2.5, 1) for k in range(rows)])
    frames = flat.select("Date", *(F.create_map("symbol", c).alias(c) for c in BAR_VALUE_COLUMNS))
    assert same(flatten_provider_frame(frames), flat.select("symbol", "Date", *BAR_VALUE_COLUMNS))


def test_tickers_of_any_range_come_from_daily_summaries(spark, scratch):
    deliveries = BarTables(spark, data_folder("odd")).feed
    bars = {(r.d, r.t) for r in deliveries.select(F.to_date("Date").alias("d"), F.trim(F.replace("symbol", F.lit(".AX"), F.lit(""))).alias("t")).distinct().collect()}
    by_day = {}
    for day, ticker in bars:
        by_day.setdefault(day.toordinal(), set()).add(ticker)
    found = {r.Date.toordinal(): r for r in rolling_coverage(build_coverage(spark, deliveries, f"{scratch}/days")).collect()}
    assert found.keys() == by_day.keys()
    for day, row in found.items():
        for window in (1, 30, 365):
            exact = len(set().union(*(by_day.get(d, ()) for d in range(day - window + 1, day + 1))))
            assert abs(row[f"tickers_{window}d"] - exact) <= (0.05 * exact if exact >= 20 else 0)
    late, early = deliveries.where("run_id % 3 = 0"), deliveries.where("run_id % 3 != 0")
    build_coverage(spark, late, f"{scratch}/steps")
    for part in (early, late):
        extended = extend_coverage(spark, part, f"{scratch}/steps")
    assert {r.Date.toordinal(): r for r in rolling_coverage(extended).collect()} == found
