"""Profiles and monthly figures on small series with values worked out by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators.analytics import monthly_bars, peer_tickers, range_profile, ticker_risk
from barlake.operators.correlation import most_correlated
from barlake.plans.run_report import run_report
from barlake.plans.silver import silver_rows
from barlake.plans.staging import staging_rows
from barlake.sources.layers import read_raw
from tests.bars import bronze_frame, raw_frame


def test_range_profile_counts_and_quartiles(spark):
    bars = bronze_frame(spark, [10.0, 10.0, 10.0, 10.0, None, 0.0]).withColumn("High", F.col("Close") + F.dayofmonth("Date") - 1)
    row = range_profile(bars).first()
    assert (row.rows, row.ranges, row.zero_range, row.high_at_close, row.low_at_close) == (6, 4, 1, 1, 4)
    assert (row.min_range, row.q25, row["median"], row.q75, row.max_range) == pytest.approx((0, 0, 0.1, 0.2, 0.3))


def test_worst_fall_and_market_moves(spark):
    bars = bronze_frame(spark, [10.0, 20.0, 20.0, 5.0, None, 5.0, 30.0]).unionAll(bronze_frame(spark, [None], ticker="BBB"))
    rows = {r.ticker: r for r in ticker_risk(silver_rows(bars)).collect()}
    assert rows["AAA"].max_drawdown == -0.75
    assert (rows["AAA"].peak_date, rows["AAA"].trough_date) == (date(2024, 1, 2), date(2024, 1, 4))
    # The only ticker with returns is the market.
    assert (rows["AAA"].beta, rows["AAA"].correlation) == pytest.approx((1, 1))
    assert tuple(rows["BBB"])[1:] == (0, None, None, None, None, None)


def test_monthly_bars_skip_missing_prices(spark):
    bars = bronze_frame(spark, [None, 10.0, 12.0, None, 18.0], start=date(2024, 1, 29), sector=None)
    january, february = monthly_bars(staging_rows(silver_rows(bars))).orderBy("month").collect()
    assert (january.trading_days, january.open_price, january.close_price, january.volume, january.monthly_return) == (3, 10, 12, 300, None)
    assert (february.month, february.open_price, february.close_price) == (date(2024, 2, 1), 18, 18)
    assert february.monthly_return == february.sector_return == 0.5


def test_run_report_adds_up(spark, scratch):
    days = [date(2024, 1, d) for d in (2, 3, 3)]
    raw = raw_frame(spark, [{"Date": d, "High": 2.0, "Low": 1.0, "Close": 1.5, "Volume": 5, "ticker": t} for d in days for t in ("AAA", " AAA", "B")])
    raw.write.parquet(f"{scratch}/raw")
    rows = {r.job: tuple(r)[1:] for r in run_report(spark, f"{scratch}/raw", f"{scratch}/lake", as_of=date(2024, 2, 1)).collect()}
    assert rows == {"bronze": (9, 3, 5, ["min_rows_per_ticker"], 4, 2, 2), "silver": (4, 2, 0, None, 4, 2, 2)}


def test_smaller_stored_type_fails_the_raw_read(spark, scratch):
    raw_frame(spark, [{"Volume": 5}]).withColumn("Volume", F.col("Volume").cast("int")).write.parquet(f"{scratch}/narrow")
    with pytest.raises(TypeError, match="Volume is int"):
        read_raw(spark, f"{scratch}/narrow")


def test_most_correlated_series_of_all_blocks(spark):
    rng, days = np.random.default_rng(3), 700
    series = {name: rng.normal(size=days).cumsum() for name in "ABCDEF"}
    series |= {"A2": series["A"], "A3": series["A"], "flat": np.full(days, 0.1)}
    missing = {name: rng.random(days) < 0.3 for name in series}
    missing["A2"] = missing["A3"] = missing["A"]
    rows = [(n, date(2024, 1, 1) + timedelta(i), float(v)) for n, s in series.items() for i, v in enumerate(s) if not missing[n][i]]
    bars = spark.createDataFrame(rows, "name string, day date, value double")
    found = most_correlated(bars, "name", "day", F.col("value"), k=4, min_common=300, block=2)
    result = {}
    for r in found.orderBy("name", "rank").collect():
        result.setdefault(r.name, []).append((r.other, r.correlation, r.common))

    def expected(a):
        for b in set(series) - {a, "flat"}:
            both = ~missing[a] & ~missing[b]
            yield -round(np.corrcoef(series[a][both], series[b][both])[0, 1], 12), b, both.sum()

    assert set(result) == set(series) - {"flat"}
    for name, others in result.items():
        best = sorted(expected(name))[:4]
        assert [(o, n) for o, _, n in others] == [(b, n) for _, b, n in best]
        assert [c for _, c, _ in others] == pytest.approx([-c for c, _, _ in best], abs=1e-9)


def test_pairs_of_series_are_not_joined_by_day(spark):
    bars = bronze_frame(spark, [10.0, 11.0, 12.0]).unionAll(bronze_frame(spark, [5.0, 6.0, 5.0], ticker="BBB"))
    plan = peer_tickers(silver_rows(bars))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
