"""Exact indicator values on small series, and the laws the indicators obey."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.operators.indicators import add_indicators, with_gain_loss, with_rolling_stddev
from tests.bars import bronze_frame


def _series(spark, closes, **kw):
    rows = add_indicators(bronze_frame(spark, closes, **kw)).orderBy("Date").collect()
    return rows


def test_five_row_series(spark):
    rows = _series(spark, [10.0, 11.0, 10.5, 10.5, 12.0])
    expected = [
        (None, 10.0, None, None, None, 100.0, None),
        (0.09531, 10.5, 11.9142, 9.0858, 2.8284, 100.0, None),
        (-0.04652, 10.5, 11.5, 9.5, 2.0, 66.67, 1.592),
        (0.0, 10.5, 11.3165, 9.6835, 1.633, 66.67, 1.1477),
        (0.133531, 10.8, 12.3166, 9.2834, 3.0332, 83.33, 1.3208),
    ]
    for row, (ret, sma, up, lo, width, rsi, vol) in zip(rows, expected):
        got = (row.log_return, row.sma_20, row.bb_upper, row.bb_lower, row.bb_width, row.rsi_14, row.volatility_30d)
        for g, e in zip(got, (ret, sma, up, lo, width, rsi, vol)):
            if e is None:
                assert g is None
            else:
                assert g == pytest.approx(e, abs=1e-6 if e == ret else 1e-4)
        assert row.sma_50 == row.sma_20


def test_sixty_rows_last_values(spark):
    last = _series(spark, [float(i) for i in range(1, 61)])[-1]
    assert last.log_return == pytest.approx(0.016807, abs=1e-6)
    assert last.sma_20 == 50.5
    assert last.sma_50 == 35.5
    assert last.bb_upper == pytest.approx(62.3322, abs=1e-4)
    assert last.bb_lower == pytest.approx(38.6678, abs=1e-4)
    assert last.bb_width == pytest.approx(23.6643, abs=1e-4)
    assert last.rsi_14 == 100.0
    assert last.volatility_30d == pytest.approx(0.0752, abs=1e-4)


def test_null_close_takes_a_slot_but_not_a_share(spark):
    rows = _series(spark, [10.0, None, 12.0])
    assert [r.sma_20 for r in rows] == [10.0, 10.0, 11.0]
    assert [r.log_return for r in rows] == [None, None, None]


def test_zero_previous_close_gives_null_not_error(spark):
    rows = _series(spark, [10.0, 0.0, 5.0])
    assert [r.log_return for r in rows] == [None, None, None]


def test_flat_series(spark):
    rows = _series(spark, [7.0] * 6)
    assert all(r.rsi_14 == 100.0 for r in rows)
    assert rows[0].bb_width is None and all(r.bb_width == 0.0 for r in rows[1:])
    assert rows[1].volatility_30d is None and all(r.volatility_30d == 0.0 for r in rows[2:])


def test_falling_series(spark):
    rows = _series(spark, [10.0, 9.0, 8.0, 7.0])
    assert rows[0].rsi_14 == 100.0
    assert all(r.rsi_14 == 0.0 for r in rows[1:])


def test_gain_loss_split(spark):
    rows = with_gain_loss(bronze_frame(spark, [10.0, 12.0, 11.0, None, 11.0])).orderBy("Date").collect()
    assert [(r.change, r.gain, r.loss) for r in rows] == [
        (None, 0.0, 0.0), (2.0, 2.0, 0.0), (-1.0, 0.0, 1.0), (None, 0.0, 0.0), (None, 0.0, 0.0)
    ]


def test_rolling_stddev_sample(spark):
    rows = with_rolling_stddev(bronze_frame(spark, [1.0, 2.0, 3.0])).orderBy("Date").collect()
    assert rows[0].stddev_20 is None
    assert rows[1].stddev_20 == pytest.approx(math.sqrt(0.5))
    assert rows[2].stddev_20 == pytest.approx(1.0)


def test_tickers_never_affect_each_other(spark):
    a = bronze_frame(spark, [10.0, 11.0, 12.0, 11.5], ticker="AAA")
    b = bronze_frame(spark, [50.0, 40.0, 45.0], ticker="BBB")
    together = {(r.ticker, r.Date): r for r in add_indicators(a.unionByName(b)).collect()}
    alone = {(r.ticker, r.Date): r for r in add_indicators(a).collect()}
    for k, r in alone.items():
        assert together[k] == r


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=1.0, max_value=1000.0, allow_nan=False), min_size=2, max_size=70))
def test_laws_on_random_series(spark, closes):
    rows = add_indicators(bronze_frame(spark, closes), rounded=False).orderBy("Date").collect()
    for r in rows:
        assert 0.0 <= r.rsi_14 <= 100.0
        if r.bb_upper is not None:
            assert r.bb_lower <= r.sma_20 + 1e-9 and r.sma_20 <= r.bb_upper + 1e-9
    prefix = add_indicators(bronze_frame(spark, closes[:-1]), rounded=False).orderBy("Date").collect()
    assert prefix == rows[:-1]


def test_rows_without_a_date_survive(spark):
    bars = bronze_frame(spark, [10.0, 11.0, 12.0])
    undated = bars.limit(1).withColumn("Date", F.lit(None).cast("date"))
    assert add_indicators(bars.unionByName(undated)).count() == 4


def test_weekdays_between(spark):
    from datetime import date as d

    from pyspark.sql import functions as F

    from barlake.operators.calendar import weekdays_between

    pairs = [(d(2024, 1, 5), d(2024, 1, 8), 0), (d(2024, 1, 8), d(2024, 1, 10), 1), (d(2024, 1, 1), d(2024, 1, 15), 9),
             (d(2024, 1, 6), d(2024, 1, 7), 0), (d(2024, 1, 10), d(2024, 1, 8), 0), (d(1969, 12, 29), d(1970, 1, 9), 8)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a date, b date")
    got = [r.n for r in df.select(weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    assert got == [n for _, _, n in pairs]


def test_single_indicator_helpers_equal_the_combined_pass(spark):
    from barlake.operators.indicators import with_bollinger_bands, with_log_return, with_rsi, with_sma, with_volatility

    bars = bronze_frame(spark, [10.0 + (i * 7 % 13) * 0.25 for i in range(75)], ticker="A").unionByName(
        bronze_frame(spark, [3.0, None, 4.0, 0.0, 5.0] * 6, ticker="B"))
    combined = {(r.ticker, r.Date): r for r in add_indicators(bars).collect()}
    staged = with_volatility(with_rsi(with_bollinger_bands(with_sma(with_sma(with_log_return(bars), 20), 50))))
    for r in staged.collect():
        c = combined[(r.ticker, r.Date)]
        for name in ("log_return", "sma_20", "sma_50", "bb_upper", "bb_lower", "bb_width", "rsi_14", "volatility_30d"):
            assert getattr(r, name) == getattr(c, name), name


def test_newest_rows_alone_have_the_same_indicators(spark):
    bars = bronze_frame(spark, [10.0 + (i * 7 % 13) * 0.25 for i in range(75)], ticker="A").unionByName(
        bronze_frame(spark, [3.0, None, 4.0, 0.0, 5.0] * 6, ticker="B")).unionByName(bronze_frame(spark, [2.0], ticker="C"))
    every = sorted(add_indicators(bars).collect(), key=lambda r: r.Date)
    assert {r.ticker: r for r in every} == {r.ticker: r for r in add_indicators(bars, newest_only=True).collect()}
    assert add_indicators(bars, newest_only=True).count() == 3
