"""Signals, price carry-forward, holding shifts and compounding on small hand-made series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rankfolio.operators import metrics
from rankfolio.operators.portfolio import finish_simple, hold_next_formation, simple_return_by_band
from rankfolio.operators.resample import fill_gaps
from rankfolio.operators.signals import carried_forward, current_trend, lagged_trend


def _months(spark):
    return spark.createDataFrame([(1, k, k / 100.0) for k in range(1, 15)], "asset int, m int, r double")


def test_lagged_signal_needs_twelve_prior_returns(spark):
    df = _months(spark).withColumn("s", lagged_trend("asset", "m", "r", 12, 1))
    got = {r.m: r.s for r in df.collect()}
    assert all(got[k] is None for k in range(1, 13))
    assert got[13] == pytest.approx(0.66)
    assert got[14] == pytest.approx(0.77)


def test_current_signal_uses_the_window_ending_now(spark):
    df = _months(spark).withColumn("s", current_trend("asset", "m", "r", 12, 1))
    got = {r.m: r.s for r in df.collect()}
    assert all(got[k] is None for k in range(1, 12))
    assert got[12] == pytest.approx(0.66)
    assert got[13] == pytest.approx(0.77)


def test_missing_month_voids_the_signal(spark):
    rows = [(1, k, 0.01) for k in range(1, 15) if k != 5]
    df = spark.createDataFrame(rows, "asset int, m int, r double")
    got = {r.m: r.s for r in df.withColumn("s", lagged_trend("asset", "m", "r")).collect()}
    assert got[13] is None and got[14] is None


def test_price_carried_two_periods(spark):
    df = spark.createDataFrame([(1, 1, 10.0)], "asset int, m int, p double")
    filled = fill_gaps(df, ["asset"], "m", 1, {}, max_fill=3)
    got = {r.m: r.q for r in filled.withColumn("q", carried_forward("asset", "m", "p", 2)).collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 10.0, 4: None}


def test_fill_gaps_stops_at_next_row_and_at_the_bound(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 3, 3.0), (1, 9, 9.0)], "asset int, m int, v double")
    filled = fill_gaps(df, ["asset"], "m", 1, {}, max_fill=2, stop=F.lit(10))
    got = sorted((r.m, r.v) for r in filled.collect())
    assert got == [(1, 1.0), (2, None), (3, 3.0), (4, None), (5, None), (9, 9.0), (10, None)]


def test_missing_return_adds_zero_without_rescaling(spark):
    held = spark.createDataFrame([(0.0, 10.0, 1, 1, 0.5), (0.0, 10.0, 1, 2, 0.5)],
                                 "lo double, hi double, month int, asset int, weight double")
    rets = spark.createDataFrame([(1, 1, math.log(1.10))], "asset int, month int, log_return double")
    row = simple_return_by_band(held, rets, "asset", "month").collect()[0]
    assert row.portfolio_simple_return == pytest.approx(0.05)
    assert row.num_holdings == 2


def test_penalty_counts_a_missing_return_as_total_loss(spark):
    held = spark.createDataFrame([(0.0, 10.0, 1, 1, 0.5), (0.0, 10.0, 1, 2, 0.5)],
                                 "lo double, hi double, month int, asset int, weight double")
    rets = spark.createDataFrame([(1, 1, math.log(1.10))], "asset int, month int, log_return double")
    row = simple_return_by_band(held, rets, "asset", "month", penalty=True).collect()[0]
    assert row.portfolio_simple_return == pytest.approx(0.05 - 0.5)
    assert row.num_penalties == 1


def test_weights_move_to_the_next_formation_month(spark):
    jan, feb, mar, apr = (dt.date(2020, m, 28) for m in (1, 2, 3, 4))
    w = spark.createDataFrame([(0.0, 10.0, jan, 1, 1.0), (0.0, 10.0, feb, 2, 1.0), (0.0, 10.0, apr, 3, 1.0)],
                              "lo double, hi double, month date, asset int, weight double")
    formation = spark.createDataFrame([(jan,), (feb,), (apr,)], "month date")
    got = sorted((r.month, r.asset, r.formed_month) for r in hold_next_formation(w, formation, "month").collect())
    assert got == [(feb, 1, jan), (apr, 2, feb)]
    assert mar not in {g[0] for g in got}


def test_warmup_trim_and_broken_index(spark):
    rows = [(0.0, 10.0, m, r) for m, r in enumerate([0.0, 0.10, -1.20, 0.10], start=1)]
    perf = spark.createDataFrame(rows, "lo double, hi double, month int, portfolio_simple_return double")
    got = {r.month: r for r in finish_simple(perf, "month").collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].index_level == pytest.approx(110.0)
    assert got[3].index_level is None and got[3].cumulative_log_return is None
    assert got[4].index_level == pytest.approx(121.0)


def test_all_zero_band_is_kept_whole(spark):
    perf = spark.createDataFrame([(0.0, 10.0, m, 0.0) for m in range(1, 4)],
                                 "lo double, hi double, month int, portfolio_simple_return double")
    assert finish_simple(perf, "month").count() == 3


@pytest.mark.parametrize("returns,expected", [([-0.50, 0.10], 0.0), ([0.10, -0.20, 0.05], -0.20)])
def test_max_drawdown_excludes_starting_wealth(spark, returns, expected):
    rows = [(0.0, 10.0, m, r) for m, r in enumerate(returns, start=1)]
    perf = spark.createDataFrame(rows, "lo double, hi double, month int, portfolio_simple_return double")
    stats = metrics.absolute_statistics(perf, ["lo", "hi"]).collect()[0]
    assert stats.max_drawdown == pytest.approx(expected)


def test_drawdown_series_example(spark):
    rows = [(0.0, 10.0, m, r) for m, r in enumerate([0.10, -0.20, 0.05], start=1)]
    perf = spark.createDataFrame(rows, "lo double, hi double, month int, portfolio_simple_return double")
    got = [r.drawdown for r in metrics.drawdown(perf, ["lo", "hi"], "month").orderBy("month").collect()]
    assert got == pytest.approx([0.0, -0.20, -0.16])


def test_negative_wealth_uses_the_product(spark):
    rows = [(0.0, 10.0, m, r) for m, r in enumerate([-1.5, 0.5], start=1)]
    perf = spark.createDataFrame(rows, "lo double, hi double, month int, portfolio_simple_return double")
    got = [r.wealth for r in metrics.drawdown(perf, ["lo", "hi"], "month").orderBy("month").collect()]
    assert got == pytest.approx([-0.5, -0.75])


def test_bar_returns_pad_only_when_asked(spark):
    import datetime as dt

    from rankfolio.plans.module import bar_daily_returns

    # made-up daily bars of one ticker with a missing close in the middle
    rows = [("T", dt.datetime(2024, 1, d, 14, 30), c, "1d", 0, dt.datetime(2024, 2, 1)) for d, c in
            ((2, 10.0), (3, None), (4, 11.0))]
    bars = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, close double, bar_interval string, "
                                       "chunk int, fetched_at timestamp_ntz").withColumn("adj_close", F.col("close"))
    plain = [r.daily_return for r in bar_daily_returns(bars).orderBy("date").collect()]
    padded = [r.daily_return for r in bar_daily_returns(bars, pad=True).orderBy("date").collect()]
    assert plain == [None, None, None]
    assert padded[0] is None and padded[1] == pytest.approx(0.0) and padded[2] == pytest.approx(0.1)
