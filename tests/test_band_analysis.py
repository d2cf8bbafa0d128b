"""Holdings, turnover, later returns and sensitivities of bands, computed by hand on made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rankfolio.functions.periods import DAILY
from rankfolio.operators import band_analysis
from rankfolio.operators.asof import latest_on_or_before
from rankfolio.plans.module import ModuleParams, TradingDayBacktest

JAN, FEB, APR = dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 4, 30)


def test_latest_record_counts_as_a_whole(spark):
    rows = spark.createDataFrame([(1, JAN, "a"), (1, FEB, "b"), (2, JAN, "c"), (1, FEB, "twin")],
                                 "asset_id long, month date, note string")
    history = spark.createDataFrame(
        [(1, dt.date(2020, 1, 31), 5.0), (1, dt.date(2020, 2, 10), None), (1, APR, 9.0), (2, FEB, 7.0)],
        "asset_id long, since date, ratio double")
    got = {r.note: r.ratio for r in latest_on_or_before(rows, history, "asset_id", "month", "since", ["ratio"]).collect()}
    assert got == {"a": 5.0, "b": None, "twin": None, "c": None}


def test_weights_follow_capitalisation(spark):
    members = spark.createDataFrame([(0.0, 10.0, JAN, 1, 30.0), (0.0, 10.0, JAN, 2, 10.0), (0.0, 10.0, JAN, 3, None),
                                     (0.0, 10.0, FEB, 3, None)],
                                    "lo double, hi double, month date, asset_id long, market_cap double")
    got = {(r.month, r.asset_id): r.weight for r in band_analysis.capitalisation_weights(members).collect()}
    assert got == {(JAN, 1): 0.75, (JAN, 2): 0.25}


def test_turnover_between_formation_months(spark):
    weights = spark.createDataFrame(
        [(0.0, 10.0, JAN, 1, 0.5), (0.0, 10.0, JAN, 2, 0.5), (0.0, 10.0, FEB, 2, 1.0), (90.0, 100.0, FEB, 9, 1.0)],
        "lo double, hi double, month date, asset_id long, weight double")
    formation = spark.createDataFrame([(JAN,), (FEB,), (APR,)], "month date")
    got = {(r.lo, r.month): (r.previous_month, r.turnover, r.n_bought, r.n_sold, r.n_kept)
           for r in band_analysis.turnover(weights, formation).collect()}
    assert got == {(0.0, FEB): (JAN, 0.5, 0, 1, 1), (0.0, APR): (FEB, 0.5, 0, 1, 0),
                   (90.0, FEB): (JAN, 0.5, 1, 0, 0), (90.0, APR): (FEB, 0.5, 0, 1, 0)}


def test_forward_returns_count_missing_months_as_zero(spark):
    up = math.log(1.1)
    panel = spark.createDataFrame([(1, 1, 0.0), (1, 2, up), (1, 4, up), (2, 1, 0.0), (2, 4, None)],
                                  "asset_id long, m int, log_return double")
    members = spark.createDataFrame([(0.0, 10.0, 1, 1), (0.0, 10.0, 2, 1), (0.0, 10.0, 1, 2)],
                                    "lo double, hi double, m int, asset_id long")
    got = {r.horizon: r for r in band_analysis.forward_returns(members, panel, 4).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].n_formations, got[2].n_formations, got[3].n_formations) == (2, 2, 1)
    assert got[1].mean_return == pytest.approx((0.05 + 0.0) / 2)
    assert got[2].mean_return == pytest.approx((0.05 + 0.1) / 2)
    assert got[3].mean_return == pytest.approx(0.21 / 2) and got[3].stddev_return is None


def test_distribution_interpolates_and_keeps_empty_groups(spark):
    members = spark.createDataFrame([(0.0, 10.0, JAN, v, None) for v in (1.0, 2.0, 3.0, 10.0, None)],
                                    "lo double, hi double, month date, roe double, pe double")
    got = {r.measure: r for r in band_analysis.distributions(members, ["roe", "pe"]).collect()}
    roe, pe = got["roe"], got["pe"]
    assert (roe.n_members, roe.n_values, roe.min_value, roe.max_value) == (5, 4, 1.0, 10.0)
    assert (roe.p25, roe.median, roe.p75, roe.mean_value) == pytest.approx((1.75, 2.5, 4.75, 4.0))
    assert (pe.n_members, pe.n_values, pe.median, pe.mean_value) == (5, 0, None, None)


def test_sensitivity_compounds_over_the_months_between_values(spark):
    perf = spark.createDataFrame(
        [(0.0, 10.0, dt.date(2020, m, 28), r) for m, r in ((2, 0.1), (3, 0.1), (4, -0.5), (5, 0.2))],
        "lo double, hi double, month date, portfolio_simple_return double")
    # series A skips February; B grows steadily; C starts before the band does
    seen = [("A", 1, 10.0), ("A", 3, 12.0), ("A", 4, 11.0), ("B", 2, 0.1), ("B", 3, 0.2), ("B", 4, 0.3), ("B", 5, 0.4),
            ("C", 1, 1.0), ("C", 2, 2.0)]
    obs = spark.createDataFrame([(s, s.lower(), dt.datetime(2020, m, 15), v) for s, m, v in seen],
                                "series_id string, series_name string, date timestamp_ntz, value double")
    got = {r.series_id: r for r in band_analysis.series_sensitivity(perf, obs).collect()}
    assert sorted(got) == ["A", "B"]
    assert got["A"].n_pairs == 2 and got["A"].correlation == pytest.approx(1.0)
    assert got["A"].slope == pytest.approx((0.21 + 0.5) / 3)
    assert got["B"].n_pairs == 3 and got["B"].correlation is None and got["B"].slope is None


def test_daily_rebalancing_counts_in_trading_days(spark):
    # three trading days around a weekend; ticker B has no return on the second one
    days = [dt.datetime(2024, 1, d, 14, 30) for d in (4, 5, 8, 9)]
    rows = [("A", d, r) for d, r in zip(days, (0.01, 0.02, 0.03, 0.04))] + [
        ("B", d, r) for d, r in zip(days, (0.05, None, 0.01, 0.02))]
    daily = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, log_return double")
    bt = TradingDayBacktest(daily, ModuleParams(window=2, bands=((0.0, 100.0),), freq=DAILY))
    signal = {(r.ticker, r.day.day): r.signal for r in bt.panel.where(F.col("signal").isNotNull()).collect()}
    assert signal == pytest.approx({("A", 5): 0.01, ("A", 8): 0.02, ("A", 9): 0.03, ("B", 9): 0.01})
    perf = {r.day.day: r.portfolio_log_return for r in bt.signal_performance().collect()}
    assert perf == pytest.approx({4: 0.0, 5: 0.0, 8: 0.03, 9: 0.04})
