"""Long/short scenarios agree with the single report and with the plain long band."""

import pytest

from rankfolio.operators import metrics
from rankfolio.plans import reports
from rankfolio.plans.notebook import backtest

STATS = ["n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown", "n_aligned", "beta",
         "correlation", "strategy_ann", "benchmark_ann", "alpha", "tracking_error", "information_ratio"]


@pytest.fixture(scope="module")
def scenarios(spark, sf01):
    return {(r.benchmark, r.short_weight): r for r in reports.long_short_scenarios(spark, sf01).collect()}


def _close(a, b):
    return (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_index_scenario_equals_the_report(spark, sf01, scratch, scenarios):
    report = reports.long_short_report(spark, sf01, scratch).collect()[0]
    row = scenarios[("VW_ALL", -1.0)]
    for c in STATS:
        assert _close(row[c], report[c]), c


def test_zero_short_equals_the_long_band(spark, sf01, scenarios):
    bt = backtest(spark, sf01, reports.LONG_SHORT_PARAMS)
    long_only = bt.performance(bands=[(90, 100)])
    stats = metrics.absolute_statistics(long_only, ["lo", "hi"]).collect()[0]
    row = scenarios[("ZMK", 0.0)]
    for c in ["n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown"]:
        assert _close(row[c], stats[c]), c


def test_scenarios_differ_by_short_weight(scenarios):
    assert len(scenarios) == 4
    assert scenarios[("ZMK", -1.0)].annual_volatility != scenarios[("ZMK", -0.2)].annual_volatility
    weights = sorted(k[1] for k in scenarios)
    assert weights == [-1.0, -1.0, -0.2, 0.0]
