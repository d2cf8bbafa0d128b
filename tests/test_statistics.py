"""Risk and relative statistics against a direct pandas computation on the same series."""

import math

import numpy as np
import pandas as pd
import pytest
from rankfolio.operators import metrics
from rankfolio.plans import reports

KEY = ["lo", "hi"]


@pytest.fixture(scope="module")
def perf(spark, sf001):
    return reports.portfolio_performance_a(spark, sf001)


@pytest.fixture(scope="module")
def perf_pd(perf):
    return perf.toPandas().sort_values(KEY + ["month"])


def test_absolute_statistics_match_pandas(perf, perf_pd):
    got = metrics.absolute_statistics(perf, KEY).toPandas().set_index(KEY)
    for (lo, hi), g in perf_pd.groupby(KEY):
        r = g["portfolio_simple_return"].astype(float)
        growth = float(np.prod(1 + r))
        ann = growth ** (12 / len(r)) - 1 if growth >= 0 else None
        vol = r.std() * math.sqrt(12)
        wealth = (1 + r).cumprod()
        mdd = (wealth / wealth.cummax() - 1).min()
        row = got.loc[(lo, hi)]
        assert row.n_periods == len(r)
        assert row.annual_volatility == pytest.approx(vol, rel=1e-9, abs=1e-12)
        assert row.max_drawdown == pytest.approx(mdd, rel=1e-9, abs=1e-12)
        if ann is None:
            assert pd.isna(row.annual_return)
        else:
            assert row.annual_return == pytest.approx(ann, rel=1e-9, abs=1e-12)
            assert row.sharpe == pytest.approx(0.0 if vol == 0 else ann / vol, rel=1e-9, abs=1e-12)


def test_holding_period_statistics_match_pandas(perf, perf_pd):
    got = metrics.holding_period_statistics(perf, KEY).toPandas().set_index(KEY)
    for (lo, hi), g in perf_pd.groupby(KEY):
        lr = g["portfolio_log_return"].dropna()
        row = got.loc[(lo, hi)]
        assert row.mean_log_return == pytest.approx(lr.mean(), rel=1e-9)
        assert row.mean_simple_return == pytest.approx(math.exp(lr.mean()) - 1, rel=1e-9)
        assert row.stddev_log_return == pytest.approx(lr.std(), rel=1e-9)


def test_rolling_volatility_matches_pandas(spark, sf001, perf_pd):
    got = reports.rolling_volatility(spark, sf001).toPandas().set_index(KEY + ["month"])["rolling_volatility"]
    for (lo, hi), g in perf_pd.groupby(KEY):
        want = g["portfolio_simple_return"].rolling(12).std() * math.sqrt(12)
        for month, w in zip(g["month"], want):
            v = got.loc[(lo, hi, month)]
            assert (pd.isna(v) and pd.isna(w)) or v == pytest.approx(w, rel=1e-8, abs=1e-12)


def test_rolling_correlation_matches_pandas(spark, sf001):
    got = reports.rolling_benchmark_correlation(spark, sf001).toPandas()
    al = reports.aligned_benchmark_returns(spark, sf001).toPandas()
    merged = al.merge(got, on=KEY + ["month"]).sort_values(KEY + ["month"])
    for _, g in merged.groupby(KEY):
        want = g["strategy_return"].rolling(12).corr(g["benchmark_return"])
        for v, w in zip(g["rolling_correlation"], want):
            if pd.isna(v):
                assert pd.isna(w) or not np.isfinite(w)
            else:
                assert v == pytest.approx(w, rel=1e-6, abs=1e-9)


def test_benchmark_levels_compound_aligned_months(spark, sf001):
    levels = reports.benchmark_index_levels(spark, sf001).toPandas()
    al = reports.aligned_benchmark_returns(spark, sf001).toPandas()
    merged = al.merge(levels, on=KEY + ["month"]).sort_values(KEY + ["month"])
    for _, g in merged.groupby(KEY):
        want = 100 * np.exp(np.log1p(g["benchmark_return"]).cumsum())
        assert np.allclose(g["bench_index"], want, rtol=1e-9)
