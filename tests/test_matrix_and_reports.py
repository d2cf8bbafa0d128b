"""The return matrix, the reports over whole backtests, and plans that must not sort or shuffle whole rows."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankfolio.operators.dedupe import first_per_key
from rankfolio.plans import band_reports, module, profile, reports, return_matrix
from rankfolio.snapshots import StoredTable

#: Made-up tickers, more than one block of them, some alike but for case or white space.
TICKERS = ["b", "B", " b", "b c", "é", "😀", "￿", "NA", "a.1", *[f"t{i}" for i in range(130)]]


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(t, dt.datetime(2020, 1, d), None if i % 11 == d else i + d / 10.0)
            for i, t in enumerate(TICKERS) for d in (1, 2, 3) if i % 3 or d == 2]
    returns = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, daily_return double")
    return rows, return_matrix.numbered_cells(returns, "daily_return")


def test_matrix_has_a_place_for_every_ticker(cells):
    rows, numbered = cells
    order = sorted(TICKERS)
    want = {}
    for t, date, value in rows:
        want.setdefault(date, [None] * len(order))[order.index(t)] = value
    got = return_matrix.matrix_rows(numbered).collect()
    assert {r.date: r.ticker_values for r in got} == want
    assert all(r.n_values == sum(v is not None for v in want[r.date]) for r in got)


def test_export_names_every_column(spark, cells, scratch):
    rows, numbered = cells
    folders = return_matrix.export_named_columns(numbered, f"{scratch}/export", width=50)
    assert len(folders) == 3
    found = {}
    for folder in folders:
        version = StoredTable(spark, folder).current()
        table = pd.read_parquet(f"{folder}/_snapshots/{version.folders[0]}")
        assert len(table) == 3
        for name in table.columns.drop("date"):
            found |= {(name, d.to_pydatetime()): v for d, v in zip(table["date"], table[name]) if not math.isnan(v)}
    assert found == {(t, d): v for t, d, v in rows if v is not None}


def test_module_report_summarises_each_backtest(spark, sf001):
    report = {(r.backtest, r.lo): r for r in module.module_backtest_report(spark, sf001).collect()}
    assert len(report) == 30
    runs = {"monthly": (module.portfolio_log_performance_b, 12), "weekly": (module.weekly_band_sweep, 52),
            "reversal": (module.reversal_backtest, 12)}
    for name, (run, per_year) in runs.items():
        for lo, rows in run(spark, sf001).toPandas().groupby("lo"):
            r, log = report[name, lo], rows["portfolio_log_return"]
            assert r.n_periods == len(rows) and r.mean_log_return == pytest.approx(log.mean())
            assert r.stddev_log_return == pytest.approx(log.std())
            assert r.sharpe == pytest.approx(log.mean() / log.std() * per_year ** 0.5 if log.std() else 0)
            assert r.final_index_level == pytest.approx(100 * math.exp(log.sum()))


def test_long_short_months_agree_with_the_report(spark, sf01):
    months = band_reports.long_short_risk_report(spark, sf01).toPandas().sort_values("month")
    report = reports.long_short_report(spark, sf01).first()
    assert len(months) == report.n_periods and months["drawdown"].min() == pytest.approx(report.max_drawdown)
    r, b = months["portfolio_simple_return"], months["benchmark_return"]
    assert months["wealth"].tolist() == pytest.approx((1 + r).cumprod().tolist())
    assert months["rolling_volatility"].tolist() == pytest.approx((r.rolling(12).std() * 12 ** 0.5).tolist(), nan_ok=True)
    assert months["benchmark_index"].tolist() == pytest.approx((100 * (1 + b).cumprod()).tolist())
    assert months["rolling_correlation"].tolist() == pytest.approx(r.rolling(12).corr(b).tolist(), nan_ok=True)


def test_first_rows_are_picked_without_sorting(spark):
    rows = [("a", dt.datetime(2020, 1, 2), 1, 5.0), ("a", dt.datetime(2020, 1, 1), 2, None), ("a", dt.datetime(2020, 1, 1), 3, 7.0),
            ("b", None, 9, 1.0), ("b", dt.datetime(1960, 1, 1), -2, 2.0), ("c", dt.datetime(2020, 1, 1), None, 3.0),
            ("c", dt.datetime(2020, 1, 1), -2**31, 4.0)]
    picked = first_per_key(spark.createDataFrame(rows, "k string, at timestamp_ntz, chunk int, v double"), ["k"], ["at", "chunk"])
    assert sorted((r.k, r.chunk, r.v) for r in picked.collect()) == [("a", 2, None), ("b", 9, 1.0), ("c", None, 3.0)]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_rows_that_differ_in_what_is_missing_are_distinct(spark):
    table = spark.createDataFrame([(1, None), (None, 1), (1, None), (None, None)], "a int, b int")
    assert table.select(*profile.fingerprint(["a", "b"])).distinct().count() == 3
