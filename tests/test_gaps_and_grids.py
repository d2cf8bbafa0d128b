"""Missing history, lookback grids and managed exposure against plain Python over the same rows."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import duckdb
import pytest

from rankfolio.operators import band_analysis
from rankfolio.plans import band_reports, reports
from rankfolio.plans.notebook import NotebookParams


def panels_written(spark):
    folder = spark.sparkContext.getCheckpointDir()
    found = [name for _, names, _ in os.walk(folder.removeprefix("file:")) for name in names]
    return sum(name.startswith("monthly_panel") for name in found)


def test_any_number_of_starts_writes_one_panel(spark, sf001):
    before = panels_written(spark)
    starts = ("1990-01-01", "2000-01-01", "2005-01-01", "2015-01-01", "2015-01-01")
    rows = reports.decile_sweep_multi_start(spark, sf001, starts).collect()
    assert panels_written(spark) == before + 1
    alone = reports.trend_band_sweep(spark, sf001, NotebookParams(time_start="2005-01-01")).collect()
    mine = {(r.lo, r.month): r.index_level for r in rows if r.time_start == dt.date(2005, 1, 1)}
    assert mine == pytest.approx({(r.lo, r.month): r.index_level for r in alone})


def months(day):
    return day.year * 12 + day.month - 1


def mean(values):
    return sum(values) / len(values)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_lookback_grid_equals_plain_python(spark, request, dataset):
    landed = request.getfixturevalue(dataset)
    panel = {(r.asset_id, months(r.month)): r.log_return for r in reports.monthly_panel_a(spark, landed).collect()}
    last = max(m for _, m in panel)
    grid = {(r.lookback, r.holding): r for r in band_reports.lookback_holding_grid(spark, landed).collect()}
    assert len(grid) == 16
    for lookback in (3, 12):
        bands = defaultdict(list)
        weights = reports.band_weights_asc(spark, landed, NotebookParams(long_window=lookback))
        for r in weights.where("lo IN (0, 90)").collect():
            bands[months(r.month), r.lo].append(r.asset_id)
        band_return = lambda f, lo, m: mean([math.expm1(panel.get((a, m)) or 0.0) for a in bands[f, lo]])
        formed = {f for f, _ in bands}
        for holding in (1, 3, 6, 12):
            monthly = [mean([band_return(f, 90.0, m) - band_return(f, 0.0, m) for f in range(m - holding, m)])
                       for m in range(min(formed, default=0), last + 1) if all(f in formed for f in range(m - holding, m))]
            row = grid[lookback, holding]
            assert row.n_months == len(monthly)
            if len(monthly) > 1:
                deviation = statistics.stdev(monthly)
                assert (row.mean_return, row.stddev_return) == pytest.approx((mean(monthly), deviation))
                assert row.t_value == pytest.approx(mean(monthly) / deviation * math.sqrt(len(monthly)))


def test_trailing_volatility_sees_only_earlier_months(spark):
    rows = [(1, dt.date(2020, 1, 5), 0.5), (1, dt.date(2020, 2, 3), 0.01), (1, dt.date(2020, 2, 4), 0.03),
            (1, dt.date(2020, 7, 1), -0.02), (1, dt.date(2020, 7, 2), None), (1, dt.date(2020, 8, 1), 9.0),
            (2, dt.date(2020, 7, 1), 0.1)]
    daily = spark.createDataFrame(rows, "asset_id long, date date, log_return_total double")
    august = 2020 * 12 + 7
    wanted = spark.createDataFrame([(1, august), (2, august), (3, august)], "asset_id long, m int")
    got = {r.asset_id: r.volatility for r in band_analysis.trailing_volatility(daily, wanted).collect()}
    assert got == {1: pytest.approx(statistics.stdev([0.01, 0.03, -0.02]) * math.sqrt(252)), 2: None, 3: None}
