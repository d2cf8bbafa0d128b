"""Band sweeps, long/short books and their performance reports (notebook preset).

Each function takes the landed folder and returns one DataFrame; sweeps
over several bands, starts or scenarios are unions of lazily built plans
that share their scans, never driver-side loops over results.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators import benchmark as bm
from rankfolio.operators import metrics
from rankfolio.operators.portfolio import net_weights
from rankfolio.operators.ranking import EXTREME_BANDS
from rankfolio.plans.adjusted import static_universe
from rankfolio.plans.notebook import (
    PERFORMANCE_COLUMNS,
    NotebookBacktest,
    NotebookParams,
    backtest,
    book_as_band,
    load_adjusted_daily,
    monthly_by_start,
)
from rankfolio.plans.reference_data import benchmark_from_index
from rankfolio.session import warehouse_dir
from rankfolio.sinks import lineage_cut, overwrite_table
from rankfolio.sources.landed import read_landed

KEY = ["lo", "hi"]


def monthly_panel_a(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Monthly panel of the notebook preset: summed log returns, carried prices and first listing date."""
    return backtest(spark, landed_dir, params).signal_panel.select("asset_id", "month", "log_return", "month_price",
                                                                   "first_listed")


def trend_signal_a(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Lagged 12-1 signal per asset and month (NULL rows dropped)."""
    sig = backtest(spark, landed_dir, params).signal_panel
    return sig.where(F.col("signal").isNotNull()).select("asset_id", "month", "signal")


def eligible_assets_a(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Assets investable at each formation month (age, price and signal gates) with the month's count."""
    e = backtest(spark, landed_dir, params).eligible
    return e.select("asset_id", "month", "signal", "month_price", F.col("n").alias("n_eligible"))


def band_weights_asc(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Equal weights of the ascending signal bands per formation month, empty bands widened to one asset."""
    return backtest(spark, landed_dir, params).weights()


def effective_weights_a(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Holdings actually carried each month: weights formed at one formation month, held at the next."""
    bt = backtest(spark, landed_dir, params)
    held = bt.held(bt.weights())
    return held.select("lo", "hi", "month", "asset_id", "weight", "formed_month")


def portfolio_performance_a(spark: SparkSession, landed_dir: str,
                            params: NotebookParams = NotebookParams()) -> DataFrame:
    """Monthly simple and log return, holdings, cumulative return and index level per band."""
    return backtest(spark, landed_dir, params).performance().select(*PERFORMANCE_COLUMNS)


def trend_band_sweep(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Notebook-preset performance of every band in ``params.bands`` (deciles by default)."""
    return portfolio_performance_a(spark, landed_dir, params)


def extreme_band_sweep(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Six overlapping extreme bands: bottom and top 1, 5 and 10 percent."""
    return portfolio_performance_a(spark, landed_dir, NotebookParams(bands=EXTREME_BANDS))


def decile_sweep_multi_start(spark: SparkSession, landed_dir: str,
                             starts: Sequence[str] = ("1970-01-01", "2000-01-01", "2015-01-01")) -> DataFrame:
    """The decile sweep from several research starts, each computed independently, tagged by start.

    The start is one more key of a single backtest. Calendars, listing dates,
    signals and ranks are each start's own, while the daily file is read once
    and one panel is written for any number of starts.
    """
    daily = load_adjusted_daily(spark, landed_dir)
    bt = NotebookBacktest(daily, monthly=monthly_by_start(daily, dict.fromkeys(starts)), within=["time_start"])
    return bt.performance().select("time_start", *PERFORMANCE_COLUMNS)


def static_universe_band_sweep(spark: SparkSession, landed_dir: str, listed_before: str = "2019-02-01",
                               min_history_months: int = 120, min_avg_price: float = 5.0) -> DataFrame:
    """The decile sweep with only a fixed universe in the input (ranks count universe assets only)."""
    daily = load_adjusted_daily(spark, landed_dir)
    universe = static_universe(daily, listed_before, min_history_months, min_avg_price)
    bt = backtest(spark, landed_dir, NotebookParams(), daily=daily, universe=universe)
    return bt.performance().select(*PERFORMANCE_COLUMNS)


def delisting_penalty_band_sweep(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Sweep where a held name with no return that month loses everything, with a penalty count."""
    perf = backtest(spark, landed_dir, NotebookParams(missing_return_penalty=True)).performance()
    return perf.select("num_penalties", *PERFORMANCE_COLUMNS)


def floored_band_sweep(spark: SparkSession, landed_dir: str, floor: float = -0.999) -> DataFrame:
    """Sweep with each month's portfolio return floored, so the index never breaks."""
    return portfolio_performance_a(spark, landed_dir, NotebookParams(loss_floor=floor))


def clipped_band_sweep(spark: SparkSession, landed_dir: str, clip: float = 0.8) -> DataFrame:
    """Sweep with monthly asset log returns clipped to ±clip before signals and returns."""
    return portfolio_performance_a(spark, landed_dir, NotebookParams(clip_log_return=clip))


def drawdown_series(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Wealth, running peak and drawdown per band and month."""
    perf = portfolio_performance_a(spark, landed_dir, params)
    return metrics.drawdown(perf, KEY, "month").select(*KEY, "month", "wealth", "peak", "drawdown")


def rolling_volatility(spark: SparkSession, landed_dir: str, periods_per_year: int = 12,
                       params: NotebookParams = NotebookParams()) -> DataFrame:
    """Annualised rolling volatility of each band's monthly simple returns, full windows only."""
    perf = portfolio_performance_a(spark, landed_dir, params)
    vol = metrics.rolling_std(KEY, "month", "portfolio_simple_return", periods_per_year) * math.sqrt(periods_per_year)
    return perf.select(*KEY, "month", vol.alias("rolling_volatility"))


def absolute_statistics(spark: SparkSession, landed_dir: str, periods_per_year: int = 12,
                        risk_free_rate: float = 0.0, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Geometric annual return, annualised volatility, Sharpe ratio and maximum drawdown per band."""
    return metrics.absolute_statistics(portfolio_performance_a(spark, landed_dir, params), KEY, periods_per_year,
                                       risk_free_rate)


def holding_period_stats(spark: SparkSession, landed_dir: str,
                         params: NotebookParams = NotebookParams()) -> DataFrame:
    """Mean and sample deviation of monthly log returns per band, and the mean as a simple return."""
    return metrics.holding_period_statistics(portfolio_performance_a(spark, landed_dir, params), KEY)


def band_strategy_statistics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per band of the decile sweep: holding-period and absolute statistics side by side.

    Both statistics read the same band series, so it is written once (bands
    x months rows) rather than recomputed by each.
    """
    perf = lineage_cut(trend_band_sweep(spark, landed_dir), "band_performance")
    hp = metrics.holding_period_statistics(perf, KEY)
    ab = metrics.absolute_statistics(perf, KEY)
    return hp.join(ab, KEY, "full").select(*KEY, "mean_log_return", "mean_simple_return", "stddev_log_return",
                                          "n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown")


def index_benchmark_monthly(spark: SparkSession, landed_dir: str, index_code: str = "VW_ALL",
                            time_start: str = "1970-01-01") -> DataFrame:
    """Monthly log and simple returns of an index after a start date, empty months 0."""
    idx = read_landed(spark, landed_dir, "index_daily")
    return bm.monthly_benchmark(bm.index_returns(idx, index_code), time_start)


def fund_benchmark_monthly(spark: SparkSession, landed_dir: str, ticker: str = "ZMK",
                           time_start: str = "1970-01-01") -> DataFrame:
    """Monthly log and simple returns of a fund from its bars after a start date, empty months 0."""
    bars = read_landed(spark, landed_dir, "fund_bars").where(F.col("ticker") == ticker)
    return bm.monthly_benchmark(bm.fund_returns(bars, ticker), time_start)


def benchmark_monthly_returns(spark: SparkSession, landed_dir: str, index_code: str = "VW_ALL",
                              time_start: str = "1970-01-01") -> DataFrame:
    """Monthly log and simple returns of an index after ``time_start``; empty months 0."""
    return index_benchmark_monthly(spark, landed_dir, index_code, time_start)


def aligned_benchmark_returns(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams(),
                              benchmark: str = "VW_ALL", kind: str = "index") -> DataFrame:
    """Monthly simple returns of each band and a benchmark, paired over the months both have.

    ``kind`` says where the benchmark comes from: ``index`` for a code of the
    index file, ``fund`` for a ticker of the fund bars.
    """
    perf = portfolio_performance_a(spark, landed_dir, params)
    monthly = {"index": index_benchmark_monthly, "fund": fund_benchmark_monthly}[kind]
    return bm.align(perf, monthly(spark, landed_dir, benchmark))


def rolling_benchmark_correlation(spark: SparkSession, landed_dir: str, window: int = 12,
                                  params: NotebookParams = NotebookParams(), benchmark: str = "VW_ALL",
                                  kind: str = "index") -> DataFrame:
    """Rolling correlation of each band with a benchmark over aligned months, full windows only."""
    aligned = aligned_benchmark_returns(spark, landed_dir, params, benchmark, kind)
    corr = metrics.rolling_corr(KEY, "month", "strategy_return", "benchmark_return", window)
    return aligned.select(*KEY, "month", corr.alias("rolling_correlation"))


def benchmark_index_levels(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams(),
                           benchmark: str = "VW_ALL", kind: str = "index") -> DataFrame:
    """A benchmark compounded from 100 over each band's aligned months, for side-by-side charts."""
    return bm.benchmark_levels(aligned_benchmark_returns(spark, landed_dir, params, benchmark, kind))


def relative_statistics(spark: SparkSession, landed_dir: str, periods_per_year: int = 12,
                        risk_free_rate: float = 0.0, params: NotebookParams = NotebookParams(),
                        benchmark: str = "VW_ALL", kind: str = "index") -> DataFrame:
    """Beta, correlation, annualised means, Jensen alpha, tracking error and information ratio per band."""
    return metrics.relative_statistics(aligned_benchmark_returns(spark, landed_dir, params, benchmark, kind), KEY,
                                       periods_per_year, risk_free_rate)


LONG_SHORT_PARAMS = NotebookParams(time_start="2000-01-01")


def long_short_weights(spark: SparkSession, landed_dir: str, long_band=(90, 100), short_band=(0, 10),
                       long_weight: float = 1.0, short_weight: float = -1.0,
                       params: NotebookParams = NotebookParams()) -> DataFrame:
    """Net long/short book per formation month and asset (multipliers raw, never normalised)."""
    bt = backtest(spark, landed_dir, params)
    return bt.long_short_weights(long_band, short_band, long_weight, short_weight).select("month", "asset_id", "weight")


def long_short_performance(bt: NotebookBacktest, long_band, short_band, long_weight, short_weight) -> DataFrame:
    """Monthly performance of a netted long/short book, priced as one pseudo-band."""
    book = book_as_band(bt.long_short_weights(long_band, short_band, long_weight, short_weight))
    return bt.performance(weights=book.select("lo", "hi", "month", "asset_id", "weight"), bands=[(0.0, 100.0)])


def _report_row(perf: DataFrame, bench: DataFrame, long_band, short_band, long_weight, short_weight,
                periods_per_year: int, risk_free_rate: float) -> DataFrame:
    ab = metrics.absolute_statistics(perf, KEY, periods_per_year, risk_free_rate)
    rel = metrics.relative_statistics(bm.align(perf, bench), KEY, periods_per_year, risk_free_rate)
    lb, sb = sorted(map(float, long_band)), sorted(map(float, short_band))
    params = [F.lit(lb[0]).alias("long_lo"), F.lit(lb[1]).alias("long_hi"), F.lit(sb[0]).alias("short_lo"),
              F.lit(sb[1]).alias("short_hi"), F.lit(float(long_weight)).alias("long_weight"),
              F.lit(float(short_weight)).alias("short_weight")]
    return ab.join(rel, KEY, "left").select(
        *params, "n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown",
        F.coalesce("n_aligned", F.lit(0).cast("bigint")).alias("n_aligned"), "beta", "correlation",
        "strategy_ann", "benchmark_ann", "alpha", "tracking_error", "information_ratio")


def long_short_report(spark: SparkSession, landed_dir: str, warehouse: str | None = None, long_band=(90, 100),
                      short_band=(0, 10), long_weight: float = 1.0, short_weight: float = -1.0,
                      index_code: str = "VW_ALL", params: NotebookParams = LONG_SHORT_PARAMS,
                      periods_per_year: int = 12, risk_free_rate: float = 0.0) -> DataFrame:
    """Long/short book with absolute and index-relative statistics in one row.

    The index benchmark is refreshed into the stored benchmark table first,
    and the monthly performance rows of the book are written out.
    """
    wh = warehouse or warehouse_dir(spark, landed_dir)
    daily_bench = benchmark_from_index(spark, landed_dir, wh, index_code)
    bench = bm.monthly_benchmark(daily_bench, params.time_start)
    bt = backtest(spark, landed_dir, params)
    perf = overwrite_table(long_short_performance(bt, long_band, short_band, long_weight, short_weight)
                           .select(*PERFORMANCE_COLUMNS), f"{wh}/long_short_performance")
    return _report_row(perf, bench, long_band, short_band, long_weight, short_weight, periods_per_year,
                       risk_free_rate)


DEFAULT_SCENARIOS = (("VW_ALL", "index", -1.0), ("ZMK", "fund", -1.0), ("ZMK", "fund", -0.2), ("ZMK", "fund", 0.0))


def long_short_scenarios(spark: SparkSession, landed_dir: str, scenarios=DEFAULT_SCENARIOS, long_band=(90, 100),
                         short_band=(0, 10), long_weight: float = 1.0,
                         params: NotebookParams = LONG_SHORT_PARAMS) -> DataFrame:
    """The long/short report for several (benchmark, short weight) settings, one row each.

    Scenarios are rows, not separate runs: every scenario's book is a
    netting of the same two ranked legs, tagged with the scenario number as
    its band key, so one join, one aggregate and one set of statistics
    windows price all of them. Each distinct benchmark series is built
    once and attached to its scenarios through a small settings table.
    """
    bt = backtest(spark, landed_dir, params)
    lb, sb = sorted(map(float, long_band)), sorted(map(float, short_band))
    legs = bt.weights([long_band, short_band])
    long_leg = legs.where((F.col("lo") == lb[0]) & (F.col("hi") == lb[1]))
    short_leg = legs.where((F.col("lo") == sb[0]) & (F.col("hi") == sb[1]))
    tags = [(float(i), float(i)) for i in range(len(scenarios))]
    books = None
    for i, (_, _, short_weight) in enumerate(scenarios):
        book = book_as_band(_net(long_leg, short_leg, long_weight, short_weight), i, i)
        books = book if books is None else books.unionByName(book)
    series = None
    for name, kind in dict.fromkeys((name, kind) for name, kind, _ in scenarios):
        if kind == "index":
            one = index_benchmark_monthly(spark, landed_dir, name, params.time_start)
        else:
            one = fund_benchmark_monthly(spark, landed_dir, name, params.time_start)
        one = one.select(F.lit(name).alias("benchmark"), F.lit(kind).alias("kind"), "month", "simple_return")
        series = one if series is None else series.unionByName(one)
    settings = spark.createDataFrame(
        [(float(i), float(i), name, kind) for i, (name, kind, _) in enumerate(scenarios)],
        "lo double, hi double, benchmark string, kind string")
    benches = series.join(F.broadcast(settings), ["benchmark", "kind"]).select("lo", "hi", "month", "simple_return")
    perf = lineage_cut(bt.performance(weights=books.select("lo", "hi", "month", "asset_id", "weight"), bands=tags),
                       "scenario_performance")
    aligned = perf.select(*KEY, "month", F.col("portfolio_simple_return").alias("strategy_return")).join(
        F.broadcast(benches.withColumnRenamed("simple_return", "benchmark_return")), [*KEY, "month"]).where(
        F.col("strategy_return").isNotNull() & F.col("benchmark_return").isNotNull())
    ab = metrics.absolute_statistics(perf, KEY)
    rel = metrics.relative_statistics(aligned, KEY)
    settings = spark.createDataFrame(
        [(float(i), name, lb[0], lb[1], sb[0], sb[1], float(long_weight), float(sw))
         for i, (name, _, sw) in enumerate(scenarios)],
        "lo double, benchmark string, long_lo double, long_hi double, short_lo double, short_hi double, "
        "long_weight double, short_weight double")
    out = ab.join(rel, KEY, "left").join(F.broadcast(settings), "lo")
    return out.select(
        "benchmark", "long_lo", "long_hi", "short_lo", "short_hi", "long_weight", "short_weight", "n_periods",
        "annual_return", "annual_volatility", "sharpe", "max_drawdown",
        F.coalesce("n_aligned", F.lit(0).cast("bigint")).alias("n_aligned"), "beta", "correlation",
        "strategy_ann", "benchmark_ann", "alpha", "tracking_error", "information_ratio")


def _net(long_leg: DataFrame, short_leg: DataFrame, long_weight: float, short_weight: float) -> DataFrame:
    return net_weights([(long_leg, long_weight), (short_leg, short_weight)], ["month", "asset_id"])


def approx_signal_breakpoints(spark: SparkSession, landed_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate signal deciles of the eligible set per month, from mergeable sketches.

    ``percentile_approx`` aggregates partially on every executor; its rank
    error is about n / accuracy, inside the stated tolerance.
    """
    bt = backtest(spark, landed_dir, NotebookParams())
    cands = bt.signal_panel.where(bt.eligibility())
    pcts = list(range(10, 100, 10))
    per_month = cands.groupBy("month").agg(
        F.percentile_approx("signal", [p / 100 for p in pcts], accuracy).alias("_bp"),
        F.count(F.lit(1)).alias("n_eligible"))
    exploded = per_month.select("month", "n_eligible", F.posexplode("_bp").alias("_i", "breakpoint"))
    return exploded.select("month", ((F.col("_i") + 1) * 10).cast("int").alias("pct"), "breakpoint", "n_eligible")


def approx_monthly_universe_size(spark: SparkSession, landed_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets per month on the main exchanges, exact row count."""
    from rankfolio.operators.adjust import MAIN_EXCHANGES

    daily = read_landed(spark, landed_dir, "security_daily").where(F.col("exchange_code").isin(*MAIN_EXCHANGES))
    return daily.groupBy(F.last_day("date").alias("month")).agg(
        F.approx_count_distinct("asset_id", rsd).alias("approx_assets"), F.count(F.lit(1)).alias("n_rows"))
