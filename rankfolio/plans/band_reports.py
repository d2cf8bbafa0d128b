"""Reports that look into a band sweep: holdings, turnover, later returns, benchmarks and biases.

All use the notebook preset and take its parameters, so any sweep can be
examined, not only the default deciles.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import month_index
from rankfolio.operators import band_analysis, metrics
from rankfolio.operators.asof import latest_on_or_before
from rankfolio.operators.benchmark import align, benchmark_levels, monthly_benchmarks
from rankfolio.operators.portfolio import compound
from rankfolio.operators.ranking import EXTREME_BANDS, band_members, place_and_rank, sort_key
from rankfolio.operators.signals import lagged_trend
from rankfolio.plans import reports
from rankfolio.plans.notebook import PERFORMANCE_COLUMNS, NotebookParams, backtest, load_adjusted_daily
from rankfolio.plans.reference_data import benchmark_returns_table, macro_refresh
from rankfolio.sinks import lineage_cut
from rankfolio.sources.landed import read_landed

KEY = ["lo", "hi"]
RATIOS = ["pe_ratio", "book_to_market_ratio", "roe", "capital_ratio", "price_to_sales_ratio"]


def with_market_cap(spark: SparkSession, landed_dir: str, assets: DataFrame) -> DataFrame:
    """Adds ``market_cap``: the month's price times the latest positive share count known by then, else NULL."""
    counts = read_landed(spark, landed_dir, "share_counts").where(F.col("shares_outstanding") > 0)
    known = latest_on_or_before(assets, counts, "asset_id", "month", "valid_from", ["shares_outstanding"])
    return known.withColumn("market_cap", F.col("month_price") * F.col("shares_outstanding"))


def value_weighted_band_sweep(spark: SparkSession, landed_dir: str,
                              params: NotebookParams = NotebookParams()) -> DataFrame:
    """The band sweep with members weighted by market capitalisation instead of equally."""
    bt = backtest(spark, landed_dir, params)
    members = band_members(with_market_cap(spark, landed_dir, bt.eligible), params.bands, widen=True)
    return bt.performance(weights=band_analysis.capitalisation_weights(members)).select(*PERFORMANCE_COLUMNS)


def band_characteristics(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """Distribution of market capitalisation and financial ratios in each band at every formation month."""
    bt = backtest(spark, landed_dir, params)
    assets = latest_on_or_before(with_market_cap(spark, landed_dir, bt.eligible),
                                 read_landed(spark, landed_dir, "firm_ratios"), "asset_id", "month", "public_date",
                                 RATIOS)
    return band_analysis.distributions(band_members(assets, params.bands, widen=True), ["market_cap", *RATIOS])


def band_turnover(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams()) -> DataFrame:
    """How much of each band is replaced from one formation month to the next."""
    bt = backtest(spark, landed_dir, params)
    return band_analysis.turnover(bt.weights(), bt.eligible).select(
        *KEY, "month", "previous_month", "turnover", "n_bought", "n_sold", "n_kept")


def band_forward_returns(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams(),
                         horizons: int = 12) -> DataFrame:
    """Average return of each band's members one to ``horizons`` months after formation."""
    bt = backtest(spark, landed_dir, params)
    return band_analysis.forward_returns(band_members(bt.eligible, params.bands, widen=True), bt.panel, horizons)


def lookback_holding_grid(spark: SparkSession, landed_dir: str, lookbacks: Sequence[int] = (3, 6, 9, 12),
                          holdings: Sequence[int] = (1, 3, 6, 12), winners=(90.0, 100.0), losers=(0.0, 10.0),
                          params: NotebookParams = NotebookParams()) -> DataFrame:
    """Mean winner-minus-loser return and its t-value for every pair of lookback and holding period.

    Tells how far to look back and how often to rebalance. All lookbacks are
    ranked in one pass over one panel. Pairs without a full month stay, with
    NULL statistics.
    """
    bt = backtest(spark, landed_dir, params)
    panel = lineage_cut(bt.signal_panel.withColumn("_by_lookback", F.array(*[
        F.struct(F.lit(int(n)).alias("lookback"),
                 lagged_trend("asset_id", "m", "log_return", int(n), params.short_window).alias("signal"))
        for n in lookbacks])).drop("signal"), "lookback_panel")
    candidates = panel.select("asset_id", "m", "month", "month_price", "first_listed",
                              F.inline("_by_lookback")).where(bt.eligibility())
    ranked = place_and_rank(candidates.select("lookback", "m", "asset_id", "signal"), ["lookback", "m"],
                            sort_key(F.col("signal")), "asset_id", partitions=params.rank_partitions)[1]
    members = band_members(ranked, [winners, losers], widen=True)
    returns = band_analysis.overlapping_spreads(members, panel, winners, losers, holdings)
    pairs = spark.createDataFrame([(int(a), int(b)) for a in lookbacks for b in holdings], "lookback int, holding int")
    stats = pairs.join(returns, ["lookback", "holding"], "left").groupBy("lookback", "holding").agg(
        F.count("spread").alias("n_months"), F.avg("spread").alias("mean_return"),
        F.stddev_samp("spread").alias("stddev_return"))
    return stats.withColumn("t_value", metrics.t_value("mean_return", "stddev_return", "n_months"))


def volatility_managed_long_short(spark: SparkSession, landed_dir: str, long_band=(90, 100), short_band=(0, 10),
                                  long_weight: float = 1.0, short_weight: float = -1.0, months: int = 6,
                                  params: NotebookParams = reports.LONG_SHORT_PARAMS) -> DataFrame:
    """The long/short book with less exposure while the stocks it holds are volatile, beside the plain one.

    Exposure is the average volatility of what was held in earlier months over
    that of what is held now, from daily returns before the month: nothing of
    the month itself or later enters. Without either figure it is 1.
    """
    bt = backtest(spark, landed_dir, params)
    weights = bt.long_short_weights(long_band, short_band, long_weight, short_weight)
    held = lineage_cut(bt.held(weights).select("month", month_index(F.col("month")).alias("m"), "asset_id", "weight"),
                       "held_book")
    risk = held.join(band_analysis.trailing_volatility(bt.daily, held, months), ["asset_id", "m"])
    size = F.when(F.col("volatility").isNotNull(), F.abs("weight"))
    per_month = risk.groupBy("month").agg(F.try_divide(F.sum(size * F.col("volatility")), F.sum(size)).alias(
        "held_volatility"))
    book = reports.long_short_performance(bt, long_band, short_band, long_weight, short_weight)
    rows = book.select(*KEY, "month", "portfolio_simple_return").join(per_month, "month", "left")
    earlier = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    exposure = F.coalesce(F.try_divide(F.avg("held_volatility").over(earlier), F.col("held_volatility")), F.lit(1.0))
    managed = rows.withColumn("exposure", exposure).withColumn(
        "managed_return", F.col("exposure") * F.col("portfolio_simple_return"))
    r = F.col("managed_return")
    levels = compound(managed.withColumn("portfolio_log_return", F.when(r > -1, F.log1p(r))), "month")
    return levels.select("month", "portfolio_simple_return", "held_volatility", "exposure", "managed_return",
                         F.col("index_level").alias("managed_index_level"))


def band_macro_correlation(spark: SparkSession, landed_dir: str, warehouse: str | None = None,
                           params: NotebookParams = NotebookParams()) -> DataFrame:
    """Correlation and slope of each band's returns on changes in every macro series."""
    perf = reports.portfolio_performance_a(spark, landed_dir, params)
    return band_analysis.series_sensitivity(perf, macro_refresh(spark, landed_dir, warehouse))


def long_short_performance(spark: SparkSession, landed_dir: str, long_band=(90, 100), short_band=(0, 10),
                           long_weight: float = 1.0, short_weight: float = -1.0,
                           params: NotebookParams = reports.LONG_SHORT_PARAMS) -> DataFrame:
    """Monthly returns, index level and holdings of a netted long/short book."""
    perf = reports.long_short_performance(backtest(spark, landed_dir, params), long_band, short_band, long_weight,
                                          short_weight)
    return perf.select(*[c for c in PERFORMANCE_COLUMNS if c not in KEY])


def benchmark_comparison_report(spark: SparkSession, landed_dir: str, warehouse: str | None = None,
                                bands: Sequence = EXTREME_BANDS, benchmarks: Sequence[str] | None = None,
                                periods_per_year: int = 12, risk_free_rate: float = 0.0) -> DataFrame:
    """Absolute and benchmark-relative statistics of every band against every stored benchmark.

    The benchmark name is a key of one plan; ``benchmarks`` restricts the names.
    """
    params = NotebookParams(bands=tuple(bands))
    perf = lineage_cut(reports.portfolio_performance_a(spark, landed_dir, params), "band_performance")
    daily = benchmark_returns_table(spark, landed_dir, warehouse)
    if benchmarks is not None:
        daily = daily.where(F.col("benchmark_name").isin(list(benchmarks)))
    bench = monthly_benchmarks(daily, params.time_start)
    aligned = perf.join(bench, "month").select(
        *KEY, "benchmark_name", F.col("portfolio_simple_return").alias("strategy_return"),
        F.col("simple_return").alias("benchmark_return")).dropna()
    relative = metrics.relative_statistics(aligned, [*KEY, "benchmark_name"], periods_per_year, risk_free_rate)
    absolute = metrics.absolute_statistics(perf, KEY, periods_per_year, risk_free_rate)
    return relative.join(absolute, KEY).select(
        *KEY, "benchmark_name", "n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown",
        "n_aligned", "beta", "correlation", "strategy_ann", "benchmark_ann", "alpha", "tracking_error",
        "information_ratio")


def survivorship_bias_report(spark: SparkSession, landed_dir: str,
                             params: NotebookParams = NotebookParams()) -> DataFrame:
    """Each band's return and risk with all assets, against the same backtest on assets still active.

    Survivors are ranked among themselves. Both runs are compared over the
    months they have in common; a positive gap means that leaving out
    delisted assets flatters the band.
    """
    daily = load_adjusted_daily(spark, landed_dir, params.research_start)
    survivors = read_landed(spark, landed_dir, "delistings").where(F.col("dlstcd") == 100).select("asset_id")
    runs = {"all": None, "survivor": survivors}
    both = None
    for name, universe in runs.items():
        perf = backtest(spark, landed_dir, params, daily, universe).performance().select(
            *KEY, "month", F.col("portfolio_simple_return").alias(f"{name}_return"),
            F.col("num_holdings").alias(f"{name}_holdings"))
        both = perf if both is None else both.join(perf, [*KEY, "month"])
    both = lineage_cut(both, "common_months")
    out = both.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_months"),
                                 *[F.avg(f"{name}_holdings").alias(f"{name}_mean_holdings") for name in runs])
    for name in runs:
        stats = metrics.absolute_statistics(both, KEY, 12, ret=f"{name}_return")
        out = out.join(stats.select(*KEY, F.col("annual_return").alias(f"{name}_annual_return"),
                                    F.col("annual_volatility").alias(f"{name}_annual_volatility")), KEY)
    return out.select(
        *KEY, "n_months", "all_annual_return", "survivor_annual_return",
        (F.col("survivor_annual_return") - F.col("all_annual_return")).alias("return_gap"),
        "all_annual_volatility", "survivor_annual_volatility", "all_mean_holdings", "survivor_mean_holdings")


def long_short_risk_report(spark: SparkSession, landed_dir: str, long_band=(90, 100), short_band=(0, 10),
                           long_weight: float = 1.0, short_weight: float = -1.0, index_code: str = "VW_ALL",
                           params: NotebookParams = reports.LONG_SHORT_PARAMS, periods: int = 12) -> DataFrame:
    """The long/short book month by month: drawdown, rolling volatility, and the benchmark beside it."""
    book = reports.long_short_performance(backtest(spark, landed_dir, params), long_band, short_band, long_weight,
                                          short_weight)
    perf = lineage_cut(book.select(*PERFORMANCE_COLUMNS), "long_short_months")
    bench = reports.index_benchmark_monthly(spark, landed_dir, index_code, params.time_start)
    aligned = align(perf, bench)
    correlation = metrics.rolling_corr(KEY, "month", "strategy_return", "benchmark_return", periods)
    beside = (aligned.select(*KEY, "month", correlation.alias("rolling_correlation"))
              .join(benchmark_levels(aligned), [*KEY, "month"])
              .select("month", F.col("bench_index").alias("benchmark_index"), "rolling_correlation"))
    volatility = metrics.rolling_std(KEY, "month", "portfolio_simple_return", periods) * math.sqrt(12)
    return (metrics.drawdown(perf, KEY, "month").withColumn("rolling_volatility", volatility)
            .join(bench.select("month", F.col("simple_return").alias("benchmark_return")), "month", "left")
            .join(beside, "month", "left")
            .select("month", "portfolio_simple_return", "index_level", "wealth", "peak", "drawdown", "rolling_volatility",
                    "benchmark_return", "benchmark_index", "rolling_correlation"))
