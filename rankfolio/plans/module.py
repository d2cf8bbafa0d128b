"""Module-preset backtests over fetched price bars.

Chain: daily bars (first fetch wins) -> daily returns -> dense panel of
summed log returns, every ticker over one shared calendar with empty cells
zero -> 12-1 signal (or the same-period return for the reversal rule) ->
descending percentile bands, no gates, no widening -> weights held at the
next formation period -> weighted log returns, warm-up periods kept as zeros.

The same code runs monthly or weekly (weeks end on Sunday); a frequency is
a period-index rule plus a step.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import DAILY, Frequency, MONTHLY, WEEKLY
from rankfolio.functions.returns import price_ratio_returns
from rankfolio.operators.dedupe import first_per_key
from rankfolio.operators.portfolio import (
    band_grid,
    compound,
    hold_next_formation,
    log_return_by_band,
    on_grid,
)
from rankfolio.operators.ranking import DECILES, band_members, place_and_rank, sort_key
from rankfolio.operators.resample import calendar, fill_gaps
from rankfolio.operators.signals import current_trend
from rankfolio.sinks import lineage_cut
from rankfolio.sources.landed import read_landed
from rankfolio.sources.symbols import symbols


def daily_bars(price_bars: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Daily bars with their price, one per (ticker, timestamp): earliest fetch, then lowest chunk.

    The price is the adjusted close, except for bars of a fetch chunk that
    carries no adjusted close at all, which fall back to the close. Minute
    bars are dropped at the scan. Both the chunk flag and the winning bar
    are aggregates that combine on the map side, so repeated fetches and
    exact copies collapse before any shuffle; only then are rows matched to
    their chunk's flag. ``keep`` limits the carried columns (the winner is
    picked from a struct of them, which the optimizer cannot prune later).
    """
    d = price_bars.where(F.col("bar_interval") == "1d")
    if keep is not None:
        d = d.select(*dict.fromkeys(["ticker", "date", "fetched_at", "chunk", "close", "adj_close", *keep]))
    chunk = ["ticker", "fetched_at", "chunk"]
    flags = d.groupBy(*chunk).agg(F.max(F.col("adj_close").isNotNull()).alias("_has_adj"))
    kept = first_per_key(d, ["ticker", "date"], ["fetched_at", "chunk"])
    priced = kept.join(flags, chunk).withColumn(
        "price", F.when(F.col("_has_adj"), F.col("adj_close")).otherwise(F.col("close")))
    return priced.drop("_has_adj")


def bar_daily_returns(price_bars: DataFrame, pad: bool = False) -> DataFrame:
    """Simple and log return against the ticker's previous kept bar.

    By default a missing or non-positive price gives NULL returns around it
    (no padding). With ``pad`` the simple return is taken against the last
    known price, carried forward over missing ones, as spreadsheet-style
    percentage changes do; the log return never pads.
    """
    bars = daily_bars(price_bars, keep=[]).select("ticker", "date", "price")
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("price").over(w)
    simple, log = price_ratio_returns(F.col("price"), prev)
    if pad:
        known = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        bars = bars.withColumn("_known", known)
        simple, _ = price_ratio_returns(F.col("_known"), F.lag("_known").over(w))
    return bars.select("ticker", "date", "price", simple.alias("daily_return"), log.alias("log_return"))


def month_end_prices(daily: DataFrame, freq: Frequency = MONTHLY) -> DataFrame:
    """Last non-null price per ticker and period, periods from its first to its last bar; empty ones NULL."""
    price = F.col("price")
    per = daily.groupBy("ticker", freq.index(F.to_date("date")).alias("_idx")).agg(
        F.max_by(price, F.when(price.isNotNull(), F.col("date"))).alias("month_price"))
    filled = fill_gaps(per, ["ticker"], "_idx", freq.step, {})
    return filled.select("ticker", freq.label(F.col("_idx")).alias("month"), "_idx", "month_price")


def period_price_returns(prices: DataFrame, price_col: str = "adj_close", return_type: str | None = None) -> DataFrame:
    """Log and simple return between consecutive period prices of each ticker.

    Columns are named ``{price_col}_log_return`` and ``{price_col}_simple_return``;
    ``return_type`` keeps only one of them. Other types are rejected.
    """
    if return_type not in (None, "log", "simple"):
        raise ValueError(f"return_type must be 'log' or 'simple', not {return_type!r}")
    prev = F.lag("month_price").over(Window.partitionBy("ticker").orderBy("_idx"))
    simple, log = price_ratio_returns(F.col("month_price"), prev)
    cols = {"log": log.alias(f"{price_col}_log_return"), "simple": simple.alias(f"{price_col}_simple_return")}
    chosen = [cols[return_type]] if return_type else [cols["log"], cols["simple"]]
    return prices.select("ticker", "month", *chosen)


@dataclass(frozen=True)
class ModuleParams:
    time_start: str = "1970-01-01"
    bands: tuple = DECILES
    window: int = 12
    skip: int = 1
    freq: Frequency = MONTHLY
    rank_partitions: int | None = None

    def with_(self, **kw) -> "ModuleParams":
        return replace(self, **kw)


class ModuleBacktest:
    """Lazily built stages of one module-preset backtest over per-bar log returns."""

    def __init__(self, daily: DataFrame, params: ModuleParams = ModuleParams()):
        self.daily = daily
        self.p = params

    @property
    def period_name(self) -> str:
        return {"weekly": "week", "daily": "day"}.get(self.p.freq.name, "month")

    @cached_property
    def sums(self) -> DataFrame:
        """Summed log return per ticker and period (NULL if none), written once.

        The calendar, the ticker list and the panel all read this small table
        instead of the price bars.
        """
        d = self.daily.where(F.col("date") > F.lit(self.p.time_start).cast("timestamp_ntz"))
        return lineage_cut(d.groupBy("ticker", self.p.freq.index(F.to_date("date")).alias("_idx")).agg(
            F.sum("log_return").alias("log_return")), "period_sums")

    def calendar(self, panel: DataFrame) -> DataFrame:
        """Every period of the backtest, as ``_idx``."""
        return calendar(panel, "_idx", self.p.freq.step)

    @cached_property
    def panel(self) -> DataFrame:
        """Every ticker on every calendar period with its 12-1 signal; cells without bars are 0.

        The grid is generated per ticker from the calendar bounds (scalar
        subqueries over the small per-period table), then matched to the sums;
        its size is tickers x periods by definition. The signal is a window
        per ticker on this dense panel, so it is defined from the twelfth
        calendar period on.
        """
        lo = self.sums.agg(F.min("_idx")).scalar()
        hi = self.sums.agg(F.max("_idx")).scalar()
        tickers = self.sums.select("ticker").distinct()
        grid = tickers.select("ticker", F.explode(F.sequence(lo, hi, F.lit(self.p.freq.step))).alias("_idx"))
        dense = grid.join(self.sums, ["ticker", "_idx"], "left").withColumn(
            "log_return", F.coalesce(F.col("log_return"), F.lit(0.0)))
        sig = current_trend("ticker", "_idx", "log_return", self.p.window, self.p.skip, self.p.freq.step)
        return dense.withColumn(self.period_name, self.p.freq.label(F.col("_idx"))).withColumn("signal", sig)

    @property
    def signal(self) -> DataFrame:
        return self.panel

    @cached_property
    def _by_signal(self) -> tuple[DataFrame, DataFrame]:
        """The panel written once, range-sorted per period with tickers that have a signal first, ranked."""
        return place_and_rank(self.panel, "_idx", sort_key(F.col("signal"), descending=True), "ticker",
                              F.col("signal").isNotNull(), self.p.rank_partitions, "dense_panel")

    @cached_property
    def _by_return(self) -> tuple[DataFrame, DataFrame]:
        """The panel written once, range-sorted per period on the period's own return, every ticker ranked."""
        return place_and_rank(self.panel, "_idx", sort_key(F.col("log_return"), descending=True), "ticker",
                              None, self.p.rank_partitions, "dense_panel")

    @property
    def ranked_signal(self) -> DataFrame:
        return self._by_signal[1]

    @property
    def ranked_return(self) -> DataFrame:
        return self._by_return[1]

    def _weights(self, ranked: DataFrame, bands, reversal: bool) -> DataFrame:
        members = band_members(ranked, bands or self.p.bands, widen=False, at_least_one_divisor=reversal)
        return members.select("lo", "hi", "_idx", self.period_name, "ticker", "weight")

    def signal_weights(self, bands: Sequence | None = None) -> DataFrame:
        """Descending 12-1 bands: (0, 10) holds the highest signals; too-narrow bands hold nothing."""
        return self._weights(self.ranked_signal, bands, reversal=False)

    def reversal_weights(self, bands: Sequence | None = None) -> DataFrame:
        """Bands ranked on the same period's return, descending, NULLs last, every ticker counted."""
        return self._weights(self.ranked_return, bands, reversal=True)

    def performance(self, weights: DataFrame, placed: tuple[DataFrame, DataFrame],
                    bands: Sequence | None = None) -> DataFrame:
        """Per band and calendar period: Σ weight × log return of the held tickers, 0 when none.

        ``placed`` is the written panel and its ranked rows; the formation
        periods are the ranked periods, the calendar is the panel's span.
        """
        bands = bands or self.p.bands
        panel, ranked = placed
        held = hold_next_formation(weights.drop(self.period_name), ranked.select("_idx"), "_idx")
        per_band = log_return_by_band(held, panel, "ticker", "_idx")
        grid = band_grid(self.calendar(panel), "_idx", bands)
        perf = on_grid(per_band, grid, "_idx", ["portfolio_log_return"])
        perf = compound(perf, "_idx", null_on_missing=False)
        return perf.select("lo", "hi", self.p.freq.label(F.col("_idx")).alias(self.period_name),
                           "portfolio_log_return", "cumulative_log_return", "index_level")

    def signal_performance(self, bands: Sequence | None = None) -> DataFrame:
        return self.performance(self.signal_weights(bands), self._by_signal, bands)

    def reversal_performance(self, bands: Sequence | None = None) -> DataFrame:
        return self.performance(self.reversal_weights(bands), self._by_return, bands)


class TradingDayBacktest(ModuleBacktest):
    """The module preset rebalanced on every trading day; days without a return stay missing.

    Trading days are the dates that have a bar of any ticker. The signal
    counts in trading days, so weekends and holidays are no gaps.
    """

    @cached_property
    def panel(self) -> DataFrame:
        days = self.calendar(self.sums).withColumn("_day_no", F.row_number().over(Window.orderBy("_idx")))
        numbered = self.sums.join(F.broadcast(days), "_idx")
        sig = current_trend("ticker", "_day_no", "log_return", self.p.window, self.p.skip)
        return numbered.withColumn("signal", sig).withColumn(self.period_name, self.p.freq.label(F.col("_idx"))).drop(
            "_day_no")

    def calendar(self, panel: DataFrame) -> DataFrame:
        return panel.select("_idx").distinct()


def load_bar_returns(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily bar returns of every ticker from the landed price bars."""
    return bar_daily_returns(read_landed(spark, landed_dir, "price_bars"))


def backtest(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> ModuleBacktest:
    """A module-preset backtest over the landed price bars."""
    return ModuleBacktest(load_bar_returns(spark, landed_dir), params)


def bar_daily_returns_table(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily simple and log returns per ticker from the clean daily bars."""
    return load_bar_returns(spark, landed_dir)


def month_end_price_table(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Last known price of each ticker per month, empty months NULL: the input of monthly price returns."""
    return month_end_prices(load_bar_returns(spark, landed_dir)).select("ticker", "month", "month_price")


def period_price_return_table(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly log and simple returns between consecutive month-end prices."""
    return period_price_returns(month_end_prices(load_bar_returns(spark, landed_dir)))


def monthly_panel_b(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> DataFrame:
    """Dense monthly panel of summed log returns: every ticker on every calendar month, empty cells 0."""
    return backtest(spark, landed_dir, params).panel.select("ticker", "month", "log_return")


def trend_signal_b(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> DataFrame:
    """12-1 signal per ticker and month on the zero-filled panel (defined from the twelfth month)."""
    sig = backtest(spark, landed_dir, params).signal
    return sig.where(F.col("signal").isNotNull()).select("ticker", "month", "signal")


def band_weights_desc(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> DataFrame:
    """Equal weights of the descending 12-1 percentile bands; narrow bands may hold nothing."""
    return backtest(spark, landed_dir, params).signal_weights().select("lo", "hi", "month", "ticker", "weight")


def last_period_weights(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> DataFrame:
    """Equal weights of bands ranked on the same month's return, the reversal rule."""
    return backtest(spark, landed_dir, params).reversal_weights().select("lo", "hi", "month", "ticker", "weight")


def portfolio_log_performance_b(spark: SparkSession, landed_dir: str,
                                params: ModuleParams = ModuleParams()) -> DataFrame:
    """Per band and month: weighted log return of the held tickers, its running sum and index level."""
    return backtest(spark, landed_dir, params).signal_performance()


def log_band_sweep(spark: SparkSession, landed_dir: str, warehouse: str | None = None,
                   params: ModuleParams = ModuleParams()) -> DataFrame:
    """Module-preset band sweep; the performance table is written with one row per band and month."""
    from rankfolio.session import warehouse_dir
    from rankfolio.sinks import overwrite_table

    wh = warehouse or warehouse_dir(spark, landed_dir)
    return overwrite_table(backtest(spark, landed_dir, params).signal_performance(), f"{wh}/log_band_performance")


def reversal_backtest(spark: SparkSession, landed_dir: str, params: ModuleParams = ModuleParams()) -> DataFrame:
    """Rank on the same month's return, hold each band in the next month."""
    return backtest(spark, landed_dir, params).reversal_performance()


def weekly_band_sweep(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The module-preset sweep rebalanced weekly, weeks ending on Sunday."""
    return backtest(spark, landed_dir, ModuleParams(freq=WEEKLY)).signal_performance()


def daily_universe_backtest(spark: SparkSession, landed_dir: str, tickers: Sequence[str] | None = None,
                            time_start: str = "1970-01-01", bands: Sequence = DECILES) -> DataFrame:
    """Daily rebalanced backtest of a ticker universe: ``tickers``, or every ticker of the symbol file."""
    bars = read_landed(spark, landed_dir, "price_bars")
    if tickers is None:
        bars = bars.join(symbols(read_landed(spark, landed_dir, "symbol_lines")), "ticker", "left_semi")
    else:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    params = ModuleParams(time_start=time_start, bands=tuple(bands), freq=DAILY)
    return TradingDayBacktest(bar_daily_returns(bars), params).signal_performance()


def module_backtest_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Mean return, deviation and approximate Sharpe ratio of every band: monthly, weekly and reversal backtests.

    Warm-up and empty periods count as the zeros they are.
    """
    daily = lineage_cut(load_bar_returns(spark, landed_dir), "bar_returns")
    monthly, weekly = ModuleBacktest(daily), ModuleBacktest(daily, ModuleParams(freq=WEEKLY))
    runs = [("monthly", monthly.signal_performance(), "month"), ("weekly", weekly.signal_performance(), "week"),
            ("reversal", monthly.reversal_performance(), "month")]
    rows = None
    for name, perf, period in runs:
        perf = perf.select(F.lit(name).alias("backtest"), "lo", "hi", F.col(period).alias("period"), "portfolio_log_return",
                           "index_level")
        rows = perf if rows is None else rows.unionByName(perf)
    mean, deviation = F.col("mean_log_return"), F.col("stddev_log_return")
    per_year = F.when(F.col("backtest") == "weekly", 52).otherwise(12)
    stats = rows.groupBy("backtest", "lo", "hi").agg(
        F.count(F.lit(1)).alias("n_periods"), F.avg("portfolio_log_return").alias("mean_log_return"),
        F.stddev_samp("portfolio_log_return").alias("stddev_log_return"),
        F.max_by("index_level", "period").alias("final_index_level"))
    return stats.select("backtest", "lo", "hi", "n_periods", "mean_log_return", F.expm1(mean).alias("mean_simple_return"),
                        "stddev_log_return",
                        F.when(deviation == 0, 0.0).otherwise(mean / F.nullif(deviation, F.lit(0.0)) * F.sqrt(per_year)).alias("sharpe"),
                        "final_index_level")
