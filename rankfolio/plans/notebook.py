"""Notebook-preset trend backtest over the vendor daily file.

Chain: adjusted daily returns -> monthly panel (NULL for missing months,
prices carried two months) -> lagged 12-1 signal -> age and price gates ->
ascending percentile bands (empty bands widened to one asset) -> weights
held at the next formation month -> weighted simple returns -> warm-up trim
and compounding.

All bands of a sweep share one ranking: strategies are rows, not loop
iterations. Only the band series (bands x months) reach per-band windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import month_end_from_index, month_index
from rankfolio.functions.returns import finite_or_null
from rankfolio.operators.adjust import adjusted_daily
from rankfolio.operators.portfolio import (
    band_grid,
    finish_simple,
    hold_next_formation,
    net_weights,
    on_grid,
    simple_return_by_band,
)
from rankfolio.operators.ranking import DECILES, band_members, place_and_rank, sort_key
from rankfolio.operators.resample import calendar, fill_gaps
from rankfolio.operators.signals import carried_forward, lagged_trend
from rankfolio.session import warehouse_dir
from rankfolio.snapshots import StoredTable, source_state
from rankfolio.sources.landed import landed_path, read_landed

PERFORMANCE_COLUMNS = ["lo", "hi", "month", "portfolio_simple_return", "portfolio_log_return",
                       "cumulative_log_return", "index_level", "num_holdings"]

#: Landed bytes for each bucket of the stored adjusted returns.
BUCKET_BYTES = 256 << 20


@dataclass(frozen=True)
class NotebookParams:
    """Parameters of the notebook preset; defaults are the documented ones.

    By default an asset's listing age counts from its first date after
    ``time_start``, so the age gate holds nothing for the first
    ``investable_birth_periods`` months; ``birth_from_full_history`` counts
    from its first date in the whole file instead.
    """

    time_start: str = "1970-01-01"
    bands: tuple = DECILES
    long_window: int = 12
    short_window: int = 1
    investable_birth_periods: int = 60
    min_include_price: float = 5.0
    price_fill_periods: int = 2
    research_start: str = "1950-01-01"
    clip_log_return: float | None = None
    missing_return_penalty: bool = False
    loss_floor: float | None = None
    rank_partitions: int | None = None
    birth_from_full_history: bool = False
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **kw) -> "NotebookParams":
        return replace(self, **kw)


def load_adjusted_daily(spark: SparkSession, landed_dir: str, research_start: str = "1950-01-01") -> DataFrame:
    """Adjusted daily rows, one per asset and date, from a stored table.

    The table is built on first use and again when a landed file it rests on
    has changed. It lies in buckets of ``asset_id``, so per-asset aggregates
    and windows over it need no shuffle.
    """
    table = StoredTable(spark, f"{warehouse_dir(spark, landed_dir)}/adjusted_daily/from={research_start}")
    state, size = source_state(spark, *[landed_path(landed_dir, t) for t in ("security_daily", "delistings")])
    stored = table.current()
    if stored is not None and stored.source == state:
        return table.read()
    rows = adjusted_daily(read_landed(spark, landed_dir, "security_daily"), read_landed(spark, landed_dir, "delistings"),
                          research_start)
    buckets = max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES)
    return table.replace_bucketed(rows, "asset_id", buckets, state)


class NotebookBacktest:
    """Lazily built stages of notebook-preset backtests over ``daily`` adjusted rows.

    ``monthly`` replaces the monthly aggregates. It may hold several
    independent runs, told apart by the ``within`` columns, which then lead
    every result; all of them share one panel, one ranking and one plan.
    """

    def __init__(self, daily: DataFrame, params: NotebookParams = NotebookParams(),
                 universe: DataFrame | None = None, monthly: DataFrame | None = None, within: Sequence[str] = ()):
        self.daily = daily
        self.p = params
        self.universe = universe
        self._monthly = monthly
        self.within = list(within)

    @cached_property
    def monthly(self) -> DataFrame:
        """Per asset and month with data: summed log return, last |price|, first date."""
        if self._monthly is not None:
            m = self._monthly
        else:
            d = self.daily.where(F.col("date") > F.lit(self.p.time_start).cast("date"))
            m = d.groupBy("asset_id", month_index(F.col("date")).alias("m")).agg(*monthly_aggregates())
        if self.universe is not None:
            # restricting per-asset monthly rows equals restricting the daily rows, at a
            # twentieth of the volume and without re-shuffling the daily file by asset
            m = m.join(self.universe.select("asset_id").distinct(), "asset_id", "left_semi")
        if self.p.clip_log_return is not None:
            c = float(self.p.clip_log_return)
            lr = finite_or_null(F.col("log_return"))
            m = m.withColumn("log_return", F.when(lr.isNotNull(), F.least(F.greatest(lr, F.lit(-c)), F.lit(c))))
        return m

    @cached_property
    def signal_panel(self) -> DataFrame:
        """Monthly panel rows with the lagged signal, still in their per-asset partitioning.

        Missing months are absent or NULL, never 0. After each month with
        data up to ``price_fill_periods`` empty months are inserted, so the
        last price can be carried forward into them; no month past the last
        calendar month is created.
        """
        asset = [*self.within, "asset_id"]
        stop = self.monthly.agg(F.max("m")).scalar()
        filled = fill_gaps(self.monthly, asset, "m", 1, {}, max_fill=self.p.price_fill_periods, stop=stop)
        panel = (filled
                 .withColumn("month_price", carried_forward(asset, "m", "_last_price", self.p.price_fill_periods))
                 .withColumn("first_listed", F.min("_first").over(Window.partitionBy(*asset)))
                 .where(F.col("log_return").isNotNull() | F.col("month_price").isNotNull()))
        if self.p.birth_from_full_history:
            births = self.daily.groupBy("asset_id").agg(F.min("date").alias("_birth"))
            if self.universe is not None:
                births = births.join(self.universe.select("asset_id").distinct(), "asset_id", "left_semi")
            panel = panel.join(births, "asset_id").withColumn("first_listed", F.col("_birth")).drop("_birth")
        panel = panel.select(*asset, "m", month_end_from_index(F.col("m")).alias("month"),
                             "log_return", "month_price", "first_listed")
        sig = lagged_trend(asset, "m", "log_return", self.p.long_window, self.p.short_window)
        return panel.withColumn("signal", sig)

    def eligibility(self):
        """Age, price and signal gates of the notebook preset as one condition."""
        p = self.p
        return (F.col("signal").isNotNull()
                & (F.col("first_listed") <= F.last_day(F.add_months(F.col("month"), -p.investable_birth_periods)))
                & F.col("month_price").isNotNull()
                & (F.col("month_price") >= F.lit(float(p.min_include_price))))

    @cached_property
    def _placed(self) -> tuple[DataFrame, DataFrame]:
        """The panel written once, range-sorted by month with the eligible assets first.

        That single write in the checkpoint folder serves the portfolio join,
        the calendar and the exact ranking of the eligible set.
        """
        return place_and_rank(self.signal_panel, [*self.within, "month"], sort_key(F.col("signal")), "asset_id",
                              self.eligibility(), self.p.rank_partitions, "monthly_panel")

    @property
    def panel(self) -> DataFrame:
        """Monthly panel: rows where the log return or the (carried) price is known, with the signal."""
        return self._placed[0]

    @cached_property
    def calendar(self) -> DataFrame:
        """Every month from the first to the last month with data (the panel spans exactly that)."""
        return calendar(self.panel, "m", 1, within=self.within).withColumn("month", month_end_from_index(F.col("m")))

    @property
    def signal(self) -> DataFrame:
        return self.panel

    @property
    def eligible(self) -> DataFrame:
        """Assets investable at each formation month, ranked ascending on the signal (``rank``, ``n``)."""
        return self._placed[1]

    def weights(self, bands: Sequence | None = None) -> DataFrame:
        """Band weights per formation month: lo, hi, month, asset_id, weight, n_eligible."""
        members = band_members(self.eligible, bands or self.p.bands, widen=True)
        return members.select(*self.within, "lo", "hi", "month", "asset_id", "weight", F.col("n").alias("n_eligible"))

    def held(self, weights: DataFrame) -> DataFrame:
        return hold_next_formation(weights, self.eligible, "month", self.within)

    def performance(self, weights: DataFrame | None = None, bands: Sequence | None = None) -> DataFrame:
        bands = bands or self.p.bands
        held = self.held(weights if weights is not None else self.weights(bands))
        per_band = simple_return_by_band(held, self.panel, "asset_id", "month", self.p.missing_return_penalty,
                                         self.within)
        grid = band_grid(self.calendar, "month", bands, self.within)
        perf = on_grid(per_band, grid, "month", ["portfolio_simple_return", "num_holdings", "num_penalties"],
                       self.within)
        return finish_simple(perf, "month", self.p.loss_floor, self.within)

    def long_short_weights(self, long_band, short_band, long_weight: float = 1.0,
                           short_weight: float = -1.0) -> DataFrame:
        """Net book per formation month and asset: long leg × long_weight + short leg × short_weight."""
        legs = self.weights([long_band, short_band])
        lb, sb = _band(long_band), _band(short_band)
        long_leg = legs.where((F.col("lo") == lb[0]) & (F.col("hi") == lb[1]))
        short_leg = legs.where((F.col("lo") == sb[0]) & (F.col("hi") == sb[1]))
        return net_weights([(long_leg, long_weight), (short_leg, short_weight)], ["month", "asset_id"])


def monthly_aggregates() -> list:
    """Per (asset, month): summed adjusted log return (NULL if none), last non-null |price|, first date."""
    price = F.col("price")
    return [
        F.sum("log_return_total").alias("log_return"),
        F.max_by(F.abs(price), F.when(price.isNotNull(), F.col("date"))).alias("_last_price"),
        F.min("date").alias("_first"),
    ]


def monthly_by_start(daily: DataFrame, starts) -> DataFrame:
    """Monthly aggregates for several research starts in one aggregation.

    Each daily row is tagged with every start it falls after (a literal
    array, filtered per row), so one partial aggregate and one shuffle serve
    all starts; the result has a ``time_start`` column.
    """
    arr = F.array(*[F.lit(s).cast("date") for s in starts])
    tagged = daily.withColumn("time_start", F.explode(F.filter(arr, lambda s: F.col("date") > s)))
    return tagged.groupBy("time_start", "asset_id", month_index(F.col("date")).alias("m")).agg(*monthly_aggregates())


def _band(pair):
    a, b = float(pair[0]), float(pair[1])
    return min(a, b), max(a, b)


def book_as_band(book: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """A net book tagged as one pseudo-band so the band machinery can price it."""
    return book.withColumn("lo", F.lit(float(lo))).withColumn("hi", F.lit(float(hi)))


def backtest(spark: SparkSession, landed_dir: str, params: NotebookParams = NotebookParams(),
             daily: DataFrame | None = None, universe: DataFrame | None = None) -> NotebookBacktest:
    """A notebook-preset backtest over the landed folder.

    ``universe`` (a DataFrame with ``asset_id``) restricts the input with a
    semi-join before anything is ranked, so ranks and band sizes count only
    universe assets; the id list is never pasted into the query.
    """
    if daily is None:
        daily = load_adjusted_daily(spark, landed_dir, params.research_start)
    return NotebookBacktest(daily, params, universe)

