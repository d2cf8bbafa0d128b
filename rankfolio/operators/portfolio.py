"""From band weights to per-band monthly performance.

Weights are sparse rows ``(lo, hi, period, asset, weight)``. Holding them,
joining returns and summing per band are equi-joins and partial aggregates;
the per-band series that remain are one row per band and calendar period,
so their windows are small.

Independent runs can share one table: ``within`` names the columns that tell
them apart (a research start, say), and nothing crosses from one to another.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import simple_from_log
from rankfolio.operators.ranking import bands_array

BAND = ["lo", "hi"]


def hold_next_formation(weights: DataFrame, formation: DataFrame, period: str,
                        within: Sequence[str] = ()) -> DataFrame:
    """Weights formed at one formation period, held in the next formation period.

    ``formation`` lists the formation periods (periods where ranking had at
    least one candidate), which can skip calendar periods; a period that is
    not a formation period holds nothing and the last formation's weights
    are never held. The period list is bounded by the calendar, so its
    ordering window runs in one small task and it is broadcast.
    """
    periods = formation.select(*within, period).distinct()
    nxt = periods.withColumn("_held", F.lead(period).over(Window.partitionBy(*within).orderBy(period)))
    shifted = weights.join(F.broadcast(nxt), [*within, period]).where(F.col("_held").isNotNull())
    return (shifted.withColumnRenamed(period, "formed_" + period)
                   .withColumnRenamed("_held", period))


def band_grid(calendar: DataFrame, period: str, bands: Iterable[Sequence[float]],
              within: Sequence[str] = ()) -> DataFrame:
    """Every band paired with every calendar period (bands x calendar, both small)."""
    return (calendar.select(*within, period, F.explode(bands_array(bands)).alias("_b"))
                    .select(*within, F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"), period))


def simple_return_by_band(held: DataFrame, returns: DataFrame, asset: str, period: str,
                          penalty: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Σ weight × (exp(log_return) - 1) per band and period.

    A held asset with no return adds 0 (weights are not rescaled), or, with
    ``penalty``, loses everything when its weight is positive. Counts the
    names held (non-zero weights, with or without a return) and penalties.
    """
    joined = held.join(returns.select(*within, asset, period, "log_return"), [*within, asset, period], "left")
    simple = simple_from_log(F.col("log_return"))
    missing = F.col("log_return").isNull() & (F.col("weight") > 0)
    if penalty:
        simple = F.when(missing, F.lit(-1.0)).otherwise(simple)
    contribution = F.coalesce(F.col("weight") * simple, F.lit(0.0))
    return joined.groupBy(*within, *BAND, period).agg(
        F.sum(contribution).alias("portfolio_simple_return"),
        F.count_if(F.col("weight") != 0).alias("num_holdings"),
        F.count_if(missing).alias("num_penalties"),
    )


def log_return_by_band(held: DataFrame, returns: DataFrame, asset: str, period: str) -> DataFrame:
    """Σ weight × log_return per band and period (the module preset's approximation)."""
    joined = held.join(returns.select(asset, period, "log_return"), [asset, period], "left")
    return joined.groupBy(*BAND, period).agg(
        F.coalesce(F.sum(F.col("weight") * F.col("log_return")), F.lit(0.0)).alias("portfolio_log_return"))


def on_grid(per_band: DataFrame, grid: DataFrame, period: str, zero_cols: Sequence[str],
            within: Sequence[str] = ()) -> DataFrame:
    """Per-band results on every calendar period; periods with nothing held get 0."""
    out = grid.join(per_band, [*within, *BAND, period], "left")
    for c in zero_cols:
        dtype = per_band.schema[c].dataType
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(dtype)))
    return out


def trim_warmup(perf: DataFrame, period: str, value: str, within: Sequence[str] = ()) -> DataFrame:
    """Drop each band's periods before its first non-zero value; an all-zero band is kept whole."""
    first = F.min(F.when(F.col(value) != 0, F.col(period))).over(Window.partitionBy(*within, *BAND))
    return (perf.withColumn("_first", first)
                .where(F.col("_first").isNull() | (F.col(period) >= F.col("_first")))
                .drop("_first"))


def compound(perf: DataFrame, period: str, log_col: str = "portfolio_log_return",
             start_index: float = 100.0, null_on_missing: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """Running sum of log returns and the index level start × exp(sum).

    A period whose own log return is NULL (a loss of 100% or more) gets a NULL
    cumulative return and index; compounding then resumes from the sum of
    the remaining periods, as if that period had not happened.
    """
    w = (Window.partitionBy(*within, *BAND).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = F.sum(log_col).over(w)
    if null_on_missing:
        cum = F.when(F.col(log_col).isNotNull(), cum)
    return (perf.withColumn("cumulative_log_return", cum)
                .withColumn("index_level", F.lit(start_index) * F.exp(F.col("cumulative_log_return"))))


def finish_simple(perf: DataFrame, period: str, floor: float | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Notebook-preset ending: optional loss floor, warm-up trim, log return, compounding."""
    if floor is not None:
        perf = perf.withColumn("portfolio_simple_return", F.greatest(F.col("portfolio_simple_return"), F.lit(floor)))
    perf = trim_warmup(perf, period, "portfolio_simple_return", within)
    r = F.col("portfolio_simple_return")
    perf = perf.withColumn("portfolio_log_return", F.when(r > -1, F.log1p(r)))
    return compound(perf, period, within=within)


def net_weights(legs: Sequence[tuple[DataFrame, float]], keys: Sequence[str]) -> DataFrame:
    """Σ multiplier × weight per key over several legs; a missing side counts 0.

    Used for long/short books: an asset in both legs nets out. Rows whose net
    weight is exactly 0 are dropped.
    """
    scaled = None
    for df, mult in legs:
        part = df.select(*keys, (F.col("weight") * F.lit(float(mult))).alias("weight"))
        scaled = part if scaled is None else scaled.unionByName(part)
    return scaled.groupBy(*keys).agg(F.sum("weight").alias("weight")).where(F.col("weight") != 0)

