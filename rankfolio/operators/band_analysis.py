"""What signal bands hold, how fast they change and what their members earn later.

Inputs are the sparse member rows ``(lo, hi, month, asset_id, ...)`` of a
ranking. Everything is first reduced to one row per band and month, with
partial aggregates, before any series of months is formed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import month_index
from rankfolio.functions.returns import simple_from_log

BAND = ["lo", "hi"]


def capitalisation_weights(members: DataFrame) -> DataFrame:
    """Members weighted by ``market_cap`` within their band and month; one without a value isn't held."""
    valued = members.where(F.col("market_cap").isNotNull())
    totals = valued.groupBy(*BAND, "month").agg(F.sum("market_cap").alias("_total"))
    return valued.join(totals, [*BAND, "month"]).select(
        *BAND, "month", "asset_id", (F.col("market_cap") / F.col("_total")).alias("weight"))


def turnover(weights: DataFrame, formation: DataFrame) -> DataFrame:
    """Per band and formation month, how much of it changed since the formation month before.

    ``turnover`` is half the sum of absolute weight changes: 0 unchanged, 1
    fully replaced. ``formation`` lists the formation months; the first one
    has nothing to compare with and gives no row. The month list is bounded
    by the calendar and broadcast.
    """
    in_order = Window.orderBy("month")
    months = formation.select("month").distinct().select(
        "month", F.lag("month").over(in_order).alias("previous_month"), F.lead("month").over(in_order).alias("_next"))
    dated = weights.join(F.broadcast(months), "month")
    none = F.lit(0.0)
    now = dated.where(F.col("previous_month").isNotNull()).select(
        *BAND, "month", "previous_month", "asset_id", F.col("weight").alias("_now"), none.alias("_before"))
    before = dated.where(F.col("_next").isNotNull()).select(
        *BAND, F.col("_next").alias("month"), F.col("month").alias("previous_month"), "asset_id",
        none.alias("_now"), F.col("weight").alias("_before"))
    per_asset = now.unionByName(before).groupBy(*BAND, "month", "previous_month", "asset_id").agg(
        F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
    held, was_held = F.col("_now") != 0, F.col("_before") != 0
    return per_asset.groupBy(*BAND, "month", "previous_month").agg(
        (F.sum(F.abs(F.col("_now") - F.col("_before"))) / 2).alias("turnover"),
        F.count_if(held & ~was_held).alias("n_bought"),
        F.count_if(~held & was_held).alias("n_sold"),
        F.count_if(held & was_held).alias("n_kept"))


def forward_returns(members: DataFrame, panel: DataFrame, horizons: int = 12) -> DataFrame:
    """Per band and horizon: mean and deviation, over formation months, of the members' mean future return.

    ``panel`` has one row per asset and month index ``m``, members' formation
    months included; a month without a return counts 0. Formations whose
    horizon ends after the panel's last month are left out.
    """
    steps = range(1, horizons + 1)
    ahead = Window.partitionBy("asset_id").orderBy("m")
    future = panel.select("asset_id", "m", *[
        F.coalesce(F.sum("log_return").over(ahead.rangeBetween(1, h)), F.lit(0.0)).alias(f"_h{h}") for h in steps])
    per_month = members.select(*BAND, "asset_id", "m").join(future, ["asset_id", "m"]).groupBy(*BAND, "m").agg(
        *[F.avg(simple_from_log(F.col(f"_h{h}"))).alias(f"_h{h}") for h in steps])
    spans = per_month.select(*BAND, "m", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"_h{h}").alias("r")) for h in steps])).alias("_f"))
    last = panel.agg(F.max("m")).scalar()
    return spans.where(F.col("m") + F.col("_f.horizon") <= last).groupBy(*BAND, F.col("_f.horizon").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n_formations"), F.avg("_f.r").alias("mean_return"),
        F.stddev_samp("_f.r").alias("stddev_return"))


def overlapping_spreads(members: DataFrame, panel: DataFrame, winners: tuple[float, float], losers: tuple[float, float],
                        holdings: Sequence[int]) -> DataFrame:
    """Monthly winner-minus-loser return of books that hold the last ``holding`` formations side by side.

    ``members`` has the two bands per ``lookback`` and formation month index
    ``m``; they are held unchanged for ``holding`` months. A month needs every
    one of its formations and lies within the panel. A member without a return
    counts 0. Only one row per lookback, formation and age leaves the first
    aggregate, so the holding periods share all work on assets.
    """
    last = panel.agg(F.max("m")).scalar()
    held = (members.select("lookback", "lo", "hi", "asset_id", F.col("m").alias("formed"),
                           F.explode(F.sequence(F.lit(1), F.lit(max(holdings)))).alias("age"))
            .withColumn("m", F.col("formed") + F.col("age")).where(F.col("m") <= last))
    simple = F.coalesce(simple_from_log(F.col("log_return")), F.lit(0.0))
    is_band = lambda band: (F.col("lo") == float(band[0])) & (F.col("hi") == float(band[1]))
    spreads = (held.join(panel.select("asset_id", "m", "log_return"), ["asset_id", "m"], "left")
               .groupBy("lookback", "formed", "age", "m")
               .agg((F.avg(F.when(is_band(winners), simple)) - F.avg(F.when(is_band(losers), simple))).alias("spread")))
    lengths = F.array(*[F.lit(int(h)) for h in holdings])
    return (spreads.withColumn("holding", F.explode(F.filter(lengths, lambda h: h >= F.col("age"))))
            .groupBy("lookback", "holding", "m").agg(F.avg("spread").alias("spread"), F.count("spread").alias("_n"))
            .where(F.col("_n") == F.col("holding")).drop("_n"))


def trailing_volatility(daily: DataFrame, wanted: DataFrame, months: int = 6, days_per_year: int = 252) -> DataFrame:
    """Annualised deviation of each asset's daily log returns over the ``months`` calendar months before ``m``.

    ``wanted`` lists (asset_id, m); the result adds ``volatility``, NULL with
    fewer than two returns. Days collapse to one count, mean and sum of squared
    deviations a month, and these combine exactly, so no day is read twice.
    """
    r = F.col("log_return_total")
    monthly = (daily.where(r.isNotNull()).groupBy("asset_id", month_index(F.col("date")).alias("_m"))
               .agg(F.count(r).alias("n"), F.avg(r).alias("mean"), (F.var_pop(r) * F.count(r)).alias("ss")))
    ahead = monthly.withColumn("m", F.explode(F.sequence(F.col("_m") + 1, F.col("_m") + months)))
    near = wanted.select("asset_id", "m").distinct().join(ahead, ["asset_id", "m"], "left")
    parts = near.groupBy("asset_id", "m").agg(
        F.sum("n").alias("n"), F.sum("ss").alias("within"),
        # the spread between months, from the months' means weighted by their days
        F.collect_list(F.struct("n", "mean")).alias("months"))
    mean = F.aggregate("months", F.lit(0.0), lambda acc, x: acc + x["n"] * x["mean"]) / F.col("n")
    between = F.aggregate("months", F.lit(0.0), lambda acc, x: acc + x["n"] * F.pow(x["mean"] - F.col("_mean"), F.lit(2)))
    return parts.withColumn("_mean", mean).select(
        "asset_id", "m",
        F.when(F.col("n") > 1, F.sqrt((F.col("within") + between) / (F.col("n") - 1) * days_per_year)).alias("volatility"))


def distributions(members: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per band, month and measure: member count, values known, and their mean, quartiles and range.

    Quartiles interpolate linearly between neighbouring values. A group is
    one band of one month, so its size is bounded by the number of assets.
    """
    long = members.select(*BAND, "month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])).alias("_v"))
    value = F.col("_v.value")
    stats = long.groupBy(*BAND, "month", F.col("_v.measure").alias("measure")).agg(
        F.count(F.lit(1)).alias("n_members"), F.count(value).alias("n_values"), F.avg(value).alias("mean_value"),
        F.min(value).alias("min_value"), F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(value).alias("max_value"))
    return stats.select(*BAND, "month", "measure", "n_members", "n_values", "mean_value", "min_value",
                        F.get("_q", F.lit(0)).alias("p25"), F.get("_q", F.lit(1)).alias("median"),
                        F.get("_q", F.lit(2)).alias("p75"), "max_value")


def series_sensitivity(perf: DataFrame, observations: DataFrame) -> DataFrame:
    """Correlation and slope of each band's return on the changes of every observed series.

    A series' value for a month is its latest one in it; a change spans the
    months since the series' previous value, and the band's return is
    compounded over the same months. Spans that the band doesn't cover whole
    are left out. All tables here are bounded by the calendar and the number
    of series.
    """
    monthly = observations.where(F.col("value").isNotNull()).groupBy(
        "series_id", "series_name", month_index(F.to_date("date")).alias("m")).agg(
        F.max_by("value", "date").alias("value"))
    in_order = Window.partitionBy("series_id").orderBy("m")
    spans = monthly.select(
        "series_id", "series_name", "m", "value", F.lag("m").over(in_order).alias("_from"),
        (F.col("value") - F.lag("value").over(in_order)).alias("change")).where(F.col("_from").isNotNull())
    months = spans.withColumn("_end", F.col("m")).withColumn("m", F.explode(F.sequence(F.col("_from") + 1, F.col("m"))))
    returns = perf.select(*BAND, month_index(F.col("month")).alias("m"), "portfolio_simple_return")
    pairs = months.join(returns, "m").groupBy(*BAND, "series_id", "series_name", "_from", "_end", "change", "value").agg(
        (F.product(F.lit(1.0) + F.col("portfolio_simple_return")) - 1).alias("r"),
        F.count("portfolio_simple_return").alias("_n")).where(F.col("_n") == F.col("_end") - F.col("_from"))
    # changes of a steady series differ by rounding only, in proportion to its values
    varies = F.max("change") - F.min("change") > F.lit(1e-12) * F.max(F.abs("value"))
    stats = pairs.groupBy(*BAND, "series_id", "series_name").agg(
        F.count(F.lit(1)).alias("n_pairs"), varies.alias("_varies"), F.covar_samp("r", "change").alias("_cov"),
        F.var_samp("change").alias("_vc"), F.var_samp("r").alias("_vr")).where(F.col("n_pairs") >= 2)
    return stats.select(
        *BAND, "series_id", "series_name", "n_pairs",
        F.when(F.col("_varies") & (F.col("_vr") > 0), F.col("_cov") / F.sqrt(F.col("_vc") * F.col("_vr"))).alias(
            "correlation"),
        F.when(F.col("_varies"), F.col("_cov") / F.col("_vc")).alias("slope"))
