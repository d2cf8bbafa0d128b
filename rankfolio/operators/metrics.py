"""Risk and benchmark-relative statistics of per-band return series.

Every statistic is a grouped aggregate or a window per band; the series are
one row per band and period, so these stages are small however large the
asset universe is. Undefined values come back as NULL; the explicit zeros
(Sharpe with zero volatility, beta with zero benchmark variance, information
ratio with zero tracking error) follow the documented conventions.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import nan_to_null


def _series_window(key: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*key).orderBy(order)


def drawdown(perf: DataFrame, key: Sequence[str], order: str, ret: str = "portfolio_simple_return") -> DataFrame:
    """Wealth, running peak and drawdown from the running peak.

    Wealth is the running product of (1 + r) — never exp of a log sum, since
    long/short wealth can go negative. The peak excludes the starting wealth
    of 1, so a first-period loss is no drawdown.
    """
    w = _series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = perf.withColumn("wealth", F.product(F.lit(1.0) + F.col(ret)).over(w))
    out = out.withColumn("peak", F.max("wealth").over(w))
    return out.withColumn("drawdown", F.when(F.col("peak") != 0, F.col("wealth") / F.col("peak") - 1))


def rolling_std(key: Sequence[str], order: str, value: str, window: int) -> Column:
    """Sample standard deviation over this row and the previous window-1 rows; NULL until full."""
    w = _series_window(key, order).rowsBetween(-(window - 1), Window.currentRow)
    return F.when(F.count(value).over(w) == window, F.stddev_samp(value).over(w))


def rolling_corr(key: Sequence[str], order: str, x: str, y: str, window: int) -> Column:
    """Pearson correlation over the last ``window`` rows; NULL until full or with a constant side."""
    w = _series_window(key, order).rowsBetween(-(window - 1), Window.currentRow)
    sx, sy = F.stddev_samp(x).over(w), F.stddev_samp(y).over(w)
    full = F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).over(w) == window
    return F.when(full & (sx > 0) & (sy > 0), F.covar_samp(x, y).over(w) / (sx * sy))


def absolute_statistics(perf: DataFrame, key: Sequence[str], periods_per_year: int = 12,
                        risk_free_rate: float = 0.0, ret: str = "portfolio_simple_return",
                        order: str = "month") -> DataFrame:
    """Geometric annual return, annualised volatility, Sharpe ratio and maximum drawdown per band."""
    dd = drawdown(perf, key, order, ret)
    r = F.col(ret)
    n = F.count(r)
    growth = F.product(F.lit(1.0) + r)
    stats = dd.groupBy(*key).agg(
        n.alias("n_periods"),
        F.when(growth >= 0, F.pow(growth, F.lit(float(periods_per_year)) / n) - 1).alias("annual_return"),
        (F.stddev_samp(r) * math.sqrt(periods_per_year)).alias("annual_volatility"),
        F.min("drawdown").alias("max_drawdown"),
    )
    vol, ann = F.col("annual_volatility"), F.col("annual_return")
    sharpe = (F.when(ann.isNull() | vol.isNull(), F.lit(None).cast("double"))
              .when(vol == 0, F.lit(0.0))
              .otherwise((ann - F.lit(risk_free_rate)) / vol))
    return stats.withColumn("annual_return", nan_to_null(ann)).withColumn("sharpe", sharpe).select(
        *key, "n_periods", "annual_return", "annual_volatility", "sharpe", "max_drawdown")


def holding_period_statistics(perf: DataFrame, key: Sequence[str], log_ret: str = "portfolio_log_return") -> DataFrame:
    """Mean and sample deviation of per-period log returns, and the mean as a simple return.

    Periods without a return are left out; a key that has no others keeps its row, with NULL statistics.
    """
    r = F.col(log_ret)
    out = perf.groupBy(*key).agg(F.avg(r).alias("mean_log_return"), F.stddev_samp(r).alias("stddev_log_return"))
    return out.select(*key, "mean_log_return", (F.exp("mean_log_return") - 1).alias("mean_simple_return"),
                      "stddev_log_return")


def relative_statistics(aligned: DataFrame, key: Sequence[str], periods_per_year: int = 12,
                        risk_free_rate: float = 0.0, s: str = "strategy_return",
                        b: str = "benchmark_return") -> DataFrame:
    """Beta, correlation, annualised means, Jensen alpha, tracking error and information ratio.

    Over aligned periods only; bands with fewer than two aligned rows give
    no row. Means are annualised as (1 + mean)^p - 1.
    """
    p = float(periods_per_year)
    rf = F.lit(float(risk_free_rate))
    sc, bc = F.col(s), F.col(b)
    agg = aligned.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_aligned"),
        F.avg(sc).alias("_ms"), F.avg(bc).alias("_mb"),
        F.covar_samp(sc, bc).alias("_cov"), F.var_samp(bc).alias("_vb"), F.var_samp(sc).alias("_vs"),
        F.stddev_samp(sc - bc).alias("_te"),
    ).where(F.col("n_aligned") >= 2)
    strategy_ann = F.pow(F.lit(1.0) + F.col("_ms"), p) - 1
    benchmark_ann = F.pow(F.lit(1.0) + F.col("_mb"), p) - 1
    beta = F.when(F.col("_vb") == 0, F.lit(0.0)).otherwise(F.col("_cov") / F.col("_vb"))
    corr = F.when((F.col("_vb") > 0) & (F.col("_vs") > 0), F.col("_cov") / F.sqrt(F.col("_vb") * F.col("_vs")))
    te = F.col("_te") * math.sqrt(periods_per_year)
    out = (agg.withColumn("strategy_ann", strategy_ann).withColumn("benchmark_ann", benchmark_ann)
              .withColumn("beta", beta).withColumn("correlation", corr).withColumn("tracking_error", te))
    alpha = F.col("strategy_ann") - (rf + F.col("beta") * (F.col("benchmark_ann") - rf))
    ir = F.when(F.col("tracking_error") == 0, F.lit(0.0)).otherwise(
        (F.col("strategy_ann") - F.col("benchmark_ann")) / F.col("tracking_error"))
    return out.withColumn("alpha", alpha).withColumn("information_ratio", ir).select(
        *key, "n_aligned", "beta", "correlation", "strategy_ann", "benchmark_ann", "alpha", "tracking_error",
        "information_ratio")


def t_value(mean: str, stddev: str, n: str) -> Column:
    """Mean over its standard error; NULL where the deviation is 0 or undefined."""
    return F.try_divide(F.col(mean), F.nullif(F.col(stddev), F.lit(0.0)) / F.sqrt(n))
