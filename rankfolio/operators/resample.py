"""Resampling daily rows to calendar periods.

Sums are partial-aggregated on the map side, so the shuffle moves one row
per (key, period) and partition rather than one per day. Empty periods are
generated per key from its own rows with ``sequence``; nothing is joined
against a cross product of keys and calendar.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import Frequency


def fill_gaps(df: DataFrame, key: Sequence[str], idx: str, step: int, fill: dict[str, Column | None],
              max_fill: int | None = None, stop: Column | None = None) -> DataFrame:
    """Insert the missing periods between each key's consecutive rows.

    ``df`` has one row per (key, idx). Each row is exploded into itself plus
    the empty periods before the key's next row. With ``max_fill`` at most
    that many periods follow a row (also after the key's last row), never
    beyond ``stop``. Inserted rows take the ``fill`` values; other columns
    keep NULL. The window is per key and bounded by the calendar.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(idx)
    to_next = F.lead(idx).over(w) - step
    if max_fill is None:
        last = F.coalesce(to_next, F.col(idx))
    else:
        cap = F.col(idx) + max_fill * step
        if stop is not None:
            cap = F.least(cap, stop)
        last = F.least(to_next, cap)
    exploded = df.withColumn("_to", last).withColumn(
        "_p", F.explode(F.sequence(F.col(idx), F.greatest(F.col(idx), F.col("_to")), F.lit(step))))
    own = F.col("_p") == F.col(idx)
    cols = []
    for c in df.columns:
        if c in key:
            cols.append(F.col(c))
        elif c == idx:
            cols.append(F.col("_p").alias(idx))
        else:
            filler = fill.get(c)
            filler = F.lit(None).cast(df.schema[c].dataType) if filler is None else filler
            cols.append(F.when(own, F.col(c)).otherwise(filler).alias(c))
    return exploded.select(*cols)


def period_sums(daily: DataFrame, key: str, date_col: str, value_col: str, freq: Frequency) -> DataFrame:
    """Sum of non-null values per key and period, with every period inside the key's span.

    Periods run from the one holding the key's first date to the one holding
    its last; periods without a non-null value sum to 0.
    """
    summed = daily.groupBy(key, freq.index(F.col(date_col)).alias("_idx")).agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).alias(value_col))
    filled = fill_gaps(summed, [key], "_idx", freq.step, {value_col: F.lit(0.0)})
    return filled.select(key, freq.label(F.col("_idx")).alias("period_end"), value_col)


def semiannual_sums(daily: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Six-month sums, bins anchored on each key's first month (not calendar halves).

    Bins are unions of whole months, so daily rows are first summed per
    month (partial aggregation), and only the small monthly table is
    windowed per key to find its anchor month.
    """
    from rankfolio.functions.periods import month_end_from_index, month_index

    monthly = daily.groupBy(key, month_index(F.col(date_col)).alias("_m")).agg(F.sum(value_col).alias(value_col))
    m0 = F.min("_m").over(Window.partitionBy(key))
    binned = monthly.withColumn("_idx", m0 + F.ceil((F.col("_m") - m0) / 6) * 6)
    summed = binned.groupBy(key, "_idx").agg(F.coalesce(F.sum(value_col), F.lit(0.0)).alias(value_col))
    filled = fill_gaps(summed, [key], "_idx", 6, {value_col: F.lit(0.0)})
    return filled.select(key, month_end_from_index(F.col("_idx")).alias("period_end"), value_col)


def calendar(indexed: DataFrame, idx: str, step: int, label: Column | None = None,
             within: Sequence[str] = ()) -> DataFrame:
    """Every period index from the smallest to the largest in ``indexed``, for each value of ``within`` if given.

    A min/max (partial aggregates, one tiny final task) exploded into
    a sequence: the result is bounded by the calendar span, not the data.
    """
    bounds = indexed.groupBy(*within).agg(F.min(idx).alias("_lo"), F.max(idx).alias("_hi")).where(F.col("_lo").isNotNull())
    cal = bounds.select(*within, F.explode(F.sequence("_lo", "_hi", F.lit(step))).alias(idx))
    return cal if label is None else cal.withColumn("_label", label)
