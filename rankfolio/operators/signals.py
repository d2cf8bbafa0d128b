"""Trailing-return signals over a per-asset period index.

Windows are range frames on an integer period index partitioned by asset,
so a missing period is simply absent from the frame; a count guard turns
"every period in the lookback has a return" into a condition. The asset may be
one key column or several.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def lagged_trend(asset: str | Sequence[str], idx: str, value: str, long_window: int = 12, short_window: int = 1) -> Column:
    """Sum of r[t-L .. t-1] minus sum of r[t-S .. t-1], i.e. r[t-L .. t-S-1].

    NULL unless all L returns r[t-L .. t-1] exist (the notebook preset: the
    returns are lagged one period before the rolling sums).
    """
    base = Window.partitionBy(asset).orderBy(idx)
    long_w = base.rangeBetween(-long_window, -1)
    short_w = base.rangeBetween(-short_window, -1)
    complete = F.count(value).over(long_w) == long_window
    return F.when(complete, F.sum(value).over(long_w) - F.coalesce(F.sum(value).over(short_w), F.lit(0.0)))


def current_trend(asset: str | Sequence[str], idx: str, value: str, window: int = 12, skip: int = 1, step: int = 1) -> Column:
    """Sum of r[t-W+1 .. t] minus sum of r[t-S+1 .. t], i.e. r[t-W+1 .. t-S].

    NULL unless all W returns r[t-W+1 .. t] exist (the module preset: no lag
    before the rolling sums). ``step`` is the index distance between periods.
    """
    base = Window.partitionBy(asset).orderBy(idx)
    long_w = base.rangeBetween(-(window - 1) * step, 0)
    short_w = base.rangeBetween(-(skip - 1) * step, 0)
    complete = F.count(value).over(long_w) == window
    return F.when(complete, F.sum(value).over(long_w) - F.sum(value).over(short_w))


def carried_forward(asset: str | Sequence[str], idx: str, value: str, limit: int) -> Column:
    """Latest non-null value at most ``limit`` periods back (this period included)."""
    w = Window.partitionBy(asset).orderBy(idx).rangeBetween(-limit, 0)
    return F.last(value, ignorenulls=True).over(w)
