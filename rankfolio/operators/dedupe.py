"""Keeping one row per key, chosen by an explicit order.

Spark has no arrival order, so "keep the first" must name what first means
(fetch time, chunk number, array position). The order becomes one number of
fixed width, by which an aggregate picks each column's value. Spark can then
aggregate in a hash table: copies collapse before the shuffle, and no
partition is sorted.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

_INT_SPAN = 10**10


def order_number(df: DataFrame, order: Sequence[str]) -> Column:
    """A decimal that sorts like the columns in ``order``: a timestamp, then up to two integers, each NULL first."""
    kinds = [df.schema[c].dataType for c in order]
    if len(order) > 3 or kinds[0] != TimestampNTZType() or any(k != IntegerType() for k in kinds[1:]):
        raise ValueError(f"no order number for columns {list(order)}: a timestamp and up to two integers are needed")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    number = F.coalesce(F.timestamp_diff("MICROSECOND", epoch, F.col(order[0])), F.lit(-(2**62))).cast("decimal(38,0)")
    for c in order[1:]:
        # an integer and its NULL fill one span of positive numbers
        part = F.coalesce(F.col(c).cast("long") + 2**31 + 1, F.lit(0))
        number = (number * F.lit(_INT_SPAN).cast("decimal(11,0)") + part).cast("decimal(38,0)")
    return number


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one that comes first by ``order``.

    Rows that are equal in key and order must be copies of each other.
    """
    key = list(key)
    numbered = df.withColumn("_order", order_number(df, order))
    picked = numbered.groupBy(*key).agg(*[F.min_by(c, "_order").alias(c) for c in df.columns if c not in key])
    return picked.select(*df.columns)
