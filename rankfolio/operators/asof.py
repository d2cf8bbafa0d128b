"""Point-in-time lookups: the record that was current on a row's date."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(rows: DataFrame, history: DataFrame, key: str, at: str, since: str,
                        columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the key's latest ``history`` record dated on or before ``at``.

    A record counts as a whole: a NULL in it stays NULL, older records are not
    consulted. Without a record all columns are NULL. Both sides are put in
    one time line per key and read once in order, so no row is paired with
    every record of its key. A key's rows are bounded by the calendar.
    """
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    known = history.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*columns).alias("_record"))
    timeline = asked.unionByName(known, allowMissingColumns=True)
    so_far = (Window.partitionBy("_key").orderBy("_at", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = timeline.withColumn("_latest", F.last("_record", ignorenulls=True).over(so_far))
    return matched.where(F.col("_row").isNotNull()).select(
        "_row.*", *[F.col("_latest")[c].alias(c) for c in columns])
