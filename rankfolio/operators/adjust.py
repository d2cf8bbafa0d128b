"""Delisting-adjusted daily returns from the vendor daily file.

The daily file is shuffled once, on (asset_id, date), by an aggregate that
collapses exact copies on the map side: however many copies of a row
arrive, each map task forwards one. The delisting lookup joins on the same
keys and so reuses that partitioning. Monthly aggregates downstream combine
partially before their own (much smaller) shuffle. After de-duplication an
asset's rows are bounded by the trading calendar (about 250 a year), so the
per-asset name join cannot meet a hot partition either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.returns import raw_log_return, safe_log_return, total_return

MAIN_EXCHANGES = (1, 2, 3)
DELISTING_COLUMNS = ("dlret", "dlretx", "dlstcd", "dlprc")


def one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, for tables in which rows with equal keys are copies of each other.

    ``first`` of fixed-width columns is a plain hash aggregate: copies
    collapse before the shuffle, and nothing is sorted.
    """
    rest = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)


def main_exchange_rows(daily: DataFrame, start: str | dt.date = "1950-01-01") -> DataFrame:
    """Rows listed on the three main exchanges from ``start`` on, each asset and date once.

    Both predicates reach the Parquet scan.
    """
    kept = daily.where(F.col("exchange_code").isin(*MAIN_EXCHANGES) & (F.col("date") >= F.lit(start).cast("date")))
    return one_per_key(kept, ["asset_id", "date"])


def attach_delistings(daily: DataFrame, delistings: DataFrame) -> DataFrame:
    """Delisting columns from the record with the same asset and exactly that date.

    A left equi-join on (asset_id, date), the keys the daily rows are
    already partitioned on; records whose date matches no daily row vanish.
    """
    dl = delistings.dropDuplicates().select("asset_id", "date", *DELISTING_COLUMNS)
    return daily.join(dl, ["asset_id", "date"], "left").select(*daily.columns, *DELISTING_COLUMNS)


def with_adjusted_returns(df: DataFrame) -> DataFrame:
    """Adds the raw log return, the delisting-compounded return and its log."""
    return (df.withColumn("log_return_raw", raw_log_return(F.col("ret")))
              .withColumn("returns_total", total_return(F.col("ret"), F.col("dlret")))
              .withColumn("log_return_total", safe_log_return(F.col("returns_total"))))


def adjusted_daily(daily: DataFrame, delistings: DataFrame, start: str | dt.date = "1950-01-01") -> DataFrame:
    """One adjusted row per (asset_id, date): the input of every return aggregate.

    Name history does not change these values, so the interval join is left
    out here; :func:`point_in_time_names` adds it for the stored table.
    """
    return with_adjusted_returns(attach_delistings(main_exchange_rows(daily, start), delistings))


def point_in_time_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left interval join: the ticker and name valid on each row's date.

    Both bounds are inclusive. No interval gives NULL names; overlapping
    intervals give one row each. ``asset_id`` is the equi-key and the date
    range a residual condition, so this is a sort-merge (or, for a small
    name table, broadcast) join, never a nested loop.
    """
    n = names.dropDuplicates().alias("n")
    d = df.alias("d")
    cond = (F.col("d.asset_id") == F.col("n.asset_id")) & F.col("d.date").between(F.col("n.valid_from"),
                                                                                   F.col("n.valid_to"))
    return d.join(n, cond, "left").select("d.*", F.col("n.ticker"), F.col("n.company_name"))


ADJUSTED_COLUMNS = [
    "asset_id", "date", "ticker", "company_name", "ret", "price", "exchange_code", "log_return_raw",
    "dlret", "dlretx", "dlstcd", "dlprc", "returns_total", "log_return_total",
]
