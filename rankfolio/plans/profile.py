"""Quick profiles of landed tables: row counts, per-asset counts and a sorted head."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.schemas import LANDED
from rankfolio.sources.landed import read_landed

PROFILED_TABLES = ("security_daily", "security_names", "delistings", "firm_ratios", "index_daily", "fund_bars",
                   "price_bars", "chart_payloads", "symbol_lines", "fetch_log", "macro_obs", "macro_names")


def fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a whole row: its values and which of them are missing."""
    values = [F.col(c) for c in columns]
    missing = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*values, *missing).alias("_a"), F.xxhash64(*missing, F.lit("second"), *reversed(values)).alias("_b")]


def table_row_counts(spark: SparkSession, landed_dir: str, tables=PROFILED_TABLES) -> DataFrame:
    """Rows and distinct rows per landed table.

    One aggregate per table over 128-bit fingerprints: each distinct row
    counts once (copies combine on the map side), and summing the group sizes
    gives the row count. However wide a table, 24 bytes a row are shuffled.
    """
    out = None
    for name in tables:
        if name not in LANDED:
            raise ValueError(f"unknown table {name!r}")
        df = read_landed(spark, landed_dir, name)
        groups = df.groupBy(*fingerprint(df.columns)).agg(F.count(F.lit(1)).alias("_n"))
        row = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                         F.count(F.lit(1)).alias("distinct_rows"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        out = row if out is None else out.unionByName(row)
    return out


def rows_per_asset(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows, distinct dates, repeats and NULL returns per asset of the vendor daily file."""
    daily = read_landed(spark, landed_dir, "security_daily")
    counts = daily.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_dates"),
        F.count_if(F.col("ret").isNull()).alias("n_null_ret"))
    return counts.select("asset_id", "n_rows", "n_dates", (F.col("n_rows") - F.col("n_dates")).alias("n_repeats"),
                         "n_null_ret")


def table_head(spark: SparkSession, landed_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the vendor daily file in key order (a top-n, not a full sort)."""
    daily = read_landed(spark, landed_dir, "security_daily")
    return daily.orderBy("asset_id", "date", "ret", "price", "exchange_code").limit(n)
