"""The date by ticker matrix of every loaded ticker, as rows of arrays and as an export with named columns.

Tickers are numbered by a distributed sort, so no list of them is needed on
the driver. The matrix is put together in blocks of neighbouring tickers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.ranking import rank_within
from rankfolio.plans.module import load_bar_returns
from rankfolio.session import warehouse_dir
from rankfolio.sinks import lineage_cut
from rankfolio.snapshots import StoredTable

COLUMNS = ("daily_return", "log_return", "price")
BLOCK = 64
#: Columns of one exported table.
EXPORT_WIDTH = 1000


def numbered_cells(returns: DataFrame, column: str) -> DataFrame:
    """``date, ticker, number, n, value``: every bar with its ticker's place among all ``n`` tickers by code point."""
    tickers = returns.select("ticker").distinct().withColumn("all", F.lit(0))
    places = rank_within(tickers, "all", F.lit(0), "ticker").select("ticker", F.col("rank").cast("int").alias("number"),
                                                                    F.col("n").cast("int").alias("n"))
    return returns.select("date", "ticker", F.col(column).alias("value")).join(places, "ticker")


def _dense(entries: Column, size: Column, empty: Column) -> Column:
    """An array of ``size`` elements from (place, element) structs; places without one are ``empty``."""
    found = F.map_from_entries(entries)
    return F.when(size > 0, F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.coalesce(F.try_element_at(found, i), empty)))


def matrix_rows(cells: DataFrame) -> DataFrame:
    """One row a date: ``date, n_values, ticker_values``, an array with a place for every ticker."""
    n = F.col("n")
    blocks = (cells.withColumn("block", F.floor(F.col("number") / BLOCK).cast("int")).groupBy("date", "n", "block")
              .agg(F.count("value").alias("n_values"),
                   F.collect_list(F.struct((F.col("number") % BLOCK).alias("at"), "value")).alias("entries"))
              .withColumn("values", _dense(F.col("entries"), F.lit(BLOCK), F.lit(None).cast("double"))))
    none = F.array_repeat(F.lit(None).cast("double"), BLOCK)
    rows = blocks.groupBy("date", "n").agg(F.sum("n_values").alias("n_values"),
                                           F.collect_list(F.struct("block", "values")).alias("blocks"))
    whole = F.flatten(_dense(F.col("blocks"), F.ceil(n / BLOCK).cast("int"), none))
    return rows.select("date", "n_values", F.slice(whole, F.lit(1), n).alias("ticker_values"))


@contextmanager
def _exact_names(spark: SparkSession) -> Iterator[None]:
    """Tickers that differ in case only are different columns."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def export_named_columns(cells: DataFrame, folder: str, width: int = EXPORT_WIDTH) -> list[str]:
    """Write the matrix as Parquet tables of up to ``width`` tickers, each a column under its name.

    The tables lie in sub-folders ``columns=0``, ``columns=1``, ... and share the
    column ``date`` and all its rows. Only one table's names are on the driver
    at a time. Returns the folders.
    """
    spark = cells.sparkSession
    part = F.floor(F.col("number") / width).cast("int")
    stored = StoredTable(spark, f"{folder}/cells")
    stored.replace(cells.withColumn("part", part).repartition("part", "date"), ["part"])
    dates = lineage_cut(cells.select("date").distinct(), "dates")
    written = []
    for folder_of_part in stored.current().folders:
        mine = stored.read([folder_of_part])
        names = [r.ticker for r in mine.select("ticker", "number").distinct().orderBy("number").collect()]
        out = f"{folder}/columns={folder_of_part.rsplit('=', 1)[1]}"
        with _exact_names(spark):
            wide = mine.groupBy(F.col("date").alias("bar time")).pivot("ticker", names).agg(F.first("value"))
            table = dates.join(wide, dates["date"] == wide["bar time"], "left").drop("bar time")
            StoredTable(spark, out).replace(table)
        written.append(out)
    return written


def full_return_matrix(spark: SparkSession, landed_dir: str, column: str = "daily_return",
                       warehouse: str | None = None) -> DataFrame:
    """Daily returns (or log returns, or prices) of every loaded ticker by date, also exported with named columns."""
    if column not in COLUMNS:
        raise ValueError(f"column must be one of {COLUMNS}, not {column!r}")
    cells = lineage_cut(numbered_cells(load_bar_returns(spark, landed_dir), column), "matrix_cells")
    export_named_columns(cells, f"{warehouse or warehouse_dir(spark, landed_dir)}/return_matrix/{column}")
    return matrix_rows(cells)
