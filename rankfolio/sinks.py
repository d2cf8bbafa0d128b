"""Writing stored tables: whole-table replacement, per-key replacement, and appends.

Stored tables are kept as versions (:mod:`rankfolio.snapshots`): rows are
written first and become the table last. A failed write leaves the old table
readable, other keys' files are never touched, and a job may read the table
it replaces.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.session import checkpoint_dir
from rankfolio.snapshots import StoredTable


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was stored at ``path``: a version of a table, or plain Parquet files of an earlier release."""
    table = StoredTable(spark, path)
    return table.current() is not None or _plain_files(table)


def _plain_files(table: StoredTable) -> bool:
    return bool(table.files.list(f"{table.path}/*.parquet") or table.files.list(f"{table.path}/*=*"))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the whole table; if that fails midway, the old one stays. A rerun on the same input gives the same rows."""
    return StoredTable(df.sparkSession, path).replace(df, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace only the partitions present in ``df``; every other key keeps its files.

    To empty a key, pass one row for it whose other columns are NULL (see ``emptied``).
    """
    table = StoredTable(df.sparkSession, path)
    if table.current() is None and _plain_files(table):
        table.replace(df.sparkSession.read.schema(df.schema).parquet(path), partition_by)
    return table.replace_partitions(df, partition_by)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a stored table."""
    table = StoredTable(spark, path)
    return spark.read.parquet(path) if table.current() is None and _plain_files(table) else table.read()


def emptied(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for each key without any in ``rows``, its other columns NULL, so that the key is replaced too."""
    missing = keys.distinct().join(rows.select(*keys.columns).distinct(), keys.columns, "left_anti")
    return missing.select(*[F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in rows.schema])


def append_new_rows(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append the rows of ``df`` whose key is not stored yet; create the table if absent.

    Keys compare NULL-safely. Running twice with the same input adds nothing
    the second time. Returns the number of appended rows.
    """
    spark = df.sparkSession
    table = StoredTable(spark, path)
    if table.current() is None and _plain_files(table):
        table.replace(spark.read.parquet(path))
    if table.current() is not None:
        stored = table.read().select(*[F.col(k).alias(f"_s_{k}") for k in key]).distinct()
        same = None
        for k in key:
            cond = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
            same = cond if same is None else same & cond
        df = df.join(stored, same, "left_anti")
    return table.append(df)


def lineage_cut(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches. The plan runs once (a
    reliable ``checkpoint()`` would run it twice unless cached), the files
    live where every executor can reach them, and the returned DataFrame
    has no lineage back to the inputs. Never a machine-local checkpoint:
    executors can be lost at any time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
