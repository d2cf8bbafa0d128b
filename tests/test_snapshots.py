"""Stored tables survive failed writes and are rebuilt only when their input changes."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankfolio.plans import notebook
from rankfolio.sinks import append_new_rows, overwrite_table, read_stored, replace_partitions
from rankfolio.snapshots import StoredTable


def rows(df):
    return sorted(map(tuple, df.collect()))


def broken(df):
    """The same rows, but the job fails at one of them after others are written."""
    return df.unionByName(df.limit(1).withColumn("n", F.raise_error(F.lit("lost input")).cast("int")))


@pytest.fixture()
def stored(spark, scratch):
    path = f"{scratch}/table"
    table = spark.createDataFrame([("007", 1), ("007", 2), ("b", 3)], "key string, n int")
    return path, overwrite_table(table, path, ["key"])


def test_a_failed_write_leaves_the_old_table(spark, stored):
    path, table = stored
    new = spark.range(100).select(F.lit("007").alias("key"), F.col("id").cast("int").alias("n")).repartition(4)
    for write in (lambda: overwrite_table(broken(new), path), lambda: replace_partitions(broken(new), path, ["key"])):
        with pytest.raises(PySparkException):
            write()
        assert rows(read_stored(spark, path)) == [("007", 1), ("007", 2), ("b", 3)]


def test_a_job_may_replace_the_table_it_reads(spark, stored):
    path, table = stored
    assert rows(replace_partitions(table.where("n = 2").withColumn("n", F.col("n") * 10), path, ["key"])) == [
        ("007", 20), ("b", 3)]
    # a plan over the old version still finds its files
    assert rows(table) == [("007", 1), ("007", 2), ("b", 3)]
    assert len(StoredTable(spark, path).unused_snapshots()) == 0
    overwrite_table(table, path)
    assert len(StoredTable(spark, path).unused_snapshots()) == 2


def test_appends_add_only_new_keys(spark, scratch):
    first = spark.createDataFrame([("a", 1), (None, 2)], "key string, n int")
    more = spark.createDataFrame([("a", 5), (None, 6), ("c", 7)], "key string, n int")
    path = f"{scratch}/table"
    assert [append_new_rows(df, path, ["key"]) for df in (first, more, more)] == [2, 1, 0]
    assert read_stored(spark, path).count() == 3


def test_two_writers_never_overwrite_each_other(spark, stored):
    path, table = stored
    late = StoredTable(spark, path)
    seen = late.current()
    overwrite_table(table.where("n = 1"), path)
    with pytest.raises(RuntimeError, match="another job"):
        late.files.publish(f"{path}/_versions/{seen.number + 1:010d}", "")
    assert rows(read_stored(spark, path)) == [("007", 1)]


def landed(spark, folder, ret):
    # made-up daily rows of two assets
    days = [dt.date(2020, 1, 2), dt.date(2020, 2, 3)]
    daily = [(a, d, ret, 10.0, 1) for a in (1, 2) for d in days]
    spark.createDataFrame(daily, "asset_id long, date date, ret double, price double, exchange_code int").write.mode(
        "overwrite").parquet(f"{folder}/security_daily.parquet")
    spark.createDataFrame([], "asset_id long, date date, dlret double, dlretx double, dlstcd int, dlprc double").write.mode(
        "overwrite").parquet(f"{folder}/delistings.parquet")


def test_adjusted_returns_are_built_once_for_each_state_of_the_input(spark, scratch):
    landed(spark, scratch, 0.5)
    notebook.load_adjusted_daily(spark, scratch)
    again = notebook.load_adjusted_daily(spark, scratch)
    assert not [f for f in again.inputFiles() if "security_daily" in f]
    plan = again.groupBy("asset_id").agg(F.sum("returns_total").alias("total"))
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    assert rows(plan) == [(1, 1.0), (2, 1.0)]
    landed(spark, scratch, 0.25)
    assert {r.returns_total for r in notebook.load_adjusted_daily(spark, scratch).collect()} == {0.25}


def test_another_session_finds_the_buckets(spark, scratch):
    landed(spark, scratch, 0.5)
    table = notebook.load_adjusted_daily(spark, scratch)
    name = [r.tableName for r in spark.sql("SHOW TABLES").collect() if r.tableName.startswith("stored_")]
    for n in name:
        spark.sql(f"DROP TABLE {n}")
    again = notebook.load_adjusted_daily(spark, scratch)
    assert rows(again.groupBy("asset_id").count()) == [(1, 2), (2, 2)]
    assert "Exchange" not in again.groupBy("asset_id").count()._jdf.queryExecution().executedPlan().toString()
    assert table.columns == again.columns
