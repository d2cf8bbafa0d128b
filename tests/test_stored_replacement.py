"""Stored tables after replacements worked out by hand."""

import datetime as dt

from rankfolio.operators.metrics import holding_period_statistics


def _landed(spark, folder, rows):
    spark.createDataFrame(rows, "date date, index_code string, simple_return double").write.parquet(
        f"{folder}/index_daily.parquet")
    return folder


def test_a_band_of_nulls_keeps_its_row(spark):
    perf = spark.createDataFrame([("a", None), ("b", 0.1), ("b", 0.3)], "band string, portfolio_log_return double")
    got = {r.band: r.mean_log_return for r in holding_period_statistics(perf, ["band"]).collect()}
    assert got["a"] is None and abs(got["b"] - 0.2) < 1e-12
