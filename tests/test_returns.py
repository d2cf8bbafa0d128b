"""Delisting-adjusted return arithmetic, case by case."""

import math

import pytest
from pyspark.sql import functions as F

from rankfolio.functions.returns import raw_log_return, safe_log_return, total_return

# (ret, dlret, raw log, total return, total log), worked out by hand
CASES = [
    (0.10, None, 0.095310, 0.10, 0.095310),
    (0.10, -0.50, 0.095310, -0.45, -0.597837),
    (None, -0.30, None, -0.30, -0.356675),
    (0.10, -1.0, 0.095310, -1.0, None),
    (-1.0, None, -99.999999, None, None),
    (-1.0, -0.30, -99.999999, -0.30, -0.356675),
    (None, None, None, None, None),
    (-66.0, None, -99.999999, None, None),
]


def test_delisting_truth_table(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "ret double, dlret double")
    out = df.select(raw_log_return(F.col("ret")).alias("raw"),
                    total_return(F.col("ret"), F.col("dlret")).alias("tot"))
    out = out.withColumn("tot_log", safe_log_return(F.col("tot")))
    rows = out.collect()
    for row, (_, _, raw, tot, tot_log) in zip(rows, CASES):
        for got, want in ((row.raw, raw), (row.tot, tot), (row.tot_log, tot_log)):
            if want is None:
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-6)


def test_safe_log_is_null_at_and_below_total_loss(spark):
    rows = spark.createDataFrame([(-1.0,), (-1.5,), (0.0,)], "r double").select(
        safe_log_return(F.col("r")).alias("l")).collect()
    assert rows[0].l is None and rows[1].l is None and math.isclose(rows[2].l, 0.0)
