"""Period labels: month, quarter, year, Sunday weeks and anchored six-month bins."""

import datetime as dt

from pyspark.sql import functions as F

from rankfolio.functions.periods import QUARTERLY, YEARLY, week_end_sunday
from rankfolio.operators.resample import period_sums, semiannual_sums


def _daily(spark, start, end):
    days = []
    d = start
    while d <= end:
        days.append((1, d, 0.001))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(days, "asset long, date date, v double")


def test_semiannual_bins_anchor_on_first_month(spark):
    df = _daily(spark, dt.date(2020, 2, 10), dt.date(2021, 3, 10))
    got = sorted(r.period_end for r in semiannual_sums(df, "asset", "date", "v").collect())
    assert got == [dt.date(2020, 2, 29), dt.date(2020, 8, 31), dt.date(2021, 2, 28), dt.date(2021, 8, 31)]


def test_week_ends_on_sunday(spark):
    days = [dt.date(2024, 1, d) for d in (1, 6, 7, 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_end_sunday(F.col("d")).alias("w"))
    got = {r.d: r.w for r in df.collect()}
    assert got[dt.date(2024, 1, 1)] == dt.date(2024, 1, 7)
    assert got[dt.date(2024, 1, 7)] == dt.date(2024, 1, 7)
    assert got[dt.date(2024, 1, 8)] == dt.date(2024, 1, 14)


def test_empty_periods_inside_span_are_zero(spark):
    rows = [(1, dt.date(2020, 1, 15), 0.01), (1, dt.date(2020, 11, 3), 0.02)]
    df = spark.createDataFrame(rows, "asset long, date date, v double")
    q = sorted((r.period_end, r.v) for r in period_sums(df, "asset", "date", "v", QUARTERLY).collect())
    assert q == [(dt.date(2020, 3, 31), 0.01), (dt.date(2020, 6, 30), 0.0), (dt.date(2020, 9, 30), 0.0),
                 (dt.date(2020, 12, 31), 0.02)]
    y = period_sums(df, "asset", "date", "v", YEARLY).collect()
    assert [(r.period_end, round(r.v, 10)) for r in y] == [(dt.date(2020, 12, 31), 0.03)]
