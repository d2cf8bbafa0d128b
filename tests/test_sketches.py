"""Approximate monitors stay inside their stated error against exact computations."""

import math

from pyspark.sql import functions as F

from rankfolio.plans import reports
from rankfolio.sources.landed import read_landed


def test_universe_size_within_five_percent(spark, sf01):
    approx = {r.month: (r.approx_assets, r.n_rows) for r in reports.approx_monthly_universe_size(spark, sf01).collect()}
    daily = read_landed(spark, sf01, "security_daily").where(F.col("exchange_code").isin(1, 2, 3))
    exact = daily.groupBy(F.last_day("date").alias("month")).agg(
        F.count_distinct("asset_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        got, rows = approx[r.month]
        assert rows == r.rows
        assert abs(got - r.n) <= 0.05 * r.n


def test_breakpoints_near_their_exact_rank(spark, sf01):
    bp = reports.approx_signal_breakpoints(spark, sf01).toPandas()
    elig = reports.eligible_assets_a(spark, sf01).toPandas()
    for month, g in elig.groupby("month"):
        signals = sorted(g["signal"])
        n = len(signals)
        rows = bp[bp["month"] == month].sort_values("pct")
        assert list(rows["pct"]) == list(range(10, 100, 10))
        assert list(rows["breakpoint"]) == sorted(rows["breakpoint"])
        assert set(rows["n_eligible"]) == {n}
        for pct, value in zip(rows["pct"], rows["breakpoint"]):
            ranks = [i for i, s in enumerate(signals) if math.isclose(s, value, rel_tol=0, abs_tol=0)]
            assert ranks, "a breakpoint is a value of the eligible set"
            assert min(abs(r - pct * n / 100) for r in ranks) <= 0.01 * n + 1
