"""Randomised checks of exact ranks and band membership against a direct Python computation."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankfolio.operators.ranking import band_members, rank_within, sort_key

signals = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, -1.0]),
                    st.floats(-5, 5, allow_nan=False, allow_infinity=False))
rows_strategy = st.lists(st.tuples(st.integers(1, 3), signals), min_size=1, max_size=60)


def _expected_ranks(rows):
    out = {}
    for period in {p for p, _ in rows}:
        mine = [(i, s) for i, (p, s) in enumerate(rows) if p == period]
        order = sorted(mine, key=lambda r: (r[1] is None, round(r[1], 10) + 0.0 if r[1] is not None else 0.0, r[0]))
        for pos, (i, _) in enumerate(order):
            out[i] = (pos, len(mine))
    return out


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, partitions=st.integers(1, 6))
def test_ranks_match_a_direct_sort(spark, rows, partitions):
    df = spark.createDataFrame([(p, i, s) for i, (p, s) in enumerate(rows)], "period int, asset long, signal double")
    got = {r.asset: (r["rank"], r.n) for r in rank_within(df, "period", sort_key(F.col("signal")), "asset",
                                                          partitions).collect()}
    assert got == _expected_ranks(rows)


@settings(max_examples=12, deadline=None)
@given(n=st.integers(1, 120), lo=st.integers(0, 100), hi=st.integers(0, 100), widen=st.booleans())
def test_band_members_follow_floor_edges(spark, n, lo, hi, widen):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(n)], "period int, asset long, signal double")
    ranked = rank_within(df, "period", sort_key(F.col("signal")), "asset")
    got = sorted(r["rank"] for r in band_members(ranked, [(lo, hi)], widen=widen).collect())
    a, b = min(lo, hi), max(lo, hi)
    start, end = math.floor(a * n / 100), math.floor(b * n / 100)
    if widen and start == end and end < n:
        end = start + 1
    assert got == list(range(start, end))
