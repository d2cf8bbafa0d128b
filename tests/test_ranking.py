"""Percentile bands on exact ranks: floors, widening, ties and split sorts."""

import random

from pyspark.sql import functions as F

from rankfolio.operators.ranking import band_members, rank_within, sort_key


def _ranked(spark, n, partitions=None, descending=False):
    rows = [(1, i, float(i) / 7.0) for i in range(n)]
    df = spark.createDataFrame(rows, "period int, asset long, signal double")
    return rank_within(df, "period", sort_key(F.col("signal"), descending), "asset", partitions)


def _members(spark, n, band, widen, descending=False):
    ranked = _ranked(spark, n, descending=descending)
    got = band_members(ranked, [band], widen=widen).select("rank").collect()
    return sorted(r["rank"] for r in got)


def test_band_edges_ascending_with_widening(spark):
    assert _members(spark, 25, (0, 10), True) == [0, 1]
    assert _members(spark, 25, (20, 10), True) == [2, 3, 4]
    assert _members(spark, 25, (90, 100), True) == [22, 23, 24]
    assert _members(spark, 5, (0, 10), True) == [0]
    assert _members(spark, 5, (100, 100), True) == []


def test_band_edges_descending_without_widening(spark):
    assert _members(spark, 25, (0, 10), False, True) == [0, 1]
    assert _members(spark, 25, (20, 10), False, True) == [2, 3, 4]
    assert _members(spark, 25, (90, 100), False, True) == [22, 23, 24]
    assert _members(spark, 5, (0, 10), False, True) == []
    assert _members(spark, 5, (100, 100), False, True) == []


def test_descending_rank_puts_highest_signal_first(spark):
    ranked = _ranked(spark, 10, descending=True).orderBy("rank").collect()
    assert [r.asset for r in ranked] == list(range(9, -1, -1))


def test_equal_weights_sum_to_one_per_band(spark):
    ranked = _ranked(spark, 37)
    bands = [(10.0 * i, 10.0 * i + 10) for i in range(10)]
    sums = band_members(ranked, bands, widen=True).groupBy("lo", "hi").agg(F.sum("weight").alias("w")).collect()
    assert len(sums) == 10 and all(abs(r.w - 1.0) < 1e-12 for r in sums)


def test_deciles_partition_the_set_when_n_at_least_ten(spark):
    ranked = _ranked(spark, 53)
    bands = [(10.0 * i, 10.0 * i + 10) for i in range(10)]
    got = band_members(ranked, bands, widen=True).select("asset").collect()
    assert sorted(r.asset for r in got) == list(range(53))


def test_exact_ranks_with_hot_period_and_hot_ties_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = []
    for period, size in ((1, 3000), (2, 40), (3, 1)):
        for a in range(size):
            # a third of period 1 shares the same signal, to exercise tie splitting
            sig = 0.0 if (period == 1 and a % 3 == 0) else rnd.choice([None, rnd.uniform(-1, 1)])
            rows.append((period, a, sig))
    df = spark.createDataFrame(rows, "period int, asset long, signal double")
    got = {(r.period, r.asset): (r["rank"], r.n)
           for r in rank_within(df, "period", sort_key(F.col("signal")), "asset", 16).collect()}
    for period in (1, 2, 3):
        mine = [r for r in rows if r[0] == period]
        order = sorted(mine, key=lambda r: (r[2] is None, round(r[2], 10) if r[2] is not None else 0.0, r[1]))
        for pos, r in enumerate(order):
            assert got[(period, r[1])] == (pos, len(mine))


def test_negative_zero_ties_break_on_id(spark):
    df = spark.createDataFrame([(1, 2, -0.0), (1, 1, 0.0), (1, 3, -1e-12)], "period int, asset long, signal double")
    ranked = rank_within(df, "period", sort_key(F.col("signal")), "asset").orderBy("rank").collect()
    assert [r.asset for r in ranked] == [1, 2, 3]


def test_one_period_is_ranked_across_several_tasks(spark):
    import glob
    import os

    from rankfolio.session import checkpoint_dir

    df = spark.createDataFrame([(1, i, float(i % 97)) for i in range(4000)], "period int, asset long, signal double")
    folder = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "tables", "ranked-*")
    before = set(glob.glob(folder))
    ranked = rank_within(df, "period", sort_key(F.col("signal")), "asset", 4)
    written = set(glob.glob(folder)) - before
    assert len(written) == 1
    parts = glob.glob(os.path.join(written.pop(), "part-*.parquet"))
    assert len(parts) >= 2
    got = sorted(r["rank"] for r in ranked.collect())
    assert got == list(range(4000))
