"""Top-k search against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfolio.llm.vector_search import _Lists, nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def made_up_rows():
    rng = np.random.default_rng(5)
    rows = {i: rng.normal(0, 0.2, 12).astype(np.float32).tolist() for i in range(700)}
    for i in range(200, 430):
        rows[i] = rows[0]  # a third of the table is one vector
    rows |= {800: None, 810: [0.1, None], 820: [float("nan")] * 12, 830: [float("inf")] * 12, 840: [], 850: [0.5, -0.5],
             860: [0.0] * 12, 870: [-3.0] * 12, 880: [1e30] * 12}
    return rows


def brute_force(rows, k, every):
    ints = {}
    for i, v in rows.items():
        if v is not None and all(x is not None and np.isfinite(x) and abs(x) < 2**17 for x in v):
            ints[i] = np.pad(np.floor(1024 * np.array(v, np.float64)).astype(int), (0, 12 - len(v)))
    out = []
    for q in sorted(i for i in ints if i % every == 0):
        best = sorted((-int(v @ ints[q]), i) for i, v in ints.items() if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("k, cell, query_cell", [(10, 10_000, 1000), (3, 150, 7), (1000, 300, 20)])
def test_equals_brute_force(spark, k, cell, query_cell):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows.items()], SCHEMA).repartition(3)
    got = nearest_by_inner_product(table, F.col("vec_id") % 10 == 0, k, candidates=cell, queries=query_cell)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, k, 10)


def test_repeated_null_and_missing_rows(spark):
    rows = [(0, [1.0], 1, 1), (0, [2.0], 1, 1), (1, [1.0], 1, 1), (1, [1.0], 1, 1), (None, [9.0], 1, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_by_inner_product(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2048 * 1024)]
    assert nearest_by_inner_product(table.limit(0), F.lit(True)).collect() == []


def test_few_candidates_are_scored_in_full():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 128, (4096, 64))).astype(np.int64)
    lists = _Lists(np.arange(4096), vectors)
    scores = vectors @ vectors[0]
    able = lists.contenders(vectors[0], np.arange(4096) == 0, 10, float(np.sort(scores)[-12]))
    assert len(able) < 600 and set(np.argsort(-scores)[1:11]) <= set(able)
