"""Removal of repeated text, exact copies and near copies against brute force. All texts are made up."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankfolio.llm.exact_index import keep_last_copy
from rankfolio.llm.near_copies import _across_groups, near_copy_groups
from rankfolio.llm.substring_cover import COVERS, remove_repeated_passages
from rankfolio.llm.substring_suffix import remove_repeated_strings

SCHEMA = "doc_id long, text string, source string, id int, spans string"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_rows():
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["a", "b\t", "é", "Longer-word\n", "x"], rng.integers(0, 150))) for _ in range(12)]
    rows = [(i, base[rng.integers(12)][rng.integers(30):] + " " + base[rng.integers(12)][:rng.integers(250)])
            for i in range(40)]
    odd = [None, "", "a" * 300, "ab " * 200, "x", base[0], base[0], base[0].upper(), "   "]
    return rows + [(100 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in rows], SCHEMA).repartition(3)


def digest(raw):
    return hashlib.sha256(raw).hexdigest()


@pytest.mark.parametrize("length", [8, 13, 50])
def test_repeated_strings(docs, rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = []
    for doc, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc, len(t), sum(gone), spans, digest(bytes(b for b, g in zip(t, gone) if not g))))
    assert sorted(map(tuple, remove_repeated_strings(docs, length).collect())) == want


@pytest.mark.parametrize("n", [1, 5, 50])
def test_repeated_passages(docs, rows, n):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - n + 1):
            first.setdefault(tuple(w[i:i + n]), doc)
    want = []
    for doc, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - n + 1):
            if first[tuple(w[i:i + n])] < doc:
                gone[i:i + n] = [True] * n
        want.append((doc, len(w), sum(gone), digest(b" ".join(x for x, g in zip(w, gone) if not g))))
    assert sorted(map(tuple, remove_repeated_passages(docs, n).collect())) == want


def test_covers_reach_every_remainder():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("hashing", [F.xxhash64, F.length])
def test_exact_copies_also_when_hashes_collide(docs, rows, hashing):
    groups = defaultdict(list)
    for doc, t in rows:
        groups[(t or "").translate(ASCII_LOWER)].append(doc)
    want = sorted((doc, max(g), len(g), doc == max(g), digest(t.encode())) for t, g in groups.items() for doc in g)
    assert sorted(map(tuple, keep_last_copy(docs, capacity=5, hash_text=hashing).collect())) == want


def test_near_copies(docs, rows):
    sets = {}
    for doc, t in rows:
        w = (t or "").translate(ASCII_LOWER).split()
        sets[doc] = {tuple(w)} if len(w) == 1 else set(zip(w, w[1:]))
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    want = sorted((d, len(s), root[d], root[d] == d) for d, s in sets.items())
    assert sorted(map(tuple, near_copy_groups(docs, shingle_words=2).collect())) == want


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_strings, remove_repeated_passages, keep_last_copy, near_copy_groups):
        assert operator(none).collect() == []


def test_links_across_groups_survive_unlucky_signatures():
    same = np.arange(10, dtype=np.uint64).tobytes()
    unlucky = bytes([1] * 48 + [0] * 80)
    rows = pa.table({"id": [1, 2], "root": [1, 2], "block": [0, 0], "codes": [same, same],
                     "sketch": [bytes(128), unlucky], "bands": [[5] * 32] * 2})
    links = _across_groups(tuple(map(pa.scalar, (0, 5, 0, 0))), rows, 80)
    assert links.to_pylist() == [{"a": 1, "b": 2}]
