"""Missing and repeated ids, empty tables and very long texts in every text operator. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from rankfolio.llm import toxic_passages
from rankfolio.llm.exact_index import keep_last_copy
from rankfolio.llm.host_rules import apply_rules
from rankfolio.llm.near_copies import near_copy_groups
from rankfolio.llm.packing import best_fit, pack_documents
from rankfolio.llm.pieces import encode
from rankfolio.llm.quality_model import score_quality
from rankfolio.llm.substring_cover import remove_repeated_passages
from rankfolio.llm.substring_suffix import remove_repeated_strings
from rankfolio.llm.token_alignment import align_tokenizers
from rankfolio.llm.warc import archive_pages

DOCS = "doc_id long, text string, source string, id int, label int, kept string, n long, row string"


def words(seed, n):
    return " ".join("w%d" % w for w in np.random.default_rng(seed).integers(0, 10**5, n))


SHARED = words(1, 120)
BIG = 2**53 + 1
ROWS = [(7, SHARED), (7, "short"), (7, words(2, 300)), (BIG, "x " + SHARED), (BIG + 1, words(3, 80)), (None, SHARED), (None, ""),
        (None, None), (9, words(4, 400_000)), (9, "\n\n\t"), (9, "\n\n\t")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 1, 1, "x", 1, "x") for i, t in ROWS], DOCS).repartition(3)


def labelled(operator):
    return lambda docs: operator(docs, docs.sparkSession.createDataFrame(
        [(7, 1, 1), (9, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int"))


def from_vocabulary(operator, *names):
    return lambda docs: operator(docs, *[os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names])


OPERATORS = {
    "passages": remove_repeated_passages, "strings": remove_repeated_strings, "exact copies": keep_last_copy,
    "near copies": near_copy_groups, "host rules": apply_rules, "packing": pack_documents,
    "toxicity": labelled(toxic_passages.score_toxicity), "quality": labelled(score_quality),
    "pieces": from_vocabulary(encode, "piece_bpe_32k.model"),
    "alignment": lambda docs: from_vocabulary(align_tokenizers, "byte_bpe_50k.json", "piece_bpe_32k.model")(docs)[0],
    "archives": lambda docs: archive_pages(docs.selectExpr("doc_id as page_id", "text as html", "source as url", "kept")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_no_rows_have_none(docs, name):
    got = OPERATORS[name](docs)
    key = got.columns[0]
    found = Counter(r[key] for r in got.select(key).collect())
    want = Counter(i for i, _ in ROWS)
    assert set(found) == set(want)
    assert name == "packing" or found == want
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_cuts_hit_the_row_they_were_found_in(docs):
    sha = {hashlib.sha256((t or "").encode()).hexdigest() for _, t in ROWS}
    strings = {(r.doc_id, r.n_bytes): r for r in remove_repeated_strings(docs).collect()}
    changed = {k for k, r in strings.items() if r.n_removed}
    assert changed == {(7, len(SHARED)), (BIG, len(SHARED) + 2), (None, len(SHARED))}
    assert all(r.kept_sha256 in sha for k, r in strings.items() if k not in changed)
    passages = [r for r in remove_repeated_passages(docs).collect() if r.n_removed]
    assert [(r.doc_id, r.n_words, r.n_removed) for r in passages] == [(BIG, 121, 120)]


def plain_best_fit(lengths, marks, capacity):
    bins = []
    for length, mark in zip(lengths, marks):
        fitting = [b for b in bins if b[0] >= length and not b[1] & mark]
        chosen = min(fitting, key=lambda b: b[0]) if fitting else [capacity, 0]
        if not fitting:
            bins.append(chosen)
        chosen[0] -= length
        chosen[1] |= mark
    return len(bins)


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_packing_finds_the_tightest_sequence(share):
    rng = np.random.default_rng(6)
    pieces = sorted(((int(n), int(1 << rng.integers(0, 6)) if rng.random() < share else 0)
                     for n in rng.integers(1, 60, 3000)), key=lambda p: (-p[0], p[1]))
    lengths, marks = zip(*pieces)
    chosen = best_fit(list(lengths), list(marks), 100)
    used, held = Counter(), Counter()
    for n, mark, sequence in zip(lengths, marks, chosen):
        assert not held[sequence] & mark
        held[sequence] |= mark
        used[sequence] += n
    assert max(used.values()) <= 100
    assert abs(len(used) - plain_best_fit(lengths, marks, 100)) <= (0 if share == 0 else 0.01 * len(used))
    assert len(set(best_fit([10, 10, 10], [0, 0, 0], 35))) == 1


def brute_segments(scores):
    """Repeatedly the best remaining stretch, as maximal segments are defined."""
    def within(a, b):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return within(a, i) + [(i, j - 1)] + within(j, b)
    return within(0, len(scores))


def test_segments_equal_a_brute_force_search():
    rng = np.random.default_rng(9)
    for _ in range(60):
        scores = np.where(rng.random(25) < 0.4, rng.random(25) * 3, -0.7)
        hits = np.flatnonzero(scores > 0)
        got = toxic_passages.segments(scores[hits], hits, -0.7)
        assert [(a, b) for a, b, _ in got] == brute_segments(scores.tolist())


def test_toxic_passages_are_exact_bytes_of_the_text(spark):
    rng = np.random.default_rng(12)
    rows, labels = [], []
    for i in range(300):
        clean = ["mot%dé" % w for w in rng.integers(0, 300, 60)]
        if i % 3 == 0:
            clean[20:20] = ["vilé", "odious", "vilé", "odious"]  # made-up insults
        rows.append((i, " ".join(clean)))
        labels.append((i, int(i % 3 == 0)))
    rows += [(1000, None), (1001, ""), (None, rows[0][1]), (3, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxic_passages.toxic_spans(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    texts = {t for _, t in rows if t}
    assert {r.doc_id for r in found} == {None, *range(0, 300, 3)}
    assert Counter(r.doc_id for r in found)[3] == 2
    assert all(r.passage == "vilé odious vilé odious" and r.score > 0 for r in found)
    assert all(any(t.encode()[r.start_byte:r.end_byte].decode("utf-8", "replace") == r.passage for t in texts) for r in found)
