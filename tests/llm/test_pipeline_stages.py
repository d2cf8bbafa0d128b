"""Stages of the corpus pipeline on rows with repeated and missing ids. All texts are made up."""

import glob

import numpy as np
import pytest

import corpus_pipeline
from rankfolio.session import checkpoint_dir

DOCS = "doc_id long, text string, source string, n_chars int"


def made_up_text(seed, n=120):
    return " ".join("w%d" % w for w in np.random.default_rng(seed).integers(0, 10**6, n))


def stage(spark, name, rows, folder):
    docs = spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], DOCS).repartition(3)
    if folder:
        docs.write.parquet(f"{folder}/docs")
        docs = spark.read.parquet(f"{folder}/docs")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


TEXTS = [made_up_text(i) for i in range(5)]
NEAR = TEXTS[0] + " end"


@pytest.mark.parametrize("name, rows, want", [
    ("quality rules", [(1, TEXTS[0]), (1, "short"), (None, TEXTS[1]), (None, "short")], [(1, TEXTS[0]), (None, TEXTS[1])]),
    ("exact copies",
     [(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[1]), (3, TEXTS[1]), (None, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[2]),
      (None, TEXTS[3]), (3, TEXTS[4])],
     [(1, TEXTS[0]), (3, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3]), (3, TEXTS[4])]),
    ("near copies", [(1, TEXTS[0]), (2, NEAR), (None, NEAR), (None, TEXTS[1]), (2, TEXTS[2]), (2, TEXTS[3])],
     [(1, TEXTS[0]), (None, TEXTS[1]), (2, TEXTS[2]), (2, TEXTS[3])]),
    ("repeated strings",
     [(1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[2]), (2, "a" + TEXTS[3]), (2, "b" + TEXTS[3]), (2, "short"), (2, "short")],
     [(1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[2]), (2, "a"), (2, "b"), (2, "short"), (2, "short")]),
])
@pytest.mark.parametrize("from_files", [True, False])
def test_only_rejected_rows_go(spark, scratch, name, rows, want, from_files):
    assert stage(spark, name, rows, scratch if from_files else None) == sorted(want, key=str)


def test_a_passage_of_fifty_words_that_two_documents_share_is_cut(spark):
    # made-up words of three to six letters
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghij"), n)) for n in rng.integers(3, 7, 51)]
    shared = " ".join(words)
    assert len(shared) < 300
    rows = [(i, f"{TEXTS[i]}{i} {shared} {i}{TEXTS[i + 2]}") for i in (0, 1)]
    want = [(i, f"{TEXTS[i]}{i}{i}{TEXTS[i + 2]}") for i in (0, 1)]
    assert stage(spark, "repeated strings", [*rows, (4, TEXTS[4])], None) == [*want, (4, TEXTS[4])]


def test_repeated_rows_reach_the_packed_sequences(spark, scratch):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[1]), (None, TEXTS[2])]
    spark.createDataFrame([(i, t, "s", len(t)) for i, t in rows], DOCS).write.parquet(f"{scratch}/documents.parquet")
    tables = f"{checkpoint_dir(spark)}/tables".removeprefix("file:")
    before = set(glob.glob(f"{tables}/*/*"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert len(set(glob.glob(f"{tables}/*/*")) - before) == 1, "only the result stays"
    assert sorted((str(r.doc_id), r.n_words) for r in packed) == [("1", 120), ("2", 120), ("None", 120)]
