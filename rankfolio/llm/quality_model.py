"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Texts are cut into words and single punctuation marks, case kept. Single
tokens and pairs are hashed into a fixed number of buckets, so a document is a
sparse vector of bucket counts, and its score one sparse dot product with the
weights. The weights have a fixed size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.llm.training_rows import in_fold, training_rows

BUCKETS = 1 << 18
EPOCHS = 3
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.5, 0.1
HELD_OUT = (3, 1)

_KINDS = np.full(256, 2, np.uint8)
_KINDS[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
_KINDS[list(at.SPACES)] = 0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and token pair, and the text it belongs to; bucket 0 is the constant term."""
    starts, ends, texts = at.words(data, offsets, _KINDS)
    row = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    codes = at.word_codes(data, starts, ends)
    pairs = np.flatnonzero(row[1:] == row[:-1])
    both = np.concatenate([codes, at.mix(codes[pairs], codes[pairs + 1])])
    both = (both ^ (both >> np.uint64(33))) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return both.astype(np.int64), np.concatenate([row, row[pairs]])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as sparse bucket counts."""
    for rows, data, offsets in at.slices(batches):
        bucket, row = _features(data, offsets)
        cells, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
        cuts = np.searchsorted(cells, np.arange(rows.num_rows + 1) * BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").cast(pa.string()), rows.column("label"),
             pa.array([(cells[a:b] % BUCKETS).astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([counts[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
            names=["id", "label", "buckets", "counts"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after a few passes over the sample, one document an update."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (hash_order(r["id"]), r["label"]))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at_z: np.ndarray, at_n: np.ndarray) -> np.ndarray:
        return -np.sign(at_z) * np.maximum(np.abs(at_z) - L1, 0) / ((BETA + np.sqrt(at_n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for r in rows:
            bucket = np.append(np.frombuffer(r["buckets"], np.int32), 0)
            counts = np.frombuffer(r["counts"], np.int32)
            x = np.append(np.sqrt(counts / max(1, counts.sum())), 1.0)
            w = weights(z[bucket], n[bucket])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - r["label"]) * x
            rate = (np.sqrt(n[bucket] + gradient**2) - np.sqrt(n[bucket])) / ALPHA
            z[bucket] += gradient - rate * w
            n[bucket] += gradient**2
    yield pa.RecordBatch.from_arrays([pa.array([weights(z, n).astype(np.float32).tobytes()])], names=["weights"])


def hash_order(key: str) -> int:
    """A fixed shuffle of the sample, so that updates don't follow the order of ids."""
    return hash_bytes(key.encode())


def hash_bytes(raw: bytes) -> int:
    out = 0
    for b in raw:
        out = (out * 1_000_003 ^ b) & 0xFFFFFFFF
    return out * 2_654_435_761 & 0xFFFFFFFF


def fit(rows: DataFrame) -> np.ndarray:
    """Weights from the bounded sample ``id, text, label``; zeros if it is empty."""
    vectors = rows.mapInArrow(_vectors, "id string, label int, buckets binary, counts binary")
    found = vectors.repartition(1).mapInArrow(_train, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(BUCKETS, np.float32)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in at.slices(batches):
        bucket, row = _features(data, offsets)
        cells, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
        row = cells // BUCKETS
        size = np.maximum(np.bincount(row, counts, rows.num_rows), 1)
        dot = np.bincount(row, weights[cells % BUCKETS] * np.sqrt(counts / size[row]), rows.num_rows) + weights[0]
        yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("held_out"), pa.array(1 / (1 + np.exp(-dot)))],
                                         names=["doc_id", "held_out", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Probability that a document is good text: ``doc_id, held_out, score, predicted``, one row per input row.

    The model sees labels outside the held-out fold only, and nothing but
    texts. Null and empty texts get the score of the constant term. Without
    any label, every score is one half. Other columns are ignored.
    """
    weights = fit(training_rows(docs, labels, label, *held_out))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").alias("id"), "text", in_fold("doc_id", *held_out).alias("held_out"))
            .mapInArrow(lambda b: _score(b, weights), f"doc_id {id_type}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
