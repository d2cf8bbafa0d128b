"""Toxicity by maximum-scoring segments of token log-odds.

Each token gets the log-odds of occurring in a toxic rather than a clean
document, smoothed by a Dirichlet prior in proportion to its overall
frequency. Tokens are words and, since insults are inflected and compounded,
the first few letters of words. Those whose log-odds are surely high form a
lexicon, scored by a lower confidence bound; all other words share one
slightly negative score. One linear pass over a text then finds every maximal
segment with a positive total. By the statistics of extreme values, a random
text of ``m`` words holds a segment of score ``s`` about ``m * exp(-s)``
times, so ``s - log(m)`` says how surprising a passage is. The surprise of all
significant passages adds up to the document's score, turned into a
probability on the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.llm.training_rows import in_fold, training_rows

#: Weight of the prior, in documents of each class.
PRIOR_DOCS = 10.0
#: Least log-odds of a lexicon token, and standard errors taken off for its score.
LEAST_ODDS, STANDARD_ERRORS = 3.0, 1.0
#: The score of any other word is at most this, so that segments end.
LEAST_DRIFT = -0.05
STEM_BYTES = (4, 5, 6)
HELD_OUT = (5, 0)
#: A fold that no document is in.
NONE_HELD_OUT = (1, 1)

_KINDS = np.zeros(256, np.uint8)
_KINDS[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1


@dataclass(frozen=True)
class Lexicon:
    """Word codes in rising order with their scores, the score of any other word, and the calibration."""

    codes: np.ndarray
    scores: np.ndarray
    other: float
    slope: float = 1.0
    offset: float = 0.0


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every word and of its stems, the offsets of each text's words, word starts and ends."""
    data = at.LOWER[data]
    starts, ends, texts = at.words(data, offsets, _KINDS)
    stems = [at.word_codes(data, starts, np.minimum(ends, starts + k)) ^ np.uint64(k) for k in STEM_BYTES]
    return [at.word_codes(data, starts, ends), *stems], texts, starts, ends


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and toxic ones, each token occurs."""
    for rows, data, offsets in at.slices(batches):
        kinds, texts, _, _ = _tokens(data, offsets)
        row = np.tile(np.repeat(np.arange(rows.num_rows), np.diff(texts)), len(kinds))
        seen, which = np.unique(np.concatenate(kinds), return_inverse=True)
        cells = np.unique(which * np.int64(rows.num_rows) + row)
        which, row = cells // rows.num_rows, cells % rows.num_rows
        toxic = rows.column("label").to_numpy(zero_copy_only=False) > 0
        total, bad = np.bincount(which, minlength=len(seen)), np.bincount(which, toxic[row], len(seen))
        yield pa.RecordBatch.from_arrays([at.signed(seen), pa.array(total), pa.array(bad.astype(np.int64))],
                                         names=["code", "n", "toxic"])


def segments(scores: np.ndarray, at_word: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive total: first word, last word, score.

    ``scores`` holds the positive scores and ``at_word`` their places; every
    word between them scores ``other``, which must be negative. Runs in linear
    time: each segment joins the stack once and leaves it once, and links to
    the nearest earlier one that begins lower.
    """
    found: list[list[float]] = []  # first word, last word, total before, total after, link
    total, before = 0.0, -1
    for word, score in zip(at_word.tolist(), scores.tolist()):
        total += other * (word - before - 1)
        left, first = total, word
        total += score
        before = word
        j = len(found) - 1
        while True:
            # the nearest earlier segment that begins lower; those in between can't take part in a larger one
            while j >= 0 and found[j][2] >= left:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= total:
                break
            first, left = int(found[j][0]), found[j][2]
            del found[j:]
            j -= 1
        found.append([first, word, left, total, j])
    return [(int(a), int(b), r - l) for a, b, l, r, _ in found]


def _surprise(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, keep: list[str],
              passages: bool = False) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in at.slices(batches):
        kinds, texts, starts, ends = _tokens(data, offsets)
        scores = np.zeros(len(starts))
        for codes in kinds if len(lexicon.codes) else []:
            place = np.minimum(np.searchsorted(lexicon.codes, codes), len(lexicon.codes) - 1)
            np.maximum(scores, np.where(lexicon.codes[place] == codes, lexicon.scores[place], 0), out=scores)
        hits = np.flatnonzero(scores)
        scores, cuts = scores[hits], np.searchsorted(hits, texts)
        out = -np.log(np.maximum(np.diff(texts), 1).astype(float))
        spans: list[list[tuple[int, int, float]]] = [[] for _ in out]
        for i in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[i], cuts[i + 1]
            found = segments(scores[a:b], hits[a:b] - texts[i], lexicon.other)
            each = np.array([s for _, _, s in found]) + out[i]
            if passages:
                spans[i] = [(int(starts[texts[i] + f] - offsets[i]), int(ends[texts[i] + l] - offsets[i]), float(e))
                            for (f, l, _), e in zip(found, each) if e > 0]
            out[i] = each[each > 0].sum() if (each > 0).any() else each.max()
        columns = [rows.column(c) for c in keep] + [pa.array(out)]
        if passages:
            kind = pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64()), ("score", pa.float64())]))
            columns.append(pa.array([[{"first_byte": a, "end_byte": b, "score": e} for a, b, e in s] for s in spans], kind))
        yield pa.RecordBatch.from_arrays(columns, names=[*keep, "surprise", *["passages"] * passages])


def fit(rows: DataFrame) -> Lexicon:
    """The lexicon and its calibration from the bounded sample ``id, text, label``, which bounds the lexicon too."""
    rows = rows.dropDuplicates(["text"])
    docs = {r["toxic"]: r["n"] for r in rows.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    if len(docs) < 2:
        return Lexicon(np.empty(0, np.uint64), np.empty(0), LEAST_DRIFT)
    counts = (rows.mapInArrow(_counts, "code long, n long, toxic long").groupBy("code")
              .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    prior = F.col("n") * (PRIOR_DOCS / (docs[True] + docs[False]))
    toxic, clean = F.col("toxic") + prior, F.col("n") - F.col("toxic") + prior
    odds = (F.log(toxic / (F.lit(docs[True] + PRIOR_DOCS + 0.5) - toxic))
            - F.log(clean / (F.lit(docs[False] + PRIOR_DOCS + 0.5) - clean)))
    found = (counts.select("code", odds.alias("odds"), F.sqrt(1 / toxic + 1 / clean).alias("error"))
             .withColumn("score", F.col("odds") - STANDARD_ERRORS * F.col("error"))
             .where((F.col("odds") >= LEAST_ODDS) & (F.col("score") > 0)).toPandas())
    codes = found["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    lexicon = Lexicon(codes[order], found["score"].to_numpy(float)[order], LEAST_DRIFT)
    scored = rows.mapInArrow(lambda b: _surprise(b, lexicon, ["label"]), "label int, surprise double").toPandas()
    return Lexicon(lexicon.codes, lexicon.scores, lexicon.other, *_calibrate(scored["surprise"], scored["label"]))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the sample, by Newton steps with a weak prior."""
    x, y = np.clip(np.asarray(x, float), -20, 20), np.asarray(y, float)
    design = np.stack([x, np.ones_like(x)], 1)
    beta, prior = np.array([1.0, 0.0]), np.diag([1.0, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - prior @ (beta - [1.0, 0.0])
        beta = beta + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + prior, slope)
    return float(max(beta[0], 0.01)), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: tuple[int, int] = HELD_OUT,
                   passages: bool = False) -> DataFrame:
    """Probability that a document is toxic: ``doc_id, held_out, score, predicted``, one row per input row.

    ``passages=True`` adds the byte ranges and scores of the significant passages. The
    lexicon is learnt from labels outside the held-out fold and from texts
    only. Null and empty texts score as a text without any lexicon word. Other
    columns are ignored. Without toxic labels no word is in the lexicon and
    scores only fall with length.
    """
    lexicon = fit(training_rows(docs, labels, label, *held_out))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    extra = ", passages array<struct<first_byte: bigint, end_byte: bigint, score: double>>" if passages else ""
    scored = (docs.select("doc_id", "text", in_fold("doc_id", *held_out).alias("held_out"))
              .mapInArrow(lambda b: _surprise(b, lexicon, ["doc_id", "held_out"], passages),
                          f"doc_id {id_type}, held_out boolean, surprise double{extra}"))
    score = 1 / (1 + F.exp(-(F.least(F.greatest("surprise", F.lit(-20)), F.lit(20)) * lexicon.slope + lexicon.offset)))
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
                         *["passages"] * passages)


def toxic_spans(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Where in each document the toxic passages stand: ``doc_id, start_byte, end_byte, passage, score``.

    A row for every passage that is more toxic than clean text of the
    document's length would be by chance; ranges count UTF-8 bytes and never
    overlap. All labels are learnt from. Null, empty and clean texts give no
    rows; rows that repeat an id each give theirs.
    """
    lexicon = fit(training_rows(docs, labels, "toxic", *NONE_HELD_OUT))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        lambda b: _surprise(b, lexicon, ["doc_id", "text"], passages=True),
        f"doc_id {id_type}, text string, surprise double, "
        "passages array<struct<first_byte: bigint, end_byte: bigint, score: double>>")
    raw = F.substring(F.col("text").cast("binary"), F.col("first_byte").cast("int") + 1,
                      (F.col("end_byte") - F.col("first_byte")).cast("int"))
    return (found.select("doc_id", "text", F.inline("passages"))
            .select("doc_id", F.col("first_byte").alias("start_byte"), "end_byte", raw.cast("string").alias("passage"), "score"))
