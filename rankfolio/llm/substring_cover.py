"""Removal of long repeated word sequences, found through difference-cover anchors.

A word goes when a window of ``n`` consecutive words that covers it also
starts in a document with a smaller id. Hashing a window at every word of
every document would cost one row a word, so windows are first hashed only at
anchor positions: those whose index modulo a period lies in a difference
cover. For any two positions there is a shift below the period that puts both
on the cover, so two equal windows always share an aligned anchor, and the
``n - period + 1`` words after it. Only around anchors shared between
documents is the match then extended to full windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.llm.row_numbers import numbered
from rankfolio.scratch import Scratch

WINDOW_WORDS = 50

#: Difference covers: every remainder modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(n: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves at least a third of the window to the anchor's own words."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * n)
    return period, COVERS[period]


def _sequence_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every ``n`` neighbouring words."""
    run = 1 << (n.bit_length() - 1)
    (runs,) = at.doubled(codes, run)
    starts = np.arange(max(0, len(codes) - n + 1))
    return at.span_codes(runs, run, starts, n, 2) if len(starts) else codes[:0]


def _anchors(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    period, cover = cover_for(n)
    for rows, data, offsets in at.slices(batches):
        starts, ends, texts = at.words(data, offsets)
        row = np.repeat(np.arange(rows.num_rows), np.diff(texts))
        index = np.arange(len(starts)) - texts[row]
        core = n - period + 1
        ok = np.isin(index % period, cover) & (index + core <= np.diff(texts)[row]) & (np.diff(texts)[row] >= n)
        chosen = np.flatnonzero(ok)
        codes = _sequence_codes(at.word_codes(data, starts, ends), core)[chosen]
        row = pa.array(row[chosen])
        yield pa.RecordBatch.from_arrays(
            [rows.column("row").take(row), rows.column("id").take(row), pa.array(index[chosen]), at.signed(codes)],
            names=["row", "id", "anchor", "core"])


def _windows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    period, _ = cover_for(n)
    for rows, data, offsets in at.slices(batches):
        starts, ends, texts = at.words(data, offsets)
        anchors, row = at.list_column(rows.column("anchors"))
        anchors = anchors.to_numpy(zero_copy_only=False)
        last = np.minimum(anchors, np.diff(texts)[row] - n) + texts[row]
        first = np.maximum(anchors - period + 1, 0) + texts[row]
        some = first <= last
        position = np.flatnonzero(at.covered(len(starts), first[some], last[some] + 1))
        row = np.searchsorted(texts, position, "right") - 1
        words = at.word_codes(data, starts, ends)
        taken = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [rows.column("row").take(taken), rows.column("id").take(taken), pa.array(position - texts[row]), at.signed(_sequence_codes(words, n)[position]),
             pa.array((at.mix(words[position], words[position + n - 1]) >> np.uint64(33)).astype(np.int32))],
            names=["row", "id", "first", "window", "ends"])


def _cut(batches: Iterator[pa.RecordBatch], n: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, row = at.list_column(batch.column("starts"))
        found = found.to_numpy(zero_copy_only=False)
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
        totals, removed, digests, texts = [], [], [], []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            gone = 0
            if edges[i] < edges[i + 1]:
                first = found[edges[i]:edges[i + 1]]
                keep = ~at.covered(len(words), first, first + n)
                gone = len(words) - int(keep.sum())
                words = list(compress(words, keep))
            removed.append(gone)
            kept = b" ".join(words)
            digests.append(hashlib.sha256(kept).hexdigest())
            if with_text:
                texts.append(kept.decode())
        columns = [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                   pa.array(digests, pa.string())]
        names = ["id", "n_words", "n_removed", "kept_sha256"]
        if with_text:
            columns, names = columns + [pa.array(texts, pa.string())], names + ["kept_text"]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def remove_repeated_passages(docs: DataFrame, n: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                             with_text: bool = False) -> DataFrame:
    """Each document's words left after removing passages of ``n`` words that a smaller id has too.

    Words are runs of bytes other than white space, compared unchanged.
    Returns ``doc_id, n_words, n_removed, kept_sha256`` and, if asked for,
    ``kept_text`` (kept words joined by one space). A null text has no words;
    texts shorter than ``n`` words keep everything; rows that repeat an id are
    one document to each other, so neither removes from the other; a row with
    a null id neither loses words nor takes them from others. Other columns
    are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "row")
    known = texts.where("id is not null")

    anchors = scratch.write(
        known.mapInArrow(lambda b: _anchors(b, n), f"row long, id {id_type}, anchor long, core long"), "anchors")
    # stored before it is joined, so that Spark can split what joins a common passage
    shared = scratch.write(anchors.groupBy("core").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                           .where("a < b").select("core"), "cores")
    hits = scratch.write(anchors.join(shared, "core", "left_semi").select("row", "anchor"), "hits")
    scratch.drop("anchors", "cores")

    near = hits.groupBy("row").agg(F.collect_list("anchor").alias("anchors"))
    windows = scratch.write(known.join(near, "row").mapInArrow(
        lambda b: _windows(b, n), f"row long, id {id_type}, first long, window long, ends int"), "windows")
    scratch.drop("hits")
    earliest = scratch.write(windows.groupBy("window", "ends").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                             .where("a < b").select("window", "ends", "a"), "earliest")
    later = scratch.write(windows.join(earliest, ["window", "ends"]).where("id > a").select("row", "first"), "later")
    scratch.drop("windows", "earliest")

    starts = later.groupBy("row").agg(F.collect_list("first").alias("starts"))
    out = f"id {id_type}, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else "")
    return (texts.join(starts, "row", "left").mapInArrow(lambda b: _cut(b, n, with_text), out)
            .withColumnRenamed("id", "doc_id"))
