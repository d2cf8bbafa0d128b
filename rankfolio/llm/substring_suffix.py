"""Removal of long repeated byte strings by distributed prefix doubling over sampled suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in another text or the same one. A string repeats only if its
prefixes do, so suffixes are ranked by ever longer prefixes and leave as soon
as their rank is unique:

1. Inside a task, fingerprints of 1, 2, 4, ... bytes at every position are
   doubled from the shorter ones. They choose sampled suffixes: in each
   stretch of ``length / 4`` starts, the one with the smallest fingerprint.
   Equal strings choose equal samples.
2. Spark groups the samples by the rank of the prefix that all strings
   choosing them share; samples of unique rank are dropped.
3. The others are ranked by the whole stretch of strings they stand for. Where
   a stretch repeats, all its strings do.
4. Only where a repeat begins or ends are single positions ranked by their
   full ``length`` bytes.

Ranks are 64-bit fingerprints; a removal always rests on two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.llm.row_numbers import numbered
from rankfolio.scratch import Scratch

WINDOW_BYTES = 400


class _Lengths:
    """Lengths derived from the string length: sampling gram, doubling limit, samples per stretch."""

    def __init__(self, length: int):
        if length < 8:
            raise ValueError("length must be at least 8 bytes")
        self.length = length
        self.stretch = max(2, length // 4)
        self.run = 1 << ((length * 3 // 4).bit_length() - 1)
        self.gram = min(16, self.run)
        self.core = length - self.stretch + 1
        self.reach = length + self.stretch + self.run

    def pieces(self, longest: int) -> int:
        return max(2, -(-longest // self.run))


def _sampled_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    k = _Lengths(length)
    low = np.uint64((1 << 20) - 1)
    for rows, data, offsets in at.slices(batches):
        ids = rows.column("id").to_numpy(zero_copy_only=False)
        long_enough = np.diff(offsets) >= length
        if not long_enough.any():
            continue
        starts_ok = at.covered(len(data), offsets[:-1][long_enough], offsets[1:][long_enough] - length + 1)
        for begin, size, (grams, runs) in at.blocks(data, k.reach, k.gram, k.run):
            ok = starts_ok[begin:begin + size]
            if not ok.any():
                continue
            keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
            chosen = (at.sliding_min(keys, k.stretch)[:size] & low).astype(np.int64)
            if len(chosen) < size:
                chosen = np.pad(chosen, (0, size - len(chosen)), constant_values=-1)
            chosen[~ok] = -1
            edges = np.flatnonzero(np.diff(chosen)) + 1
            first = np.concatenate([[0], edges])
            last = np.concatenate([edges, [size]]) - 1
            taken = chosen[first] >= 0
            first, last = first[taken], last[taken]
            sample = chosen[first]
            prefix = at.span_codes(runs, k.run, sample, k.core, k.pieces(k.core))
            whole = at.span_codes(runs, k.run, first, last - first + length, k.pieces(length + k.stretch))
            row = np.searchsorted(offsets, first + begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(first + begin - offsets[row]), pa.array((last - first).astype(np.int32)),
                 at.signed(prefix), at.signed(whole)], names=["id", "first", "more", "prefix", "whole"])


def _undecided_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    k = _Lengths(length)
    for rows, data, offsets in at.slices(batches):
        spans, row = at.list_column(rows.column("spans"))
        ids = rows.column("id").to_numpy(zero_copy_only=False)
        first = spans.field("first").to_numpy() + offsets[row]
        position, span = at.ranges(first, first + spans.field("more").to_numpy())
        prefix = spans.field("prefix").to_numpy()[span]
        row = row[span]
        order = np.argsort(position, kind="stable")
        position, prefix, row = position[order], prefix[order], row[order]
        for begin, size, (runs,) in at.blocks(data, k.reach, k.run):
            a, b = np.searchsorted(position, [begin, begin + size])
            if a == b:
                continue
            full = at.span_codes(runs, k.run, position[a:b] - begin, length, k.pieces(length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[a:b]]), pa.array(position[a:b] - offsets[row[a:b]]), pa.array(prefix[a:b]),
                 at.signed(full)], names=["id", "first", "prefix", "full"])


def _cut(batches: Iterator[pa.RecordBatch], length: int, with_text: bool,
         carried: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in at.slices(batches):
        spans, row = at.list_column(rows.column("spans"))
        first = spans.field("first").to_numpy() + offsets[row]
        gone = at.covered(len(data), first, first + spans.field("more").to_numpy() + length)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        opens[inner] = gone[inner]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
        runs = np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets])
        kept, texts = [], []
        for i, n in enumerate(removed):
            piece = data[offsets[i]:offsets[i + 1]]
            piece = (piece[~gone[offsets[i]:offsets[i + 1]]] if n else piece).tobytes()
            kept.append(hashlib.sha256(piece).hexdigest())
            if with_text:
                texts.append(piece.decode("utf-8", "ignore").encode() if n else piece)
        columns = [rows.column("carried_doc_id"), pa.array(np.diff(offsets)), pa.array(removed.astype(np.int64)),
                   pa.array(runs.astype(np.int64)), pa.array(kept, pa.string())]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        if with_text:
            # unsafe, so that an untouched text comes back as it was even if it isn't valid UTF-8
            columns.append(pa.array(texts, pa.binary()).cast(pa.string(), safe=False))
            names.append("kept_text")
        columns, names = columns + [rows.column(f"carried_{c}") for c in carried], names + list(carried)
        yield pa.RecordBatch.from_arrays(columns, names=names)


def remove_repeated_strings(docs: DataFrame, length: int = WINDOW_BYTES, id_col: str = "doc_id",
                            text_col: str = "text", with_text: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Each document's bytes left after removing every string of ``length`` bytes that occurs more than once.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked
    for, ``kept_text`` (a character cut in half is dropped) and the ``carried``
    columns of the same row. A null text is empty; texts shorter than
    ``length`` keep everything; rows with a null or repeated id are texts like
    any other. Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = numbered(docs.select(F.col(id_col).alias("carried_doc_id"), F.col(text_col).alias("text"),
                                *[F.col(c).alias(f"carried_{c}") for c in carried]), "id")
    texts = rows.select("id", "text")

    samples = scratch.write(texts.mapInArrow(
        lambda b: _sampled_suffixes(b, length), "id long, first long, more int, prefix long, whole long"), "samples")
    # ranks are stored before they are joined, so that Spark can split what joins a common one
    prefixes = scratch.write(samples.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix"),
                             "prefixes")
    shared = scratch.write(samples.join(prefixes, "prefix", "left_semi"), "shared")
    scratch.drop("samples", "prefixes")

    tag = F.xxhash64("id", "first")
    stretches = shared.groupBy("prefix", "whole").agg(F.count("*").alias("n"), F.min(tag).alias("tag"))
    open_prefixes = (stretches.groupBy("prefix").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                     .where("kinds > 1 and least = 1").select("prefix", F.lit(True).alias("open")))
    # prefixes meet before the single samples do, so that a common prefix isn't a hot key
    stretches = scratch.write(stretches.join(open_prefixes, "prefix", "left"), "stretches")
    ranked = (shared.join(stretches, ["prefix", "whole"])
              .select("id", "first", "more", "prefix", (F.col("n") > 1).alias("repeated"),
                      (F.col("open").isNotNull() & ((F.col("n") == 1) | (tag == F.col("tag")))).alias("undecided"))
              .where("repeated or undecided"))
    ranked = scratch.write(ranked, "ranked")
    scratch.drop("shared", "stretches")

    undecided = (ranked.where("undecided").groupBy("id")
                 .agg(F.collect_list(F.struct("first", "more", "prefix")).alias("spans")))
    strings = scratch.write(texts.join(undecided, "id").mapInArrow(
        lambda b: _undecided_strings(b, length), "id long, first long, prefix long, full long"), "strings")
    twice = scratch.write(strings.groupBy("prefix", "full").agg(F.count("*").alias("n")).where("n > 1")
                          .select("prefix", "full"), "twice")
    spans = (strings.join(twice, ["prefix", "full"], "left_semi").select("id", "first", F.lit(0).alias("more"))
             .unionByName(ranked.where("repeated").select("id", "first", "more"))
             .groupBy("id").agg(F.collect_list(F.struct("first", "more")).alias("spans")))
    out = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    out += ", kept_text string" if with_text else ""
    out += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return rows.join(spans, "id", "left").mapInArrow(lambda b: _cut(b, length, with_text, carried), out)
