"""Conflict-constrained best-fit packing of documents into training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are placed longest first, each into the open sequence that it fills most
tightly and that holds neither a copy of it nor its source. Open sequences are
ordered by the room they have left and carry one bitmap of the duplicate
clusters and sources inside, so a conflict is one bitwise test and the search
moves on to the next tighter sequence until one fits.

A source that holds a large share of all documents can't be kept to one a
sequence without leaving sequences half empty. Its documents are dealt over
as many slots as its share calls for, and each slot counts as a source.

Spark deals pieces evenly over shards of bounded size by a hash of their id,
so no source or cluster gathers in one task, and packs each shard on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.scratch import Scratch

CAPACITY = 2048
SHARD_PIECES = 20_000


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and a fingerprint of their sequence as its duplicate cluster."""
    for rows, data, offsets in at.slices(batches):
        starts, ends, texts = at.words(at.LOWER[data], offsets)
        n = np.diff(texts)
        index = np.arange(len(starts)) - np.repeat(texts[:-1], n)
        placed = at.mix(at.word_codes(at.LOWER[data], starts, ends), index.astype(np.uint64))
        totals = np.append(np.uint64(0), np.cumsum(at.mix(placed, placed), dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("source"), pa.array(n), at.signed(totals[texts[1:]] - totals[texts[:-1]])],
            names=["doc_id", "source", "n", "cluster"])


def best_fit(lengths: list[int], marks: list[int], capacity: int) -> list[int]:
    """The sequence each piece goes to. ``marks`` are bitmaps of what must not meet; pieces come longest first.

    Pieces of equal length and marks should be neighbours: the search for the
    next one then goes on where the last ended, as all sequences passed over
    hold the same marks still. A piece without marks fits the sequence just
    used as well, so its search begins anew.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a sequence with room r is open
    held: list[int] = []
    out = []
    last, room, place = None, 0, 0
    for length, mark in zip(lengths, marks):
        if not mark or (length, mark) != last:
            last, room, place = (length, mark), length, 0
        chosen = -1
        while rooms >> room:
            step = rooms >> room
            skip = (step & -step).bit_length() - 1
            if skip:
                room, place = room + skip, 0
            open_here = by_room[room]
            while place < len(open_here) and held[open_here[place]] & mark:
                place += 1
            if place < len(open_here):
                chosen = open_here[place]
                open_here[place] = open_here[-1]
                open_here.pop()
                if not open_here:
                    rooms &= ~(1 << room)
                break
            room, place = room + 1, 0
        left = (room if chosen >= 0 else capacity) - length
        if chosen < 0:
            chosen = len(held)
            held.append(0)
        held[chosen] |= mark
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
        out.append(chosen)
    return out


def _pack(table: pa.Table, capacity: int) -> pa.Table:
    rows = table.to_pylist()
    total = sum(r["n_words"] for r in rows)
    per_sequence = max(1.0, len(rows) * capacity / max(1, total))
    sources = Counter(r["source"] for r in rows)
    slots = {s: max(1, int(np.ceil(2 * per_sequence * n / len(rows)))) for s, n in sources.items()}
    bits: dict[tuple, int] = {}
    clusters = Counter(r["cluster"] for r in rows)

    def bit(*key: object) -> int:
        return 1 << bits.setdefault(key, len(bits))

    dealt: Counter = Counter()
    rows.sort(key=lambda r: (-r["n_words"], r["cluster"], str(r["source"]), str(r["doc_id"]), r["first_word"]))
    marks = []
    for r in rows:
        mark = bit("cluster", r["cluster"]) if clusters[r["cluster"]] > 1 else 0
        if r["source"] is not None and sources[r["source"]] > 1:
            # copies share a slot, so that equal pieces have equal marks
            slot = (r["cluster"] if clusters[r["cluster"]] > 1 else dealt[r["source"]]) % slots[r["source"]]
            dealt[r["source"]] += 1
            mark |= bit("source", r["source"], slot)
        marks.append(mark)
    chosen = best_fit([r["n_words"] for r in rows], marks, capacity)
    shard = rows[0]["shard"] if rows else 0
    position: Counter = Counter()
    out = []
    for r, sequence in zip(rows, chosen):
        out.append({"doc_id": r["doc_id"], "first_word": r["first_word"], "n_words": r["n_words"],
                    "sequence_id": (shard << 32) + sequence, "position": position[sequence]})
        position[sequence] += 1
    kinds = [("doc_id", table.schema.field("doc_id").type), ("first_word", pa.int64()), ("n_words", pa.int64()),
             ("sequence_id", pa.int64()), ("position", pa.int32())]
    return pa.Table.from_pylist(out, schema=pa.schema(kinds))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Which sequence of ``capacity`` words every part of every document goes to.

    Returns ``doc_id, first_word, n_words, sequence_id, position``, one row per
    piece. No sequence holds two documents of the same words (case aside) or
    two of one source slot; the pieces of one long document may not meet
    either. Documents without words get one row without a sequence. A null
    source conflicts with nothing; a null or repeated id is packed like any
    other. Other columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = scratch.write(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        _measured, f"doc_id {id_type}, source string, n long, cluster long"), "measured")
    pieces = measured.where("n > 0").select(
        "doc_id", "source", "cluster", "n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(capacity).cast("long"))).alias("first_word")
    ).withColumn("n_words", F.least(F.lit(capacity), F.col("n") - F.col("first_word"))).drop("n")
    total = measured.agg(F.sum(F.ceil(F.col("n") / capacity))).first()[0] or 0
    shards = max(1, -(-int(total) // shard_pieces))
    packed = (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "first_word"), F.lit(shards)))
              .groupBy("shard").applyInArrow(
                  lambda t: _pack(t, capacity),
                  f"doc_id {id_type}, first_word long, n_words long, sequence_id long, position int"))
    empty = measured.where("n = 0").select(
        "doc_id", F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("int").alias("position"))
    return packed.unionByName(empty)
