"""Near-duplicate groups by min-max hashing.

A document is the set of its distinct word shingles. Two documents are linked
if their sets' overlap, as a share of their union, reaches a threshold, and
linked documents form groups.

Each hash permutation gives two values of a signature, the smallest and the
largest code of the set, so a signature of 128 values takes 64 hash passes.
Four values form a band; documents that share a band are candidates. At an
overlap of 0.8 a pair shares none of the 32 bands once in twenty million.
Signatures only choose candidates: each link is confirmed on the full sets.

Documents with the same set are one class and are handled once. In a bucket of
candidates, each is first compared with the one of smallest id, which joins
most groups. Where a bucket still holds several groups, its members are then
compared across groups, in blocks of bounded size, so no link is lost however
many near copies share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.llm.components import components
from rankfolio.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
PERMUTATIONS = 64
BAND_VALUES = 4
BLOCK_SHINGLES = 2_000_000
#: Signature agreement below which a pair can't reach the threshold, as a distance from it: six standard deviations,
#: so that fewer pairs at the threshold fail here than share no band.
SLACK = 0.22

_RNG = np.random.default_rng(11)
_ODD = _RNG.integers(0, 2**63, 2 * PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes, sorted within each text, and the number of each text.

    A shingle is ``size`` words in a row with A to Z in lower case; a text of
    fewer words has one, the whole sequence; a text without words has none.
    """
    data = at.LOWER[data]
    starts, ends, texts = at.words(data, offsets)
    codes = at.word_codes(data, starts, ends)
    n = np.diff(texts)
    row = np.repeat(np.arange(len(n)), n)
    index = np.arange(len(codes)) - texts[row]
    out = codes.copy()
    for k in range(1, size):
        more = np.flatnonzero(index + k < n[row])
        out[more] = at.mix(out[more], codes[more + k])
    shingle = (index + size <= n[row]) | (index == 0)
    out, row = out[shingle], row[shingle]
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.bincount(row[new], minlength=len(n))


def signatures(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Smallest and largest code of each set under each permutation: a row a set, two columns a permutation."""
    out = np.empty((len(firsts), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS if len(firsts) else 0):
        values = codes * _ODD[2 * k]
        values ^= values >> np.uint64(32)
        values *= _ODD[2 * k + 1]
        out[:, 2 * k] = np.minimum.reduceat(values, firsts)
        out[:, 2 * k + 1] = np.maximum.reduceat(values, firsts)
    return out


def _fixed(values: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    flat = np.ascontiguousarray(values).ravel()
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], at.signed(flat))


def _sign(batches: Iterator[pa.RecordBatch], size: int, keep_sets: bool) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in at.slices(batches, max_bytes=4 << 20):
        codes, n = shingle_sets(data, offsets, size)
        some = n > 0
        firsts = (np.cumsum(n) - n)[some]
        values = signatures(codes, firsts)
        bands = values[:, ::BAND_VALUES]
        for k in range(1, BAND_VALUES):
            bands = at.mix(bands, values[:, k::BAND_VALUES])
        ids = rows.column("id").filter(pa.array(some))
        if keep_sets:
            cuts = np.append(firsts, len(codes))
            yield pa.RecordBatch.from_arrays(
                [ids, _fixed(bands), pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()),
                 pa.array([codes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["id", "bands", "sketch", "codes"])
            continue
        sums = [np.add.reduceat(codes, firsts), np.add.reduceat(codes * _ODD[0] ^ (codes >> np.uint64(31)), firsts)
                ] if len(firsts) else [codes, codes]
        yield pa.RecordBatch.from_arrays([ids, pa.array(n[some]), at.signed(sums[0]), at.signed(sums[1]), _fixed(bands)],
                                         names=["id", "n", "set_a", "set_b", "bands"])


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap enough."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = [_linked(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), percent)
                for a, b in zip(batch.column("codes"), batch.column("centre_codes"))]
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _across_groups(key: tuple, table: pa.Table, percent: int) -> pa.Table:
    """Links between different groups of one bucket, or of two blocks of a large one."""
    band, left, right = (k.as_py() for k in (key[0], key[2], key[3]))
    ids = table.column("id").to_pylist()
    codes = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("codes")]
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    _, group = np.unique(table.column("root").to_numpy(), return_inverse=True)
    block = table.column("block").to_numpy()
    found = []
    for i in np.flatnonzero(block == left):
        others = np.flatnonzero((group != group[i]) & (block == right))
        if left == right:
            others = others[others > i]
        others = others[(sketch[others] == sketch[i]).mean(axis=1) >= percent / 100 - SLACK]
        # a pair is compared in the first band it shares only
        others = others[(bands[others] == bands[i]).argmax(axis=1) == band]
        for j in others:
            if group[i] != group[j] and _linked(codes[i], codes[j], percent):
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in found], table.schema.field("id").type),
                     "b": pa.array([b for _, b in found], table.schema.field("id").type)})


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies of every document.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row;
    ``component_id`` is the smallest id of the group, whose document is kept.
    Documents without words (null text too) are groups of their own. Rows that
    repeat an id are taken as one node, with the links of each. A row with a
    null id is linked with nothing and kept. Ids must be numbers. Other
    columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")

    signed = scratch.write(texts.mapInArrow(
        lambda b: _sign(b, shingle_words, False),
        f"id {id_type}, n long, set_a long, set_b long, bands array<bigint>"), "signed")
    classes = scratch.write(signed.where("id is not null").groupBy("set_a", "set_b", "n")
                            .agg(F.min("id").alias("class")), "classes")
    one_each = signed.join(classes.select(F.col("class").alias("id"), "set_a", "set_b", "n"),
                           ["id", "set_a", "set_b", "n"], "left_semi")
    banded = one_each.select("id", "n", F.posexplode("bands").alias("band", "key"))
    buckets = (banded.groupBy("band", "key")
               .agg(F.min("id").alias("centre"), F.max("id").alias("last"), F.sum("n").alias("held"))
               .where("centre < last").drop("last"))
    members = scratch.write(banded.drop("n").join(buckets, ["band", "key"]), "members")

    wanted = members.select("id").distinct()
    sets = scratch.write(known.join(wanted, "id").mapInArrow(
        lambda b: _sign(b, shingle_words, True), f"id {id_type}, bands array<bigint>, sketch binary, codes binary"), "sets")
    pairs = members.where("id <> centre").select("id", "centre").distinct()
    centres = sets.select(F.col("id").alias("centre"), F.col("codes").alias("centre_codes"))
    links = scratch.write(
        pairs.join(sets.select("id", "codes"), "id").join(centres, "centre")
        .select(F.col("id").alias("a"), F.col("centre").alias("b"), "codes", "centre_codes")
        .mapInArrow(lambda b: _confirm(b, percent), f"a {id_type}, b {id_type}"), "confirmed")
    roots = components(links, scratch)

    grouped = (members.join(roots, members["id"] == roots["node"], "left")
               .select("id", "band", "key", "held", F.coalesce("root", "id").alias("root")))
    mixed = (grouped.groupBy("band", "key").agg(F.min("root").alias("a"), F.max("root").alias("b"))
             .where("a < b").select("band", "key"))
    blocks = F.ceil(F.col("held") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = (grouped.join(mixed, ["band", "key"], "left_semi").withColumn("blocks", blocks).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "band", "key", "root", "block", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right")))
    more = (spread.join(sets, "id").groupBy("band", "key", "left", "right")
            .applyInArrow(lambda k, t: _across_groups(k, t, percent), f"a {id_type}, b {id_type}"))
    more = scratch.write(more, "across")
    if not more.isEmpty():
        roots = components(links.unionByName(more), scratch)

    own_class = signed.join(classes, ["set_a", "set_b", "n"]).select("id", "n", "class")
    by_row = (own_class.join(roots, own_class["class"] == roots["node"], "left")
              .groupBy("id").agg(F.max("n").alias("n"), F.min(F.coalesce("root", "class")).alias("component_id")))
    return (texts.select("id").join(by_row, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept")))
