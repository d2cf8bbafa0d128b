"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other do.

Both vocabularies cut the same bytes. Where a token of each ends at the same
byte, the two are linked, and such ends cut a text into groups. Most groups
are one token of each with the same bytes. An array over the first
vocabulary names that partner ahead of time, so these groups are counted in
vectors as long as the vocabulary. Only links of other groups are shuffled as
pairs.

Spark encodes every text once and stores its links. Counts over the whole
corpus then go back to the documents: as vectors for the same-bytes pairs, by
a join for the others.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at
from rankfolio.scratch import Scratch

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Long texts are encoded in parts that begin with the space between two letters, where no token of either crosses.
PART_CHARS = 1 << 20
_BORDER = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
_PAIR = 1 << 32


def byte_level_tokens(file: str) -> dict[bytes, int]:
    """Bytes of every ordinary token of a byte-level BPE vocabulary (``tokenizers`` JSON) and its id, its merge rank."""
    with open(file, encoding="utf-8") as f:
        stored = json.load(f)
    model, special = stored["model"], {t["content"] for t in stored["added_tokens"]}
    # printable characters stand for their own byte, the others for the code points from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    tokens = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if len(tokens) - len(merged) != 256 or merged != sorted(merged):
        raise ValueError(f"{file}: ids don't follow the order of merges over all 256 bytes")
    return tokens


class TokenPair:
    """Both vocabularies, loaded once a task."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        ranks = byte_level_tokens(byte_file)
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size = len(self.second)
        self.pieces = [self._piece_bytes(i) for i in range(size)]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.first_sizes[i] = len(token)
        self.second_sizes = np.array([len(p) for p in self.pieces])
        # of pieces with equal bytes, an ordinary one comes before a single byte's
        by_bytes = {self.pieces[i]: i for i in sorted(range(size), key=lambda i: not self.second.is_byte(i))}
        self.partner = np.full(len(self.first_sizes), -1)
        for token, i in ranks.items():
            self.partner[i] = by_bytes.get(token, -1)
        self.written = [f"{i}{end}".encode() for ends, n in ((",|", len(self.first_sizes)), (",;", size))
                        for i in range(n) for end in ends]

    def _piece_bytes(self, i: int) -> bytes:
        if self.second.is_byte(i):
            return bytes([int(self.second.id_to_piece(i)[3:5], 16)])
        if self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_unused(i):
            return b""
        return self.second.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a space and the text in both vocabularies; none if the text doesn't come back from them."""
        none = np.empty(0, np.int64)
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            return none, none
        if not text:
            return none, none
        cuts = [0]
        while (border := _BORDER.search(text, cuts[-1] + PART_CHARS)) is not None:
            cuts.append(border.start())
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], None])]
        second = [i for k, part in enumerate(parts) for i in self.second.encode(part[1:] if k else part)]
        if b"".join(map(self.pieces.__getitem__, second)) != b" " + raw:
            return none, none
        first = [i for k, part in enumerate(parts) for i in self.first.encode_ordinary(part if k else " " + part)]
        return np.array(first, np.int64), np.array(second, np.int64)

    def groups(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Where each group ends in both token rows, and all groups written out as ``a1,a2|b1;a3|b2,b3``."""
        if not len(first):
            return np.empty(0, np.int64), np.empty(0, np.int64), b""
        ends, others = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        at_other = np.searchsorted(others, ends)
        stop = np.flatnonzero(others[at_other] == ends)
        stop_other = at_other[stop]
        out = np.empty(len(first) + len(second), np.int64)
        for tokens, own, other, offset, begun in ((first, stop, stop_other, 0, 0),
                                                  (second, stop_other, stop, 2 * len(self.first_sizes), 1)):
            last = np.zeros(len(tokens), np.int64)
            last[own] = 1
            group = np.cumsum(last) - last
            # tokens of the other row that stand before this one
            before = np.append(0, other + 1)[group + begun]
            out[np.arange(len(tokens)) + before] = offset + 2 * tokens + last
        return stop, stop_other, b"".join(map(self.written.__getitem__, out.tolist()))[:-1]


_ENCODED = ("row long, doc_id {id}, n_a long, n_b long, n_groups long, groups_sha256 string, "
            "same array<int>, same_n array<int>, others array<struct<pair: bigint, n: bigint>>")


def _encoded(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """Both encodings of each text, with the distinct first tokens of its same-bytes links and its other distinct pairs."""
    pair = TokenPair(byte_file, piece_file)

    def lists(found: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.array(np.concatenate(found), kind))

    for rows, data, offsets in at.slices(batches, max_bytes=2 << 20):
        found = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            first, second = pair.encode(data[a:b].tobytes())
            stop, stop_other, written = pair.groups(first, second)
            x, y = first[stop], second[stop_other]
            same = pair.partner[x] == y
            found.append((len(first), len(second), len(stop), hashlib.sha256(written).hexdigest() if len(stop) else "",
                          *np.unique(x[same], return_counts=True),
                          *np.unique(x[~same] * _PAIR + y[~same], return_counts=True)))
        n_a, n_b, n_groups, digests, same, same_n, others, others_n = zip(*found)
        others, others_n = lists(others, pa.int64()), lists(others_n, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
             pa.array(n_groups, pa.int64()), pa.array(digests, pa.string()), lists(same, pa.int32()), lists(same_n, pa.int32()),
             pa.ListArray.from_arrays(others.offsets, pa.StructArray.from_arrays([others.values, others_n.values], ["pair", "n"]))],
            names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "same_n", "others"])


def _counted(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How often each first token has a same-bytes link, in one vector a task."""
    counts = np.zeros(size, np.int64)
    for batch in batches:
        tokens, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_n"))
        counts += np.bincount(tokens, times, size).astype(np.int64)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["a", "n"])


def _summed(batches: Iterator[pa.RecordBatch], counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the same-bytes links of each text, with the corpus-wide counts."""
    for batch in batches:
        tokens, row = at.list_column(batch.column("same"))
        tokens, times = tokens.to_numpy(), batch.column("same_n").flatten().to_numpy()
        ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))
        sums = [np.diff(np.append(0, np.append(0, np.cumsum(v[tokens] * times))[ends])) for v in (best.astype(np.int64), counts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
            + [pa.array(s) for s in sums], names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of a byte-level BPE vocabulary and of a SentencePiece vocabulary line up in every document.

    The first table has one row per input row: ``doc_id``; ``n_a`` and ``n_b``,
    tokens in each vocabulary; ``n_groups`` between common ends; ``n_links``;
    ``n_best``, links whose pair is the most frequent of its second token, ties
    included; ``count_sum``, the corpus-wide counts of its links summed up;
    ``groups_sha256``, a digest of all groups of ids. The second table has
    every linked pair of the corpus: ``a, b, n_links, best``.

    Texts are encoded with a space before them. Null and empty texts, and
    those that don't come back unchanged from both encodings, have no tokens:
    zeros and an empty digest. Rows with a null or repeated id are rows of
    their own. Other columns are ignored. An empty table gives empty results.
    Executors must reach both files.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text"))
    encoded = scratch.write(texts.mapInArrow(lambda b: _encoded(b, byte_file, piece_file), _ENCODED.format(id=id_type)),
                            "encoded")

    partner = TokenPair(byte_file, piece_file).partner
    size = len(partner)
    partners = spark.createDataFrame(pa.table({"a": np.arange(size), "b": partner}))
    same = (encoded.select("same", "same_n").mapInArrow(lambda b: _counted(b, size), "a long, n long")
            .groupBy("a").agg(F.sum("n").alias("n_links")).join(F.broadcast(partners), "a"))
    others = encoded.select("row", F.inline("others"))
    pairs = same.select("a", "b", "n_links").unionByName(
        others.groupBy("pair").agg(F.sum("n").alias("n_links")).select(F.shiftright("pair", 32).alias("a"), (F.col("pair") % _PAIR).alias("b"), "n_links"))
    pairs = scratch.write(pairs, "pairs")
    # one row for each second token
    highest = pairs.groupBy("b").agg(F.max("n_links").alias("highest"))
    pairs = scratch.write(pairs.join(F.broadcast(highest), "b")
                          .select("a", "b", "n_links", (F.col("n_links") == F.col("highest")).alias("best")), "judged")

    # at most one row for each first token reaches the driver
    known = pairs.join(F.broadcast(partners), ["a", "b"]).select("a", "n_links", "best").toArrow()
    counts, best = np.zeros(size, np.int64), np.zeros(size, bool)
    counts[known.column("a").to_numpy()] = known.column("n_links").to_numpy()
    best[known.column("a").to_numpy()] = known.column("best").to_numpy()
    sums = encoded.drop("others").mapInArrow(
        lambda b: _summed(b, counts, best), f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, "
        "groups_sha256 string, n_best long, count_sum long")
    rest = (others.join(pairs.select((F.col("a") * _PAIR + F.col("b")).alias("pair"), "n_links", "best"), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("n") * F.col("n_links")).alias("more_count")))
    return (sums.join(rest, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256"), pairs)
