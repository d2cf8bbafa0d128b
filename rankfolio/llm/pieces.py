"""SentencePiece encoding and decoding with N-best segmentation.

All ways to cut a text into vocabulary pieces form a lattice. No piece has a
space after another character, so the lattice falls apart into one small
lattice for each word with all spaces before it, and each distinct word of a
batch is worked out once, all words side by side. A
forward Viterbi pass gives the best score up to every position. Those scores
are the exact remaining cost for an A* search that walks back from the end of
the word, so it meets complete segmentations in the order of their scores. A
text's N best segmentations differ only in the words that lose least by a
change, and only those are searched.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import arrow_text as at

SPACE_MARK = "▁"
_TABLE_SHIFT = np.uint64(42)
#: Stored scores down here say that a piece has no rank of its own.
_PLACEHOLDER = -1e8


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (the space mark is a space) with log-probabilities, and sorted codes to find them by.

    ``may_end`` and ``may_grow`` tell by the leading bits of a code whether it
    can be a piece or the beginning of one; a wrong yes costs a look-up only.
    """

    pieces: list[bytes]
    scores: np.ndarray
    codes: np.ndarray
    ids: np.ndarray
    may_end: np.ndarray
    may_grow: np.ndarray
    longest: int


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file.

    Vocabularies built by merging store each piece's rank in place of a
    probability; ranks then give log-probabilities by Zipf's law. Pieces of
    spaces only have a placeholder far below all ranks and come right after the
    last one. Byte pieces stand for characters that the vocabulary lacks and
    score below any other.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    stored = np.array([model.get_score(i) for i in range(n)])
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)])
    is_byte = np.array([model.is_byte(i) for i in range(n)])
    usable = ~special & ~is_byte
    placeholder = usable & (stored <= _PLACEHOLDER)
    stored[placeholder] = stored[usable & ~placeholder].min() - 1
    ranked = usable.any() and np.array_equal(stored[usable], np.round(stored[usable]))
    scores = -np.log(2.0 - stored.clip(max=0)) - np.log(np.log(n + 2)) if ranked else stored.astype(float)
    scores[is_byte] = scores[usable].min() - 10
    texts = [model.id_to_piece(i) for i in range(n)]
    pieces = [bytes([int(t[3:5], 16)]) if b else b"" if s else t.replace(SPACE_MARK, " ").encode()
              for t, b, s in zip(texts, is_byte, special)]
    plain = {pieces[i] for i in np.flatnonzero(usable)}
    taken = np.array([i for i in range(n) if usable[i] or is_byte[i] and pieces[i] not in plain])
    by_code = {_code(pieces[i]): i for i in taken}
    codes = np.array(sorted(by_code), np.uint64)
    prefixes = {_code(pieces[i][:k]) for i in taken for k in range(1, len(pieces[i]) + 1)}
    return Vocabulary(pieces, scores, codes, np.array([by_code[int(c)] for c in codes]),
                      _marked(codes), _marked(np.array(list(prefixes), np.uint64)), max(len(pieces[i]) for i in taken))


def _code(piece: bytes) -> int:
    """The same fingerprint as ``_edges`` builds byte by byte."""
    out = 0
    for b in piece:
        out = (out ^ (b + 1)) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        out ^= out >> 32
    return out


def _marked(codes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, bool)
    table[codes >> _TABLE_SHIFT] = True
    return table


def _edges(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece at every position of the words: start, length, piece id. ``ends`` is each position's word end."""
    live = np.arange(len(data))
    code = np.zeros(len(data), np.uint64)
    out = []
    for length in range(1, vocabulary.longest + 1):
        code = (code ^ (data[live + length - 1].astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
        slot = (code >> _TABLE_SHIFT).astype(np.int64)
        some = np.flatnonzero(vocabulary.may_end[slot])
        place = np.minimum(np.searchsorted(vocabulary.codes, code[some]), len(vocabulary.codes) - 1)
        found = vocabulary.codes[place] == code[some]
        out.append((live[some[found]], np.full(int(found.sum()), length), vocabulary.ids[place[found]]))
        more = np.flatnonzero(vocabulary.may_grow[slot] & (live + length < ends[live]))
        live, code = live[more], code[more]
        if not len(live):
            break
    return tuple(np.concatenate(x) for x in zip(*out))


def _best(source: np.ndarray, target: np.ndarray, score: np.ndarray, step: np.ndarray, size: np.ndarray, nodes: int,
          origins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best total from an origin to every node and the edge it arrives by.

    Edges are taken in rising ``step``, the distance of their target from the
    origin, and of one step by their size; no two edges of a group then have
    the same target, so each group is one vector operation.
    """
    total, by = np.full(nodes, -np.inf), np.full(nodes, -1)
    total[origins] = 0
    group = step * (int(size.max(initial=0)) + 1) + size
    if group.max(initial=0) < 1 << 16:
        group = group.astype(np.uint16)  # sorted in linear time
    order = np.argsort(group, kind="stable")
    source, target, score, group = source[order], target[order], score[order], group[order]
    cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        reached, into = total[source[a:b]] + score[a:b], target[a:b]
        better = np.flatnonzero(reached > total[into])
        total[into[better]], by[into[better]] = reached[better], order[a:b][better]
    return total, by


def n_best(arcs: list[list[tuple[int, float, int]]], forward: list[float], n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one word, best first.

    ``arcs[end]`` lists ``(start, score, piece)``; ``forward`` holds the best
    score from the start of the word to each position.
    """
    queue = [(-forward[-1], 0, len(arcs) - 1, 0.0, None)]
    found, pushed = [], 0
    while queue and len(found) < n:
        _, _, at_byte, behind, path = heapq.heappop(queue)
        if at_byte == 0:
            pieces = []
            while path:
                piece, path = path
                pieces.append(piece)
            found.append((behind, pieces))
            continue
        for start, score, piece in arcs[at_byte]:
            pushed += 1
            heapq.heappush(queue, (-(forward[start] + score + behind), pushed, start, behind + score, (piece, path)))
    return found


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, n: int) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(model_file)
    for rows, data, offsets in at.slices(batches, max_bytes=2 << 20):
        # a space before every text, as the encoding has it; then each run of spaces opens a word
        sizes = np.diff(offsets)
        text = np.insert(data, offsets[:-1][sizes > 0], 32)
        starts_row = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
        space = text == 32
        follows = np.append(False, space[:-1])[:len(text)]
        follows[starts_row[:-1][sizes > 0]] = False
        opens = np.flatnonzero(space & ~follows)
        closes = np.append(opens[1:], len(text))[:len(opens)]
        codes = at.word_codes(text, opens, closes)
        _, first, word = np.unique(codes, return_index=True, return_inverse=True)
        length = (closes - opens)[first]
        base = np.cumsum(length + 1) - length - 1
        position, owner = at.ranges(opens[first], closes[first] - 1)
        node = position - opens[first][owner] + base[owner]
        start, size, piece = _edges(text[position], (np.cumsum(length))[owner], vocabulary)
        source, owner = node[start], owner[start]
        target, score, nodes = source + size, vocabulary.scores[piece], int((length + 1).sum())
        forward, by = _best(source, target, score, target - base[owner], size, nodes, base)
        back, _ = _best(target, source, score, (base + length)[owner] - source, size, nodes,
                        base + length)

        # walk all words back at once along their best edges
        cursor, on_path, steps = base + length, np.zeros(len(source), bool), []
        walking = np.arange(len(base))[length > 0]
        while len(walking):
            edge = by[cursor[walking]]
            on_path[edge] = True
            steps.append((walking, edge))
            cursor[walking] = source[edge]
            walking = walking[cursor[walking] > base[walking]]
        path = np.flatnonzero(on_path)
        path = path[np.lexsort((source[path], owner[path]))]
        path_cuts = np.searchsorted(owner[path], np.arange(len(base) + 1))
        loss = np.full(len(base), np.inf)
        off = np.flatnonzero(~on_path)
        np.minimum.at(loss, owner[off], forward[base + length][owner[off]] - (forward[source] + score + back[target])[off])

        taken, which = at.ranges(path_cuts[word], path_cuts[word + 1] - 1)
        ids = piece[path[taken]].astype(np.int32)
        word_row = np.searchsorted(opens, starts_row)
        before = np.concatenate([[0], np.cumsum(np.diff(path_cuts)[word])])
        total = np.concatenate([[0], np.cumsum(forward[base + length][word])])
        by_owner = np.argsort(owner, kind="stable")
        owner_cuts = np.searchsorted(owner[by_owner], np.arange(len(base) + 1))

        @cache
        def alternatives(w: int) -> list[tuple[float, list[int]]]:
            """What the best other segmentations of a word lose against the one taken, and their pieces."""
            arcs: list[list] = [[] for _ in range(int(length[w]) + 1)]
            for e in by_owner[owner_cuts[w]:owner_cuts[w + 1]].tolist():
                arcs[int(target[e] - base[w])].append((int(source[e] - base[w]), float(score[e]), int(piece[e])))
            found = n_best(arcs, forward[base[w]:base[w] + length[w] + 1].tolist(), n)
            # of several with the same best score, the search needn't meet the one taken first
            best = piece[path[path_cuts[w]:path_cuts[w + 1]]].tolist()
            return [(found[0][0] - s, p) for s, p in found if p != best][:n - 1]

        others = []
        for i in range(rows.num_rows):
            a, b = word_row[i], word_row[i + 1]
            combined: list[tuple[float, list[dict]]] = [(0.0, [])]
            if n > 1 and a < b:
                losses = loss[word[a:b]]
                least = np.argpartition(losses, n - 2)[:n - 1] if b - a > n - 1 else np.arange(b - a)
                for k in least[np.isfinite(losses[least])].tolist():
                    place = int(before[a + k] - before[a])
                    edits = [(0.0, []), *((x, [{"at": place, "pieces": p}]) for x, p in alternatives(int(word[a + k])))]
                    combined = heapq.nsmallest(n, ((x + y, e + f) for x, e in combined for y, f in edits),
                                               key=lambda c: c[0])
            others.append([{"loss": x, "words": e} for x, e in combined[1:]])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.ListArray.from_arrays(before[word_row].astype(np.int32), pa.array(ids)),
             pa.array(total[word_row[1:]] - total[word_row[:-1]]), pa.array(others, _OTHERS)],
            names=["doc_id", "pieces", "score", "others"])


_OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("words", pa.list_(pa.struct(
    [("at", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))


def _with_digest(encoded: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(model_file)
    for batch in encoded:
        digests = [hashlib.sha256(t).hexdigest() for t in _texts(batch.column("pieces"), vocabulary)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())],
                                         names=[*batch.schema.names, "text_sha256"])


def encode(docs: DataFrame, model_file: str, n: int = 5, with_digest: bool = False) -> DataFrame:
    """The ``n`` best segmentations of every text.

    Returns ``doc_id, pieces, score, others``, one row per input row.
    ``pieces`` is the best segmentation. ``others`` lists the next ones, each
    with the score it loses and the words it cuts differently: the index in
    ``pieces`` where the word begins, and its other pieces. Null and empty
    texts have no pieces. No two segmentations are the same; those of equal
    score come in a fixed order.
    Other columns are ignored. If asked for, ``text_sha256`` is the digest of
    the text that ``pieces`` decode to; it equals the input's if nothing is lost.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = (f"doc_id {id_type}, pieces array<int>, score double, "
           "others array<struct<loss: double, words: array<struct<at: int, pieces: array<int>>>>>")
    if with_digest:
        return docs.select("doc_id", "text").mapInArrow(
            lambda b: _with_digest(_encode(b, model_file, n), model_file), out + ", text_sha256 string")
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encode(b, model_file, n), out)


def _texts(pieces: pa.Array, vocabulary: Vocabulary) -> list[bytes]:
    """The text of every row of pieces, without the space that encoding puts before it."""
    ids, row = at.list_column(pieces)
    data, offsets = at.column_bytes(pa.array(vocabulary.pieces, pa.large_binary()).take(ids))
    cuts, raw = offsets[np.searchsorted(row, np.arange(len(pieces) + 1))].tolist(), data.tobytes()
    return [raw[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(model_file)
    for batch in batches:
        texts = [t.decode("utf-8", "replace") for t in _texts(batch.column("pieces"), vocabulary)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of every row's ``pieces``: ``doc_id, text``. Null or no pieces give an empty text."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("pieces").cast("array<int>")).mapInArrow(
        lambda b: _decode(b, model_file), f"doc_id {id_type}, text string")
