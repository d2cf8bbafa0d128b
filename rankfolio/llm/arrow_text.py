"""Vectorised helpers over Arrow text columns: byte fingerprints, words and slices of bounded size.

Everything works on the concatenated bytes of many texts at once, so the cost
per text is a few array operations and no Python loop runs over characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BLOCK = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each slice holds at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of two strings joined, from the fingerprints of each."""
    out = left * _MULTIPLIER
    out += right
    out ^= out >> _SHIFT
    return out


def doubled(codes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Fingerprints of every run of ``lengths`` symbols (powers of two, rising), by doubling the run length."""
    out, length = [], 1
    for wanted in lengths:
        while length < wanted:
            codes = mix(codes[:-length], codes[length:]) if len(codes) > length else codes[:0]
            length *= 2
        out.append(codes)
    return out


def blocks(data: np.ndarray, reach: int, *lengths: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Fingerprints in blocks of positions, so that memory stays bounded for texts of any length.

    Yields the first position, the number of positions the block owns, and
    the fingerprints, which cover ``reach`` further bytes where there are any.
    """
    for start in range(0, len(data), BLOCK):
        size = min(BLOCK, len(data) - start)
        yield start, size, doubled(_BYTE_CODES[data[start:start + size + reach]], *lengths)


def span_codes(runs: np.ndarray, run: int, starts: np.ndarray, lengths, pieces: int) -> np.ndarray:
    """Fingerprints of spans of ``run`` to ``pieces * run`` symbols, from fingerprints of runs that cover them."""
    slack = lengths - run
    out = runs[starts] + np.asarray(lengths).astype(np.uint64)
    for k in range(1, pieces):
        out = mix(out, runs[starts + slack * k // (pieces - 1)])
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def words(data: np.ndarray, offsets: np.ndarray,
          kinds: np.ndarray = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends in ``data``, and the offsets of each text's words; words never cross texts.

    ``kinds`` gives a kind for each byte value: bytes of kind 0 separate
    words, those of kind 1 form words, and each byte of kind 2 is a word of
    its own. Without it, a word is a run of bytes that are not white space.
    """
    kind = np.zeros(len(data) + 1, np.uint8)
    kind[:-1] = (_IS_WORD if kinds is None else kinds)[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    breaks[offsets] = True
    starts = np.flatnonzero(breaks[:-1] & (kind[:-1] > 0))
    return starts, np.flatnonzero(breaks[1:] & (kind[:-1] > 0)) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word: its eight-byte blocks mixed in order, with its length."""
    lengths = ends - starts
    out = lengths.astype(np.uint64) * _BYTE_CODES[1]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        block = np.ascontiguousarray(eight[starts[todo] + at]).view("<u8").ravel()
        left = np.minimum(lengths[todo] - at, 8).astype(np.uint64)
        block = block & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        block = (block ^ (block >> np.uint64(32))) * _BYTE_CODES[2]
        out[todo] = mix(out[todo], block ^ (block >> np.uint64(31)))
        at += 8
        todo = todo[lengths[todo] > at]
    return out


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the inclusive ranges, and the index of the range each comes from."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open ranges."""
    steps = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The flat values of a list column and the row each belongs to; a null list is empty."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.repeat(np.arange(len(column)), sizes)


def signed(codes: np.ndarray) -> pa.Array:
    """Fingerprints as signed 64-bit integers, the type Spark has."""
    return pa.array(codes.view(np.int64))
