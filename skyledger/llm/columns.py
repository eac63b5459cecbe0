"""Helpers for Arrow tasks that work on whole text columns as flat numpy arrays.

A batch of texts becomes one array of bytes with offsets. Words are maximal runs of bytes other
than space and the ASCII controls 9 to 13; ``A`` to ``Z`` count as lower case. Words and word
sequences are known by 64-bit hashes from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BLOCK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
BYTE_CODES = EXACT_CODES[LOWER]


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            self.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, ODD))))
            self.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, ODD_INVERSE))))
        return self.up, self.down


POWERS = Powers()


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each span, whatever its place."""
    up, down = POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows in blocks of about ``most`` bytes (one row at least): row slice, bytes and offsets from 0."""
    if not len(column):
        return
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of each row's words among them. ``gap`` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gap[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = GAP) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the offsets of each row's words."""
    starts, ends, rows = find_words(data, offsets, gap)
    return span_hashes(BYTE_CODES[data], starts, ends), rows


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """The row that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each row; a shorter row is one run, an empty one none."""
    counts = np.diff(rows)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - rows[:-1], made)
    size = np.repeat(np.minimum(counts, width), made)
    out = size.astype(np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for k in range(width):
        out = out * ODD + np.where(k < size, padded[first + k], np.uint64(0))
    return mix(out), offsets


def distinct_by_row(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of runs laid end to end, and the offsets of the runs."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets


def pack(table: np.ndarray) -> bytes:
    """A table of counts as compressed bytes; one that is mostly empty takes little room."""
    return pa.Codec("zstd").compress(table.tobytes(), asbytes=True)


def unpack(data: pa.Scalar, kind: type, items: int) -> np.ndarray:
    """The table of a binary Arrow value."""
    return np.frombuffer(pa.Codec("zstd").decompress(data.as_buffer(), items * np.dtype(kind).itemsize), dtype=kind)


class HashIndex:
    """Numbers 64-bit hashes in the order they are added; whole arrays are looked up at once."""

    def __init__(self, bits: int = 16) -> None:
        self.bits, self.size = bits, 0
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.numbers = np.full(1 << bits, -1, dtype=np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for a new one."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        out = self.numbers[at]
        wrong = np.flatnonzero((out >= 0) & (self.keys[at] != hashes))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & (len(self.keys) - 1)
            out[wrong] = self.numbers[at[wrong]]
            wrong = wrong[(out[wrong] >= 0) & (self.keys[at[wrong]] != hashes[wrong])]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct new hashes on from the last one."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            old = self.numbers >= 0
            keys, numbers = self.keys[old], self.numbers[old]
            self.bits = int(4 * (self.size + len(hashes))).bit_length()
            self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
            self.numbers = np.full(1 << self.bits, -1, dtype=np.int32)
            self._place(keys, numbers)
        self._place(hashes, np.arange(self.size, self.size + len(hashes), dtype=np.int32))
        self.size += len(hashes)

    def _place(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.numbers[at] < 0
            self.numbers[at[free]] = numbers[free]
            placed = self.numbers[at] == numbers
            self.keys[at[placed]] = hashes[placed]
            hashes, numbers, at = hashes[~placed], numbers[~placed], (at[~placed] + 1) & (len(self.keys) - 1)
