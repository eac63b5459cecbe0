"""The cost of spelling a word, by how often all training words had each next bit.

Words are spelled byte by byte and each byte bit by bit. The chance of the next bit starts as even
and is then drawn towards how often the bit was 0 or 1 after the same last byte, the last two and
the last three, the more so the more often they came. So the longest context that has seen enough
decides, and nothing but the counts is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.columns import LOWER, ODD, gather_runs, mix, pack, unpack

SLOT_BITS = 20
CONTEXTS = 3
TRUST = 3  # a context that has seen so many bits counts as much as all shorter ones together
WORDS_AT_ONCE = 8_000


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots (one row a context) and value of every bit of the words, and the word of each bit."""
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    lengths = np.diff(offsets)
    at, rows = gather_runs(offsets[:-1], lengths)
    symbols = np.insert(LOWER[data[at]], rows[1:], 0).astype(np.uint64)  # byte 0 ends a word
    rows = rows + np.arange(len(rows))
    place = np.arange(len(symbols)) - np.repeat(rows[:-1], lengths + 1)
    padded = np.concatenate((np.zeros(3, np.uint64), symbols))
    last = [np.where(place > k, padded[2 - k : len(padded) - 1 - k], np.uint64(0)) for k in range(3)]
    contexts = [last[0], last[0] << np.uint64(8) | last[1], last[0] << np.uint64(16) | last[1] << np.uint64(8) | last[2]]
    shifts = np.arange(7, -1, -1, dtype=np.uint64)
    bits = (symbols[:, None] >> shifts & np.uint64(1)).astype(np.int8)
    nodes = (symbols[:, None] | np.uint64(256)) >> (shifts + np.uint64(1))
    slots = [mix((c[:, None] * np.uint64(512) + nodes + np.uint64(k << 60)) * ODD) >> np.uint64(64 - SLOT_BITS) for k, c in enumerate(contexts)]
    return np.stack([s.ravel().astype(np.int64) for s in slots]), bits.ravel(), np.repeat(np.repeat(np.arange(len(words)), lengths + 1), 8)


def in_parts(words: pa.Array) -> Iterator[pa.Array]:
    for first in range(0, len(words), WORDS_AT_ONCE):
        yield words.slice(first, WORDS_AT_ONCE)


def bit_counts(words: DataFrame) -> np.ndarray:
    """How often each context slot saw a 0 and a 1 in all of ``words`` (``word``), each taken once."""
    shape = (CONTEXTS, 2, 1 << SLOT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape)
        for batch in batches:
            for some in in_parts(batch.column(0)):
                slots, bits, _ = spelled(some)
                for k in range(CONTEXTS):
                    np.add.at(table[k].ravel(), slots[k] + (bits.astype(np.int64) << SLOT_BITS), 1)
        pieces = table.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([pack(x.astype(np.float32)) for x in pieces])], ["piece", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(int(np.prod(shape)) // 64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += unpack(counts, np.float32, len(total))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()])], ["piece", "counts"])

    schema = "piece int, counts binary"
    table = np.zeros((64, int(np.prod(shape)) // 64), np.float32)
    for row in words.select("word").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect():
        table[row["piece"]] = np.frombuffer(row["counts"], np.float32)
    return table.reshape(shape)


@dataclass
class Speller:
    """``counts`` tells for each context slot how often it saw a 0 and a 1."""

    counts: np.ndarray

    def bits(self, words: pa.Array) -> np.ndarray:
        """The cost of each word in bits."""
        slots, bits, of = spelled(words)
        chance = np.full(len(bits), 0.5)
        for (zero, one), at in zip(self.counts, slots):
            zeros, ones = zero[at], one[at]
            chance = (np.where(bits == 1, ones, zeros) + TRUST * chance) / (zeros + ones + TRUST)
        return np.bincount(of, -np.log2(chance), minlength=len(words))
