"""Which documents hold passages of benchmark items, found by a search for many word patterns at once.

The patterns are all runs of ten words of all items. A table tells for every pair of words how far
the search may move on without missing a pattern (Wu and Manber's shift table), so most words of a
clean text are never looked at. Where a pair ends a pattern, its bucket gives the patterns with that
ending and beginning, and a comparison of all their words confirms the occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import ODD, gather_runs, mix, span_hashes, text_blocks, word_hashes
from skyledger.llm.similarity import keep

WINDOW = 10
ITEM_BYTES = 1 << 26
STRETCH = 256

BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def endings(words: np.ndarray) -> np.ndarray:
    """A hash of every word with the one before it."""
    return mix(words * ODD + np.concatenate((np.zeros(1, np.uint64), words[:-1])))


@dataclass
class Patterns:
    """Runs of ``length`` words that start at ``starts`` in ``words``, in the order of their bucket keys."""

    length: int
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    def __post_init__(self) -> None:
        pair = min(2, self.length)
        ends = endings(self.words) if pair == 2 else mix(self.words * ODD)
        self.bits = max(16, int(8 * len(self.starts)).bit_length())
        self.shifts = np.full(1 << self.bits, self.length - pair + 1, np.uint8)
        for left in range(self.length - pair, -1, -1):  # the smallest shift is written last
            self.shifts[(ends[self.starts + self.length - 1 - left] >> np.uint64(64 - self.bits)).astype(np.int64)] = left
        keys = span_hashes(self.words, self.starts, self.starts + self.length)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.items = keys[order], self.starts[order], self.items[order]

    def endings_in(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Places of the words that may end a pattern. Long rows are searched in several stretches at once."""
        ends = endings(words) if self.length > 1 else mix(words * ODD)
        slots = (ends >> np.uint64(64 - self.bits)).astype(np.int64)
        first, last = rows[:-1] + self.length - 1, rows[1:]
        stretches = np.maximum(-(-(last - first) // STRETCH), 0)
        number, _ = gather_runs(np.zeros(len(first), np.int64), stretches)
        at = np.repeat(first, stretches) + number * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(last, stretches))
        found = []
        while len(at):
            shift = self.shifts[slots[at]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate([*found, np.zeros(0, np.int64)])

    def find(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns occur in ``words``, and the item of each occurrence."""
        at = self.endings_in(words, rows) - self.length + 1
        if not len(at):
            return at, at
        keys = span_hashes(words, at, at + self.length)
        low, high = (np.searchsorted(self.keys, keys, side=side) for side in ("left", "right"))
        pattern, _ = gather_runs(low, high - low)
        at = np.repeat(at, high - low)
        same = np.ones(len(at), dtype=bool)
        for k in range(self.length):
            same &= words[at + k] == self.words[self.starts[pattern] + k]
        return at[same], self.items[pattern[same]]


def item_patterns(texts: list[str]) -> list[Patterns]:
    """The patterns of all items, by length: an item of fewer than ``WINDOW`` words is one pattern."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    every, before = [], 0
    for part, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words, rows = word_hashes(data, offsets, BETWEEN)
        size = np.diff(rows)
        for length in np.unique(np.minimum(size[size > 0], WINDOW)).tolist():
            number = np.where(np.minimum(size, WINDOW) == length, size - length + 1, 0)
            starts, _ = gather_runs(rows[:-1], number)
            found[length].append((starts + before, np.repeat(part.start + np.arange(len(size)), number)))
        every.append(words)
        before += len(words)
    words = np.concatenate([*every, np.zeros(0, np.uint64)])
    return [Patterns(length, words, *map(np.concatenate, zip(*parts))) for length, parts in found.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[str | None], list[str]]]:
    """Ids and texts of the items, about ``ITEM_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["item_text"])
        size += len(row["item_text"])
        if size >= ITEM_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def joined_spans(spans: np.ndarray, size: int) -> np.ndarray:
    """Starts and ends, one after another, of the words that ``spans`` cover; ``size`` is the number of words."""
    steps = np.bincount(spans[0::2], minlength=size + 1) - np.bincount(spans[1::2], minlength=size + 1)
    inside = np.concatenate(([False], np.cumsum(steps) > 0))
    return np.flatnonzero(inside[1:] != inside[:-1])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` for every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII; ``A`` to ``Z`` count as lower
    case. ``n_hit`` counts the words inside any run of ten words that an item of ``benchmark`` holds
    too, or inside a whole item of fewer words. ``items`` lists the ids of these items as text, in
    order, each once. Null and empty texts have no words and match nothing; an empty benchmark
    matches nothing. The words of an item without an id are hit, but no id is listed. One row out
    per row in, also for repeated and missing ids.

    A large benchmark is searched for in blocks of bounded size, one pass over the texts for each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, text string, n_words long, spans array<long>, items array<string>"
    state = docs.select(
        docs[key].cast("long").alias("doc_id"),
        docs[text].cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    known = benchmark.select(benchmark[item].cast("string").alias("item_id"), benchmark[item_text].cast("string").alias("item_text"))
    searched = None
    for ids, texts in item_blocks(known):
        shared = spark.sparkContext.broadcast((ids, item_patterns(texts)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, patterns = shared.value
            for batch in batches:
                for part, data, offsets in text_blocks(batch.column(1)):
                    words, rows = word_hashes(data, offsets, BETWEEN)
                    spans, items = batch.column(3)[part].to_pylist(), batch.column(4)[part].to_pylist()
                    hits: dict[int, list[np.ndarray]] = defaultdict(list)
                    for some in patterns:
                        at, of = some.find(words, rows)
                        row = np.searchsorted(rows, at, side="right") - 1
                        order = np.argsort(row, kind="stable")
                        numbers, first = np.unique(row[order], return_index=True)
                        for number, chosen in zip(numbers.tolist(), np.split(order, first[1:])):
                            start = at[chosen] - rows[number]
                            hits[number].append(np.stack((start, start + some.length), axis=1).ravel())
                            items[number] += [ids[i] for i in np.unique(of[chosen]).tolist()]
                    for number, more in hits.items():
                        spans[number] = joined_spans(np.concatenate((np.array(spans[number], np.int64), *more)), int(rows[number + 1] - rows[number]))
                        items[number] = sorted({i for i in items[number] if i is not None})
                    columns = [batch.column(0)[part], batch.column(1)[part], pa.array(np.diff(rows)), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

        if searched is not None:
            state = keep(searched, "passages")
        searched = state.mapInArrow(search, schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, x: x - sum_)
    return searched.select("doc_id", "n_words", n_hit.alias("n_hit"), "items")
