"""Quality rules on repetition inside a text, from the suffix array of its words.

The suffixes of all texts of a block are sorted together by prefix doubling; a text's number is
part of its first rank, so texts stay apart. The common prefixes of neighbours in that order give,
for each word, the longest run starting there that occurs again in the text. The rules limit the
share of words that such runs cover and the length of the longest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import EXACT_CODES, GAP, ODD, find_words, mix, row_numbers, span_hashes, text_blocks

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
LEAST_RUN = 10
LEAST_WORDS = 50
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat")


def repeat_lengths(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from it that the same row holds twice."""
    n = len(words)
    row = row_numbers(rows)
    end = rows[1:][row] if n else rows[:0]
    rank = np.zeros(n, np.int64)
    key = mix(words ^ mix((row.astype(np.uint64) + np.uint64(1)) * ODD))
    levels: list[np.ndarray] = []
    order, open_, width = np.argsort(key, kind="stable"), np.arange(n), 0
    place = np.arange(n)  # where the open suffixes stand in the sorted order
    suffixes = order.copy()
    while len(open_):
        same = np.concatenate(([False], key[order][1:] == key[order][:-1]))
        group = np.maximum.accumulate(np.where(same, 0, place))
        at = open_[order]
        suffixes[place] = at
        rank[at] = group
        levels.append(rank.copy())
        width = 2 * width or 1
        again = same | np.concatenate((same[1:], [False]))
        open_, place = at[again], place[again]
        onward = open_ + width
        key = rank[open_] * (n + 1) + np.where(onward < end[open_], rank[np.minimum(onward, n - 1)] + 1, 0)
        # equal suffixes can't exist: one of them reaches the row's end first
        order = np.argsort(key, kind="stable")
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    left, right = suffixes[near], suffixes[near + 1]
    a, b, common = left.copy(), right.copy(), np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < end[left]) & (b < end[right])
        equal = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += equal * (1 << k)
        a += equal * (1 << k)
        b += equal * (1 << k)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of each row that the runs of ``lengths`` from each word cover together."""
    at = np.flatnonzero(lengths)
    change = np.bincount(at, minlength=len(lengths) + 1) - np.bincount(at + lengths[at], minlength=len(lengths) + 1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))
    return np.diff(inside[rows])


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    bounds = np.unique(np.concatenate((breaks + 1, offsets)))
    bounds = bounds[bounds <= len(data)]
    starts, ends = bounds[:-1], bounds[1:]
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    word_bytes = np.concatenate(([0], np.cumsum(~GAP[data])))
    held = word_bytes[ends] > word_bytes[starts]
    starts, ends = starts[held], ends[held]
    row = np.searchsorted(offsets, starts, side="right") - 1
    key = mix(span_hashes(EXACT_CODES[data], starts, ends) ^ mix((row.astype(np.uint64) + np.uint64(1)) * ODD))
    _, first = np.unique(key, return_index=True)
    return np.bincount(row, minlength=len(offsets) - 1) - np.bincount(row[first], minlength=len(offsets) - 1)


def measure(data: np.ndarray, offsets: np.ndarray, least: int) -> list[np.ndarray]:
    """The columns of ``COLUMNS`` for each row of a block of texts."""
    starts, ends, rows = find_words(data, offsets)
    runs = repeat_lengths(span_hashes(EXACT_CODES[data], starts, ends), rows)
    letters = np.concatenate(([0], np.cumsum(~GAP[data] & ((data & 0xC0) != 0x80))))
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))
    longest = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(longest, row_numbers(rows), runs)
    return [
        np.diff(rows),
        np.diff(letters[offsets]),
        np.diff(symbols[offsets]),
        repeated_lines(data, offsets),
        covered(np.where(runs >= 3, 3, 0), rows),
        covered(np.where(runs >= least, runs, 0), rows),
        longest,
    ]


def repetition_measures(text: Column, least_run: int = LEAST_RUN) -> Column:
    """A struct of ``COLUMNS`` for the whole text; null counts as an empty text.

    A run of words counts as repeated when the text holds it twice and it has ``least_run`` words.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COLUMNS))
    def measures(texts: pa.Array) -> pa.Array:
        parts = [measure(data, offsets, least_run) for _, data, offsets in text_blocks(texts)]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COLUMNS)
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), list(COLUMNS))

    return measures(text.cast("string"))


def repeats_itself(measured: Column, most_covered: float = 0.3, longest_run: int = 50) -> Column:
    """Whether repeated runs cover over ``most_covered`` of the words, or one has over ``longest_run`` words."""
    return (measured["repeated_words"] > most_covered * measured["n_words"]) | (measured["longest_repeat"] > longest_run)


def mostly_short_repeats(measured: Column) -> Column:
    """Whether over half of the words are in runs of three that the text holds twice."""
    return 100 * measured["n_repeat_words"] > 50 * measured["n_words"]


def repetition_rules(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, the measures of ``COLUMNS``, ``base_failed`` and ``kept`` for every whole text.

    ``base_failed``: under 50 words, or over half of them in runs of three that the text holds
    twice. ``kept`` is false for those texts and for the ones that repeat themselves. A null or
    empty text has no words and isn't kept. One row out per row in, whatever repeats.
    """
    measured = docs.select(docs[key].cast("long").alias("doc_id"), repetition_measures(docs[text]).alias("of"))
    of = measured["of"]
    failed = (of["n_words"] < LEAST_WORDS) | mostly_short_repeats(of)
    return measured.select("doc_id", "of.*", failed.alias("base_failed"), (~failed & ~repeats_itself(of)).alias("kept"))
