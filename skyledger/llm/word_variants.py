"""Groups of words that differ by one letter, to find misspellings and the form they stand for.

Every word is cut into grams twice, from its start and from its end. The dictionary of grams is
pruned by frequency: a gram grows by a letter only as long as it is frequent, so rare letters stand
alone and common ones in longer grams. One changed letter touches at most one gram of each cut, the
one that holds its place; all grams before it and after it stay. So for every place where two words
may differ, the lists of all words with the same grams around it are merged by one join on these
grams together, and only words that meet there are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.similarity import keep

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LONGEST_GRAM = 3
FREQUENT_SHARE = 0.25
WORDS_AT_ONCE = 1_000_000


def count_words(docs: DataFrame, text: str, shortest: int) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for the words of at least ``shortest`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                # bytes.lower changes A to Z only
                words = LETTERS.findall((value.as_py() or "").encode().lower().decode())
                seen.update(word for word in words if len(word) >= shortest)
                if len(seen) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = docs.select(docs[text].cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams that grow: those in more than ``FREQUENT_SHARE`` of as many places as there are words.

    That bounds their number by a few times the length of a word, however many words there are.
    """
    grams = words.select(F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_GRAM - 1)), lambda size: F.transform(F.sequence(F.lit(1), F.greatest(F.length("word") - size + 1, F.lit(1))), lambda at: F.substr("word", at, size))))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n"))
    least = FREQUENT_SHARE * words.count()
    return frozenset(row["gram"] for row in counts.where(F.col("n") > least).collect())


def cuts(word: str, frequent: frozenset[str]) -> list[int]:
    """For every place of ``word`` and its end, where the last gram before it ends, cutting from the start."""
    out, last = [0] * (len(word) + 1), 0
    for place in range(1, len(word) + 1):
        if place - last == LONGEST_GRAM or word[last:place] not in frequent:
            last = place
        out[place] = last
    return out


def gaps(word: str, frequent: frozenset[str], backwards: frozenset[str]) -> set[tuple[int, int]]:
    """Starts and ends of the parts of ``word`` that one changed, new or missing letter may touch."""
    size = len(word)
    before, after = cuts(word, frequent), cuts(word[::-1], backwards)
    changed = {(before[i], size - after[size - 1 - i]) for i in range(size)}
    return changed | {(before[i], size - after[size - i]) for i in range(size + 1)}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``words`` (``word``, ``n``) that one letter tells apart, with ``n_a`` and ``n_b``."""
    frequent = frequent_grams(words)
    backwards = frozenset(gram[::-1] for gram in frequent)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, grams = batch.column(0).to_pylist(), []
            found = np.zeros(len(every), np.int64)
            for i, word in enumerate(every):
                parts = gaps(word, frequent, backwards)
                found[i] = len(parts)
                grams += [f"{word[:start]} {word[end:]}" for start, end in parts]
            rows = pa.array(np.repeat(np.arange(len(every)), found))
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), batch.column(0).take(rows), batch.column(1).take(rows)], ["grams", "word", "n"])

    index = words.select("word", "n").mapInArrow(around, "grams string, word string, n long").select(F.xxhash64("grams").alias("grams"), "word", "n")
    side = lambda end: index.select("grams", F.col("word").alias(end), F.col("n").alias(f"n_{end}"))
    met = side("a").join(side("b"), "grams").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return met.drop("grams").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that leads on from it, for every row of ``forms`` (``word``, ``form``)."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of the words in all texts.

    Words are runs of ASCII and Latin-1 letters, ``A`` to ``Z`` in lower case, of at least
    ``shortest`` letters, that occur at least ``least`` times. ``n_near`` counts the words that one
    new, missing or other letter tells apart from this one. The most frequent of them (of equally
    frequent ones, the first in code-point order) is its ``form``, the spelling it stands for, if it
    occurs at least ``times`` times as often. ``root`` is the last word reached by following forms, or
    the word itself. Null and empty texts have no words; a corpus without words gives no rows.
    """
    words = keep(count_words(docs, text, shortest).where(F.col("n") >= least), "words")
    pairs = keep(near_words(words), "pairs")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("accepted", -F.col("best.n") >= times * F.col("n"))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("accepted"), F.col("best.form")).alias("form"), F.when(F.col("accepted"), -F.col("best.n")).alias("form_n"))
    found = keep(found, "variants")
    roots = follow_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
