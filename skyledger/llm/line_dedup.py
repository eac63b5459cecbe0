"""Removal of lines that nearly repeat an earlier line, within a text or across texts.

Every distinct line is a set of word sequences, ordered by their rarity. Two similar lines share one
of their first few, the prefix, so only lines that meet there are compared, and only if their sizes
and the place where they meet allow it. A line goes as soon as one earlier line is similar. So each
is first compared with two lines that it meets: the earliest one and a typical one. In a large group
of near copies that settles nearly all. Only the lines that are left are compared with every earlier
line that they meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import distinct_by_row, shingle_hashes, text_blocks, word_hashes
from skyledger.llm.similarity import PERCENT, bucket_counts, close_sketches, describe_sets, enough, fingerprints, forget, full_sets, keep, verified

WIDTH = 5
SKETCH_BITS = 256
# of smaller sets, one token more or less is too much: only equal ones are similar
LEAST_SIZE = PERCENT // (100 - PERCENT)


def line_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For the lines that hold a word: text number, line number, and their distinct shingles."""
    for rows, data, offsets in text_blocks(texts):
        bounds = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, offsets)))
        text = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        number = np.arange(len(text)) - np.searchsorted(text, text)
        words, of_line = word_hashes(data, bounds)
        tokens, of_line = distinct_by_row(*shingle_hashes(words, of_line, WIDTH))
        held = np.diff(of_line) > 0
        yield rows.start + text[held], number[held], tokens, np.concatenate(([0], of_line[1:][held]))


def line_ids(prints: list[np.ndarray]) -> pa.Array:
    """Both fingerprints of each line as one key of 16 bytes."""
    joined = np.stack(prints, axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(joined), [None, pa.py_buffer(joined.tobytes())]).cast(pa.binary())


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with the lines gone from ``text`` that nearly repeat an earlier one.

    A line is the set of its five-word shingles, ``A`` to ``Z`` in lower case; a shorter line is one
    shingle. A line goes if an earlier one, by the id of the text and then by its place there, has a
    Jaccard similarity of 0.8 or more to it, whether that one stays or goes itself. Lines without
    words stay. Every row stays, with all its columns; a text may end up empty, and null stays null.
    Rows without an id are left alone, and rows that repeat an id are edited alike.
    """
    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")).where("doc_id is not null")
    counts = bucket_counts(texts.select("text"), lambda batch: (tokens for _, _, tokens, _ in line_sets(batch.column(0))))
    rarity = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, number, tokens, offsets in line_sets(batch.column(1)):
                size, *prints, prefix = describe_sets(tokens, offsets, rarity.value)
                ids = line_ids([x.to_numpy() for x in prints])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(number), ids, size, prefix], ["doc_id", "number", "id", "size", "prefix"])

    lines = keep(texts.mapInArrow(describe, "doc_id long, number long, id binary, size long, prefix array<long>"), "lines")
    prefix = F.when(F.col("size") >= LEAST_SIZE, F.col("prefix"))
    distinct = lines.select("id", F.struct("doc_id", "number").alias("at"), "size", prefix.alias("prefix")).groupBy("id")
    distinct = keep(distinct.agg(F.min("at").alias("at"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("prefix").alias("prefix")), "distinct")

    near = repeats_of_earlier(distinct.where("prefix is not null"), lambda ids: fetch_lines(texts, ids)).withColumn("near", F.lit(True))
    marked = distinct.select("id", "at", "n").join(near, "id", "left").where("n > 1 or near")
    later = F.col("near").isNotNull() | (F.struct("doc_id", "number") > F.col("at"))
    gone = lines.select("doc_id", "number", "id").join(marked, "id").where(later).groupBy(F.col("doc_id").alias("edited"))
    gone = gone.agg(F.collect_set("number").alias("gone"))
    left = F.filter(F.split(docs[text].cast("string"), "\n", -1), lambda _, i: ~F.array_contains(gone["gone"], i.cast("long")))
    edited = F.when(gone["gone"].isNull(), docs[text]).otherwise(F.array_join(left, "\n"))
    joined = docs.join(gone, docs[key].cast("long") == gone["edited"], "left")
    return joined.select(*(edited.alias(name) if name == text else docs[name] for name in docs.columns))


def repeats_of_earlier(distinct: DataFrame, sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``id`` of every line that is similar to an earlier one.

    ``distinct`` has ``id``, ``at`` (what orders the lines), ``size`` and ``prefix`` of each line,
    once. ``sets`` gives ``id``, ``tokens`` and ``sketch`` for a table of ids.
    """
    prefixes = distinct.select("id", F.posexplode("prefix").alias("place", "token"))
    often = keep(prefixes.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "often")
    # most tokens meet no other line, so the rest of each line follows only after they are gone
    met = keep(prefixes.join(often, "token").join(distinct.select("id", "at", "size"), "id"), "met")
    forget(often)
    tokens = keep(sets(met.select("id").distinct()), "sets")

    side = lambda end: (F.col(c).alias(f"{c}_{end}") for c in ("id", "at", "size", "place"))
    sizes = F.col("size_a"), F.col("size_b")
    # at the first token that two similar sets share, so many must be left in both
    left = F.least(sizes[0] - F.col("place_a"), sizes[1] - F.col("place_b"))
    possible = (F.col("at_b") < F.col("at_a")) & enough(F.least(*sizes), *sizes) & enough(left, *sizes)

    # a line that shares much with many others is typical; one of quite another size would be similar to none
    shared = met.groupBy("id").agg(F.sum("sets").alias("shared"))
    classed = met.join(shared, "id").withColumn("class", F.floor(F.log("size") / math.log(100 / PERCENT)))
    line = [F.col(c) for c in ("id", "size", "place")]
    hubs = classed.groupBy("token", "class").agg(F.min(F.struct("at", *line)).alias("earliest"), F.max(F.struct("shared", "at", *line)).alias("typical"), F.count("*").alias("n"))
    hub = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), *(F.col(f"{kind}.{c}").alias(f"{c}_b") for c in ("id", "at", "size", "place"))) for kind in ("earliest", "typical"))))
    hubs = hubs.where("n > 1").select("token", "class", hub.alias("hub")).select("token", "class", "hub.*")
    tried = met.withColumn("class", F.floor(F.log("size") / math.log(100 / PERCENT))).select("token", "class", *side("a")).join(hubs, ["token", "class"]).where(possible)
    tried = tried.groupBy("kind", "id_a", "id_b", "size_a", "size_b").agg(F.count("*").alias("met"))
    best = tried.groupBy("kind", F.col("id_a").alias("a")).agg(F.max(F.struct("met", F.col("id_b").alias("b"), "size_a", "size_b")).alias("best"))
    settled = keep(verified(best.select("a", "best.b", "best.size_a", "best.size_b").distinct(), tokens).select(F.col("a").alias("id")).distinct(), "settled")

    sketch = lambda end: tokens.select(F.col("id").alias(f"id_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    rest = keep(met.join(settled, "id", "left_anti").select("token", *side("a")), "rest")
    members = met.join(rest.select("token").distinct(), "token", "left_semi").select("token", *side("b"))
    close = close_sketches(F.col("sketch_a"), F.col("sketch_b"), sizes, SKETCH_BITS)
    pairs = rest.join(sketch("a"), "id_a").join(members.join(sketch("b"), "id_b"), "token").where(possible & close)
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "size_a", "size_b").distinct()
    found = keep(verified(pairs, tokens).select(F.col("a").alias("id")).distinct(), "found")
    for used in (met, tokens, rest):
        forget(used)
    return settled.union(found)


def fetch_lines(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, ``tokens`` and ``sketch`` of the lines in ``ids``.

    A table of fixed size tells which lines can be wanted, so the others aren't moved.
    """
    first = lambda column: np.array([int.from_bytes(x[:8], "little") for x in column.to_pylist()], np.uint64)
    wanted = bucket_counts(ids, lambda batch: iter([first(batch.column(0))])) > 0
    packed = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(packed.value).astype(bool)
        bits = len(held).bit_length() - 1
        for batch in batches:
            for _, _, tokens, offsets in line_sets(batch.column(1)):
                prints = fingerprints(tokens, offsets)
                use = held[prints[0].view(np.uint64) >> np.uint64(64 - bits)]
                within = tokens[np.repeat(use, np.diff(offsets))]
                bounds = np.concatenate(([0], np.cumsum(np.diff(offsets)[use])))
                yield full_sets(line_ids([x[use] for x in prints]), within, bounds, SKETCH_BITS)

    return texts.mapInArrow(read, "id binary, tokens array<long>, sketch array<long>").join(ids, "id", "left_semi").dropDuplicates(["id"])
