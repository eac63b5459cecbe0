"""Groups of documents whose word n-grams are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import ODD, distinct_by_row, mix, shingle_hashes, text_blocks, word_hashes
from skyledger.llm.similarity import FULL_SCHEMA, SET_COLUMNS, SET_SCHEMA, bucket_counts, describe_sets, forget, full_sets, keep, similar_groups

WIDTH = 5


def shingle_sets(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, block by block."""
    for rows, data, offsets in text_blocks(texts):
        yield rows, *distinct_by_row(*shingle_hashes(*word_hashes(data, offsets), WIDTH))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A document is the set of its five-word shingles, ``A`` to ``Z`` in lower case; a shorter text is
    one shingle. Documents with a Jaccard similarity of 0.8 or more are linked, and
    ``component_id`` is the smallest id that links lead to. A null or empty text has no shingles
    and no links. Rows that repeat an id count as one document with all their links. A row
    without an id is in no group, and its ``component_id`` is null.
    """
    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    counts = bucket_counts(texts.select("text"), lambda batch: (tokens for _, tokens, _ in shingle_sets(batch.column(0))))
    rarity = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tokens, offsets in shingle_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *describe_sets(tokens, offsets, rarity.value)], ["doc_id", *SET_COLUMNS])

    shingled = keep(texts.mapInArrow(describe, f"doc_id long, {SET_SCHEMA}"), "shingles")
    prints = ["print1", "print2"]
    described = keep(shingled.select("doc_id", "size", *prints), "sizes")
    filled = described.where("size > 0 and doc_id is not null")
    equal = filled.groupBy(*prints).agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", *prints).join(equal, prints).select(F.col("doc_id").alias("node"), "first").distinct()
    firsts = shingled.where("size > 0").join(equal, prints).where("doc_id = first").dropDuplicates(["doc_id", *prints])
    one_each = keep(firsts.select(F.col("doc_id").alias("id"), "size", "prefix"), "prefixes")
    forget(shingled)

    def sets(ids: DataFrame) -> DataFrame:
        return fetch_sets(texts, ids)

    groups = similar_groups(one_each, sets)
    labelled = copies.join(groups.withColumnRenamed("node", "first"), "first", "left")
    labelled = labelled.groupBy("node").agg(F.min(F.coalesce("component", "first")).alias("component"))
    out = described.select("doc_id", F.col("size").alias("n_shingles")).join(labelled, F.col("doc_id") == F.col("node"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def fetch_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets of shingles of the documents in ``ids``.

    A table of fixed size tells which texts can be wanted, so the others aren't moved.
    """
    numbers = lambda batch: iter([mix((batch.column(0).to_numpy().view(np.uint64) + np.uint64(1)) * ODD)])
    wanted = texts.sparkSession.sparkContext.broadcast(np.packbits(bucket_counts(ids, numbers) > 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(wanted.value).astype(bool)
        bits = len(held).bit_length() - 1
        for batch in batches:
            number = mix((batch.column(0).to_numpy().view(np.uint64) + np.uint64(1)) * ODD)
            batch = batch.filter(pa.array(held[number >> np.uint64(64 - bits)]))
            for rows, tokens, offsets in shingle_sets(batch.column(1)):
                yield full_sets(batch.column(0)[rows], tokens, offsets)

    return texts.where("doc_id is not null").mapInArrow(read, FULL_SCHEMA).join(ids, "id", "left_semi")
