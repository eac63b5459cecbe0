"""Packing of token ids into training sequences that never cross documents.

Every document is cut into pieces whose lengths are the powers of two that add up to its own
length: as many of the longest length as fit, then each smaller one at most once. Each piece is a
sequence by itself, so nothing is padded, and sequences of equal length can be batched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bpe import Encoder
from skyledger.llm.columns import gather_runs

END_ID = 0


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, start and length of every piece, in order; ``longest`` is a power of two."""
    full = lengths // longest
    smaller = [longest >> k for k in range(1, int(longest).bit_length())]
    parts = np.stack([full, *((lengths & size) > 0 for size in smaller)], axis=1).astype(np.int64)
    size = np.repeat(np.tile([longest, *smaller], len(lengths)), parts.ravel())
    pieces = parts.sum(axis=1)
    ends = np.cumsum(size)
    return np.repeat(np.arange(len(lengths)), pieces), ends - size - np.repeat(np.cumsum(lengths) - lengths, pieces), size


def pack_documents(docs: DataFrame, path: str, longest: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """All token ids of all documents as sequences of power-of-two length, at most ``longest``.

    Columns: ``sequence_id`` (unique), ``length``, ``doc_id``, ``start`` (ids of the document before
    the piece), ``doc_tokens`` and ``ids``. Each document ends with id 0, so a null or empty text
    gives one sequence of length 1. Repeated rows are packed once each, and a null key is kept.
    Group or partition the result by ``length`` to get batches of equal sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            for first, ids, offsets in encoder.blocks(batch.column(1)):
                ids = np.insert(ids, offsets[1:], END_ID)
                lengths = np.diff(offsets) + 1
                doc, start, size = binary_pieces(lengths, longest)
                _, ends = gather_runs(start, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(lengths)).take(pa.array(doc)),
                        pa.array(start),
                        pa.array(size),
                        pa.array(lengths[doc]),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32))),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    pieces = texts.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids array<int>")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())
