"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after a rotation, learned so that as little as possible is
lost. Each code is cut into bytes and indexed by each of them. If two codes differ in at most ``r``
bits, then one of their ``m`` bytes differs in at most ``r // m`` bits, so looking up the nearby
values of every byte finds all codes within the radius. Those vectors are then compared exactly.

The queries go to the data in blocks of fixed size. Each task indexes its own vectors and returns
its nearest ones, so no list of pairs is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.similarity import keep

FIT_VECTORS = 10_000
PROBES = 200
BLOCK_QUERIES = 2048
ONES = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


@dataclass
class Coder:
    """Maps vectors to binary codes; ``radius`` holds the wanted share of true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_coder(sample: np.ndarray, nearest: int, share: float, rounds: int = 30) -> Coder:
    """Learn the rotation on a sample, and the radius within which ``share`` of its neighbours lie."""
    centre, size = sample.mean(axis=0), sample.shape[1]
    turned = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 and size > 1 else np.eye(size))[1][:, ::-1]
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]
    flat = (sample - centre) @ turned
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    coder = Coder(centre, turned @ rotation, size)
    codes, apart = coder.codes(sample), []
    for i in range(min(PROBES, len(sample))):
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[1 : nearest + 1]
        apart.append(ONES[codes[near] ^ codes[i]].sum(axis=1, dtype=np.int64))
    if apart and len(np.concatenate(apart)):
        coder.radius = int(np.quantile(np.concatenate(apart), share, method="higher"))
    return coder


class MultiIndex:
    """The rows of a block of codes by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.bounds = [np.searchsorted(codes[self.order[:, m], m], np.arange(257)) for m in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), dtype=bool)
        for m, value in enumerate(code):
            for near in np.flatnonzero(ONES[np.arange(256) ^ value] <= radius // len(code)):
                seen[self.order[self.bounds[m][near] : self.bounds[m][near + 1], m]] = True
        rows = np.flatnonzero(seen)
        return rows[ONES[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def usable_vectors(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with a finite vector other than zero, of the usual length."""
    rows = vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 10, share: float = 0.97, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``nearest`` rows of ``vectors`` to each row of ``queries`` by Euclidean distance.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance; equal
    distances are ranked by id. A row isn't its own neighbour. The codes are learned on at most
    ``FIT_VECTORS`` rows, those with the smallest hash of their id, with a radius that holds
    ``share`` of their neighbours. Queries that find too few rows within it are compared with all
    rows. Vectors that are null, zero, of unusual length, or that hold a null, NaN or infinity take
    no part.
    """
    rows, asked = usable_vectors(vectors, vector, key), usable_vectors(queries, vector, key)
    sample = [row["vector"] for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("vector").collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    coder = fit_coder(np.array(sample), nearest, share)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(block: list, radius: int) -> DataFrame:
        wanted = vectors.sparkSession.sparkContext.broadcast((coder, np.array([q["vec_id"] for q in block]), np.array([q["vector"] for q in block])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder, ids, asked = wanted.value
            codes = coder.codes(asked)
            for batch in batches:
                if not len(batch):
                    continue
                own, data = batch.column(0).to_numpy(), as_matrix(batch.column(1))
                index, found = MultiIndex(coder.codes(data)), []
                for i, code in enumerate(codes):
                    at = index.within(code, radius)
                    at = at[own[at] != ids[i]]
                    apart = np.sqrt(((data[at] - asked[i]) ** 2).sum(axis=1))
                    if len(at) > nearest:
                        few = apart <= np.partition(apart, nearest - 1)[nearest - 1]
                        at, apart = at[few], apart[few]
                    first = np.lexsort((own[at], apart))[:nearest]
                    found.append((np.full(len(first), ids[i]), own[at][first], apart[first]))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        local = rows.mapInArrow(run, "query_id long, vec_id long, score double")
        return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

    def blocks(asked: DataFrame) -> Iterator[list]:
        every = asked.dropDuplicates(["vec_id"]).toLocalIterator()
        while block := list(islice(every, BLOCK_QUERIES)):
            yield block

    from_parts = vectors.sparkSession.createDataFrame([], schema)
    for block in blocks(asked):
        from_parts = from_parts.union(search(block, coder.radius))
    from_parts = keep(from_parts, "neighbours")
    full = from_parts.groupBy("query_id").count().where(F.col("count") >= nearest)
    few = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    out = from_parts.join(full, "query_id", "left_semi")
    for block in blocks(few):
        out = out.union(search(block, len(coder.centre)))
    return out
