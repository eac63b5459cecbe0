"""Exact joins of similar sets: which sets share at least 80 % of their tokens, and which groups they form.

Every set is ordered by the rarity of its tokens. Two sets that are similar enough must share a
token among their first few, the prefix, so only sets that meet there are compared, and only if
their sizes, the place where they meet, and a sketch of all their tokens allow it. Every pair that
is left is verified once.

Large groups of similar sets would still meet in all pairs. So each set is first compared with one
typical set that it meets, in two turns. What that joins is one group from then on, and the exact
turn after them compares only sets of different groups. A link between two sets of one group can't change
the groups, so none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import ODD, gather_runs, mix, pack, row_numbers, unpack
from skyledger.workspace import forget, keep

PERCENT = 80
BUCKET_BITS = 22
SHARDS = 64
SKETCH_BITS = 1024


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = BUCKET_BITS) -> np.ndarray:
    """How many of all the hashes fall into each of ``2**bits`` equal ranges.

    The table has the same size for any input, so it can be sent to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.uint32)
        for batch in batches:
            for some in hashes(batch):
                np.add.at(counts, (some >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        shards = counts.reshape(SHARDS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SHARDS), pa.int32()), pa.array([pack(x) for x in shards])], ["shard", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << bits) // SHARDS, dtype=np.uint64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += unpack(counts, np.uint32, len(total))
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["shard", "counts"])

    schema = "shard int, counts binary"
    summed = df.mapInArrow(count, schema).groupBy("shard").applyInArrow(add, schema)
    out = np.zeros((SHARDS, (1 << bits) // SHARDS), dtype=np.uint32)
    for row in summed.collect():  # one row a shard
        out[row["shard"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    return out.ravel()


def fingerprints(tokens: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit fingerprints of each row's distinct tokens."""
    size = np.diff(rows).astype(np.uint64)
    sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(tokens ^ np.uint64(seed))))) for seed in (1, 2)]
    return [mix((s[rows[1:]] - s[rows[:-1]]) * ODD + size).view(np.int64) for s in sums]


def describe_sets(tokens: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """Size, two fingerprints and rare-first prefix of each row's distinct tokens."""
    size = np.diff(rows)
    row = row_numbers(rows)
    bits = int(len(counts)).bit_length() - 1
    # a row's tokens are in ascending order already, which settles ties
    order = np.argsort(row << 32 | counts[tokens >> np.uint64(64 - bits)], kind="stable")
    lengths = np.where(size > 0, size - -(-PERCENT * size // 100) + 1, 0)
    at, offsets = gather_runs(rows[:-1], lengths)
    return [
        pa.array(size.astype(np.int64)),
        *map(pa.array, fingerprints(tokens, rows)),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[order][at].view(np.int64))),
    ]


SET_COLUMNS = ["size", "print1", "print2", "prefix"]
SET_SCHEMA = "size long, print1 long, print2 long, prefix array<long>"
FULL_SCHEMA = "id long, tokens array<long>, sketch array<long>"


def full_sets(ids: pa.Array, tokens: np.ndarray, rows: np.ndarray, bits: int = SKETCH_BITS) -> pa.RecordBatch:
    """Rows of ``FULL_SCHEMA``. A sketch tells for parts of the hash range whether they hold an odd number of tokens."""
    part = row_numbers(rows) * bits + (tokens % np.uint64(bits)).astype(np.int64)
    odd = np.packbits(np.bincount(part, minlength=(len(rows) - 1) * bits).astype(np.uint8) & 1).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(tokens.view(np.int64)))
    bounds = pa.array(np.arange(len(rows)) * (bits // 64), pa.int32())
    return pa.RecordBatch.from_arrays([ids, lists, pa.ListArray.from_arrays(bounds, pa.array(odd))], ["id", "tokens", "sketch"])


def close_sketches(left: Column, right: Column, sizes: tuple[Column, Column], bits: int = SKETCH_BITS) -> Column:
    """False only for sets that differ in too many tokens: each differing token turns one bit of the sketch."""
    apart = F.lit(0)
    for k in range(bits // 64):
        apart += F.bit_count(left[k].bitwiseXOR(right[k]))
    return enough((sizes[0] + sizes[1] - apart) / 2, *sizes)


def prefix_rows(described: DataFrame) -> DataFrame:
    """One row for each token of each prefix."""
    return described.select("id", "size", F.posexplode("prefix").alias("place", "token"))


def enough(shared: Column, left: Column, right: Column) -> Column:
    """Whether ``shared`` common tokens make sets of these sizes similar."""
    return 100 * shared >= PERCENT * (left + right - shared)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the links ``a``, ``b``.

    Alternately hangs each node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until every component is a star around its smallest node.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(hash(b, a) as long))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        passed = edges
        edges = keep(hung.where("a <> b").distinct(), "links")
        forget(passed)


def verified(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose sets ``a`` and ``b`` (of ``size_a`` and ``size_b``) are similar; ``tokens`` has the sets."""
    for side in "ab":
        pairs = pairs.join(tokens.select(F.col("id").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    similar = enough(F.size(F.array_intersect("tokens_a", "tokens_b")), F.col("size_a"), F.col("size_b"))
    return pairs.where(similar).drop("tokens_a", "tokens_b")


def largest_groups(grouped: DataFrame, *keys: str) -> DataFrame:
    """For each key with several groups ``of`` sets, the largest one with its typical set, the hub.

    A set that shares much with many others is typical.
    """
    hub = F.max(F.struct("shared", "id", "size", "place")).alias("hub")
    groups = grouped.groupBy(*keys, "of").agg(F.count("*").alias("n"), hub)
    largest = groups.groupBy(*keys).agg(F.max(F.struct("n", "hub", "of")).alias("main"), F.count("*").alias("groups"))
    return largest.where("groups > 1").drop("groups")


def similar_groups(described: DataFrame, sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of every set that is similar to another one.

    ``described`` has ``id``, ``size`` and ``prefix`` of each set, once; ``keep`` wrote it, and it is
    forgotten after its last use. ``sets`` gives the rows of ``FULL_SCHEMA`` for a table of ids.
    """
    prefixes = prefix_rows(described)
    often = keep(prefixes.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "often")
    met = keep(prefixes.join(often, "token"), "met")
    forget(described)
    forget(often)
    tokens = keep(sets(met.select("id").distinct()), "sets")

    shared = met.groupBy("id").agg(F.sum("sets").alias("shared"))
    grouped = keep(met.drop("sets").join(shared, "id").withColumn("of", F.col("id")), "groups")
    forget(met)
    sizes = F.col("size_a"), F.col("size_b")
    near = (100 * sizes[0] >= PERCENT * sizes[1]) & (100 * sizes[1] >= PERCENT * sizes[0])
    # at the first token that two similar sets share, so many must be left in both
    possible = near & enough(F.least(sizes[0] - F.col("place_a"), sizes[1] - F.col("place_b")), *sizes)
    side = lambda end: (F.col(c).alias(f"{c}_{end}") for c in ("id", "size", "place", "of"))
    links = []
    for shift in (0, 0.5):
        # a hub of quite another size would be similar to none; the second turn joins what a class limit parts
        classed = grouped.withColumn("class", F.floor(F.log("size") / math.log(100 / PERCENT) + shift))
        hub = (F.col(f"main.{c}").alias(f"{c.split('.')[-1]}_b") for c in ("hub.id", "hub.size", "hub.place", "of"))
        others = classed.join(largest_groups(classed, "token", "class"), ["token", "class"]).where("of <> main.of")
        hubs = others.select(*side("a"), *hub).where(possible).groupBy("id_a", "id_b", "size_a", "size_b")
        hubs = hubs.agg(F.count("*").alias("met"), F.min("of_b").alias("of_b"))
        best = hubs.groupBy(F.col("id_a").alias("a")).agg(F.max(F.struct("met", F.col("id_b").alias("b"), "size_a", "size_b", "of_b")).alias("best"))
        found = keep(verified(best.select("a", "best.*"), tokens), "links")
        links.append(found.select("a", "b"))
        # a set joins its hub's group, or the one that its hub joins; links lead from it to all of that group
        above = found.select(F.col("a").alias("b"), F.col("of_b").alias("above"))
        joins = found.join(above, "b", "left").select(F.col("a").alias("id"), F.coalesce("above", "of_b").alias("joined"))
        passed, grouped = grouped, keep(grouped.join(joins, "id", "left").withColumn("of", F.coalesce("joined", "of")).drop("joined"), "groups")
        forget(passed)

    sketch = lambda end: tokens.select(F.col("id").alias(f"id_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    others = grouped.join(largest_groups(grouped, "token"), "token").where("of <> main.of")
    others = others.select(F.col("token").alias("meets"), F.col("main.of").alias("main_of"), *side("a")).join(sketch("a"), "id_a")
    members = grouped.select("token", *side("b")).join(sketch("b"), "id_b")
    once = (F.col("of_b") == F.col("main_of")) | (F.col("id_a") < F.col("id_b"))
    close = possible & close_sketches(F.col("sketch_a"), F.col("sketch_b"), sizes)
    meet = others.join(members, (F.col("meets") == F.col("token")) & (F.col("of_a") != F.col("of_b")) & once & close)
    ends = [F.struct(F.col(f"id_{end}").alias("id"), F.col(f"size_{end}").alias("size")) for end in "ab"]
    pairs = meet.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b"))
    links.append(keep(verified(pairs, tokens).select("a", "b"), "links"))
    forget(grouped)
    forget(tokens)
    return components(reduce(DataFrame.union, links))
