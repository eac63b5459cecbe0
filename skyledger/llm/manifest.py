"""A Merkle manifest of a dataset, and proofs that its rows are still those it was made from.

Every row is a leaf. The leaves of a group form a tree in which every 16 consecutive nodes become
one, and the roots of all groups form one more tree, whose root stands for the dataset.

Proofs are made for blocks of consecutive leaves. The leaves of a block share most of their
siblings, so a block first works out which nodes of the trees it can't compute itself, gets each of
them once, computes all nodes between, and writes the proof of every leaf from those (an octopus
multiproof).
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.similarity import keep
from skyledger.operators.keys import with_rowid

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
BLOCK = 4096
TOP = -1


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_digest(digests: Sequence[str]) -> str:
    """The digest of a node with these children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def number_leaves(rows: DataFrame, group: Column, key: Column, leaf: Column, received: Column) -> DataFrame:
    """``id``, ``leaf``, ``received``, ``rank``, ``tree`` (the group's number), ``place`` and ``size`` (leaves of the group)."""
    narrow = keep(rows.select(group.cast("string").alias("group_"), key.cast("long").alias("id"), leaf.alias("leaf"), received.alias("received")), "leaves")
    ranked = with_rowid(narrow, ["group_", "id", "leaf"], start=0, column="rank")
    groups = ranked.groupBy("group_").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = with_rowid(groups, ["group_"], start=0, column="tree", num_partitions=1 if groups.count() <= BLOCK else None)
    numbered = ranked.join(groups.withColumnRenamed("group_", "named"), F.col("group_").eqNullSafe(F.col("named")))
    return keep(numbered.select("id", "leaf", "received", "rank", "tree", (F.col("rank") - F.col("first")).alias("place"), "size"), "numbered")


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (``tree``, ``level``, ``place``, ``digest``, ``size`` of the level) above and with the leaves (``tree``, ``place``, ``digest``, ``size``)."""
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size")]
    while levels[-1].where("size > 1").limit(1).count():
        below = levels[-1].where("size > 1")
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = below.groupBy("tree", "level", "size", F.shiftright("place", FANOUT_BITS).alias("above")).agg(run.alias("run"))
        digest = F.sha2(F.array_join(F.transform("run", lambda node: node["digest"]), "").cast("binary"), 256)
        size = F.shiftright(F.col("size") - 1, FANOUT_BITS) + 1
        levels.append(keep(above.select("tree", (F.col("level") + 1).alias("level"), F.col("above").alias("place"), digest.alias("digest"), size.alias("size")), "nodes"))
    return reduce(DataFrame.union, levels)


def dataset_manifest(numbered: DataFrame) -> DataFrame:
    """The nodes of the trees of all groups, and of the tree over their roots, whose ``tree`` is ``TOP``."""
    nodes = tree_nodes(numbered.select("tree", "place", F.col("leaf").alias("digest"), "size"))
    roots = nodes.where("size = 1")
    groups = F.lit(roots.count())
    return nodes.union(tree_nodes(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", groups.alias("size"))))


def missing_nodes(numbered: DataFrame, groups: Column) -> DataFrame:
    """For every block of leaves, the nodes (``block``, ``tree``, ``level``, ``place``) that it needs and can't compute.

    These are the siblings beside the block's first and last node on each level.
    """
    block = F.shiftright("rank", BLOCK.bit_length() - 1).alias("block")
    ends = numbered.groupBy(block, "tree").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("size").alias("size"))
    ends = keep(ends, "ends")
    top = ends.groupBy("block").agg(F.lit(TOP).cast("long").alias("tree"), F.min("tree").alias("first"), F.max("tree").alias("last")).withColumn("size", groups)
    spans = ends.union(top).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(63 // FANOUT_BITS))))
    level = F.col("level") * FANOUT_BITS
    up = lambda name: F.call_function("shiftright", F.col(name), level)
    spans = spans.select("block", "tree", "level", up("first").alias("first"), up("last").alias("last"), F.call_function("shiftright", F.col("size") - 1, level).alias("end"))
    spans = spans.where("end > 0")
    start = F.col("first") - F.col("first") % FANOUT
    stop = F.least(F.col("last") - F.col("last") % FANOUT + FANOUT - 1, F.col("end"))
    left = F.when(start < F.col("first"), F.sequence(start, F.col("first") - 1))
    right = F.when(stop > F.col("last"), F.sequence(F.col("last") + 1, stop))
    none = F.array().cast("array<long>")
    return spans.select("block", "tree", "level", F.explode(F.concat(F.coalesce(left, none), F.coalesce(right, none))).alias("place"))


class Tree:
    """The part of a tree that a block needs: its own consecutive nodes, and the fetched ones beside them."""

    def __init__(self, first: int, digests: Sequence[str], size: int, fetched: Mapping[tuple[int, int], str]) -> None:
        self.levels: list[dict[int, str]] = []
        self.sizes: list[int] = []
        self.above: dict[tuple[int, int], tuple[str, list[tuple[str, str]]]] = {}
        own = dict(enumerate(digests, first))
        while True:
            level = len(self.levels)
            self.sizes.append(size)
            self.levels.append(own)
            if size == 1:
                break
            places = range(min(own) // FANOUT, max(own) // FANOUT + 1)
            own.update((place, digest) for (at, place), digest in fetched.items() if at == level)
            own = {place: joined_digest([self.levels[-1][i] for i in self.run(level, place)]) for place in places}
            size = -(-size // FANOUT)
        self.root = own[0]

    def run(self, level: int, above: int) -> range:
        """The places of the children of a node on the next level."""
        return range(above * FANOUT, min((above + 1) * FANOUT, self.sizes[level]))

    def path(self, place: int, level: int = 0) -> list[tuple[str, str]]:
        """Siblings to the left and to the right of a leaf and of each node above it, each as one text."""
        if self.sizes[level] == 1:
            return []
        known = self.above.get((level, place))
        if known is None:
            run = self.run(level, place // FANOUT)
            nodes = self.levels[level]
            sides = "".join(nodes[i] for i in run if i < place), "".join(nodes[i] for i in run if i > place)
            known = [sides, *self.path(place // FANOUT, level + 1)]
            if level:
                self.above[level, place] = known
        return known


PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of every leaf of a block, from its leaves and the nodes fetched for it."""
    beside: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, place, digest in zip(*(fetched.column(name).to_pylist() for name in ("tree", "level", "place", "digest"))):
        beside.setdefault(tree, {})[level, place] = digest
    leaves = leaves.sort_by("rank")
    rows = list(zip(*(leaves.column(name).to_pylist() for name in ("tree", "place", "size", "leaf", "received", "groups"))))
    trees: dict[int, Tree] = {}
    first = 0
    while first < len(rows):
        tree, place, size, *_ = rows[first]
        last = first + 1
        while last < len(rows) and rows[last][0] == tree:
            last += 1
        trees[tree] = Tree(place, [row[3] for row in rows[first:last]], size, beside.get(tree, {}))
        first = last
    top = Tree(rows[0][0], [tree.root for tree in trees.values()], rows[0][5], beside.get(TOP, {}))
    proofs, folded = [], []
    for tree, place, _, _, received, _ in rows:
        path = trees[tree].path(place) + top.path(tree)
        proofs.append(hashlib.sha256("".join(left + right for left, right in path).encode()).hexdigest())
        folded.append(reduce(lambda node, sides: hashlib.sha256((sides[0] + node + sides[1]).encode()).hexdigest(), path, received))
    subroots = [trees[row[0]].root for row in rows]
    verified = [root == top.root for root in folded]
    columns = [leaves.column("id"), leaves.column("leaf"), pa.array(subroots), pa.array([top.root] * len(rows)), pa.array(proofs), pa.array(folded), pa.array(verified)]
    return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify_rows(docs: DataFrame, columns: Sequence[str], received: Mapping[str, Column] | None = None, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check every row of ``docs``, as it was received, against the manifest of the rows as they were.

    A leaf covers ``columns``; ``received`` gives the values of those that may have changed on the
    way. Groups are in byte order of their names, null first, and leaves in the order of ``key``,
    null first, rows that repeat a key in the order of their digests.

    Returns ``doc_id``, ``leaf`` and ``subroot`` and ``root`` above it, ``proof_sha256`` (of all
    siblings from the leaf to the root), ``folded_root`` (the root that the received row leads to
    with these siblings) and ``verified``, whether that is the root. One row out per row in; an
    empty table gives none. Null, empty and long values all have digests of their own.
    """
    changed = received or {}
    leaf = row_digest([docs[name] for name in columns])
    numbered = number_leaves(docs, docs[group], docs[key], leaf, row_digest([changed.get(name, docs[name]) for name in columns]))
    nodes = dataset_manifest(numbered)
    groups = F.lit(numbered.select("tree").distinct().count())
    needed = missing_nodes(numbered, groups)
    fetched = needed.join(nodes.drop("size"), ["tree", "level", "place"])
    blocks = numbered.withColumn("groups", groups).withColumn("block", F.shiftright("rank", BLOCK.bit_length() - 1))
    return blocks.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(prove_block, PROOFS)
