"""The probability of texts under a mixture of bit predictors.

A text is a sequence of words and one end. Every word is told by the first bits of its hash, one
after another, each predicted from the words before it (see ``contexts``), and then by its share of
the training words that begin with the same bits. Words that the training texts lack are announced
and spelled out (see ``spelling``).

The counts of all contexts are spread over tasks, and the words go to them. Only two tables of fixed
size go to every task: how many words begin with the same bits, and the most frequent words' own
costs. All other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import BYTE_CODES, LOWER, HashIndex, find_words, gather_runs, pack, row_numbers, span_hashes, text_blocks
from skyledger.llm.contexts import FRACTION, PATH_BITS, ContextMixture, context_keys
from skyledger.llm.similarity import keep
from skyledger.llm.spelling import Speller, bit_counts, in_parts

PART_BYTES = 1 << 23
MOST_FREQUENT = 1 << 19
MOST_COUNTED = 1 << 20
SUMMARY = ["doc_id", "training", "n", "size", "known", "base", "bits", "rare"]


def path_counts(words: DataFrame) -> np.ndarray:
    """How many training words lie under each start of a path; the start 1 stands for all of them."""
    leaf = F.shiftrightunsigned("hash", 64 - PATH_BITS)
    leaves = words.where("trained > 0").groupBy(leaf.alias("leaf")).agg(F.sum("trained").alias("n")).toArrow()  # at most 2**PATH_BITS rows
    nodes = np.zeros(2 << PATH_BITS)
    nodes[leaves["leaf"].to_numpy().astype(np.int64) + (1 << PATH_BITS)] = leaves["n"].to_numpy()
    for depth in range(PATH_BITS - 1, -1, -1):
        nodes[1 << depth : 2 << depth] = nodes[2 << depth : 4 << depth].reshape(-1, 2).sum(axis=1)
    return nodes


def count_words(docs: DataFrame) -> DataFrame:
    """``hash``, ``trained`` and ``word`` of every distinct word of ``docs`` (``doc_id``, ``training``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, totals, held = HashIndex(), np.zeros(0, np.int64), []
        hashes: list[np.ndarray] = []

        def result() -> pa.RecordBatch:
            words = pa.concat_arrays(held) if held else pa.array([], pa.binary())
            every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(totals), words], ["hash", "trained", "word"])

        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for rows, data, offsets in text_blocks(batch.column(2)):
                starts, ends, of_row = find_words(data, offsets)
                found = span_hashes(BYTE_CODES[data], starts, ends)
                fresh, at = np.unique(found[seen.find(found) < 0], return_index=True)
                at = np.flatnonzero(seen.find(found) < 0)[at]
                seen.add(fresh)
                hashes.append(fresh)
                index, bounds = gather_runs(starts[at], (ends - starts)[at])
                held.append(pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(LOWER[data[index]])]))
                used = np.repeat(training[rows], np.diff(of_row))
                totals = np.concatenate((totals, np.zeros(len(fresh), np.int64))) + np.bincount(seen.find(found[used]), minlength=seen.size)
                if seen.size > MOST_COUNTED:
                    yield result()
                    seen, totals, held, hashes = HashIndex(), totals[:0], [], []
        yield result()

    counted = docs.mapInArrow(count, "hash long, trained long, word binary")
    return counted.groupBy("hash").agg(F.sum("trained").alias("trained"), F.first("word").alias("word"))


def price_by_context(counted: DataFrame, nodes: np.ndarray) -> DataFrame:
    """The rows of ``counted`` (``part``, ``block``, ``texts``, ``summary``, ``keys``, ``owners``) with the words' costs in place of the words.

    A row with a ``summary`` passes as it is. Every other one holds a block's words of one part, and
    gets ``costs``: for each text of the block, the sum of its words' costs there.
    """
    shared = counted.sparkSession.sparkContext.broadcast(nodes)

    def price(part: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, keys, owners, texts = [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["summary"] is not None:
                    yield pa.RecordBatch.from_pylist([{"block": row["block"], "summary": row["summary"], "costs": None}], priced)
                    continue
                blocks.append(row["block"])
                texts.append(row["texts"])
                keys.append(unpack_columns(row["keys"], np.uint64))
                owners.append(unpack_columns(row["owners"], np.uint32))
        if not blocks:
            return
        distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
        trained = np.concatenate(owners) & 1
        costs = ContextMixture(shared.value).price(distinct, np.bincount(of, trained, minlength=len(distinct)).astype(np.int64))[of]
        begin = 0
        for block, owner, size in zip(blocks, owners, texts):
            sums = np.bincount(owner >> 1, costs[begin : begin + len(owner)], minlength=size).astype(np.int64)
            begin += len(owner)
            yield pa.RecordBatch.from_pylist([{"block": block, "summary": None, "costs": pack_columns(sums)}], priced)

    priced = pa.schema({"block": pa.int64(), "summary": pa.binary(), "costs": pa.binary()})
    return counted.groupBy("part").applyInArrow(price, "block long, summary binary, costs binary")


def pack_columns(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes before all second ones and so on: like bytes compress well."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pack(np.ascontiguousarray(planes))


def unpack_columns(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack_columns`` packed."""
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the rows of ``docs`` where ``training`` holds and score all of them.

    Columns: ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (those that the
    training rows hold), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts), ``score`` (log10 probability by the mixture) and ``bits_per_byte`` (of the words'
    bytes and one more for each token). A null or empty text is one end. One row out per row in.

    All training rows are counted, and all of them teach the mixture; the spelling of new words comes
    from all distinct training words. How the rows are cut into partitions doesn't change a score.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[key].cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), docs[text].cast("string").alias("text"))
    words = keep(count_words(texts), "words")
    sizes = texts.agg(F.count_if("training").alias("ends"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ends, parts = sizes["ends"], 1 + (sizes["bytes"] or 0) // PART_BYTES
    known = F.col("trained") > 0
    sums = words.agg(F.sum("trained").alias("n"), F.count_if(known).alias("v"), F.count_if(F.col("trained") == 1).alias("once")).first()
    total, distinct = (sums["n"] or 0) + ends, sums["v"] + (ends > 0)
    smooth = float(np.log10(total + 1.0 * (distinct + 1)))

    nodes = path_counts(words)
    speller, shared = spark.sparkContext.broadcast(Speller(bit_counts(words.where(known)))), spark.sparkContext.broadcast(nodes)
    # as often as a training word is the only one of its kind, a word will be new
    new = (sums["once"] + 1) / ((sums["n"] or 0) + 2)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = (batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - PATH_BITS)).astype(np.int64) + (1 << PATH_BITS)
            times = batch.column(1).to_numpy()
            bits = -np.log2((1 - new) * np.maximum(times, 1) / np.maximum(shared.value[leaves], 1))
            fresh = times == 0
            costs = [speller.value.bits(some) for some in in_parts(batch.column(2).filter(pa.array(fresh)))]
            # the path already tells so many bits of a word
            bits[fresh] = np.maximum(np.concatenate([*costs, np.zeros(0)]) - PATH_BITS, 0) - np.log2(new)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.astype(np.float64))], ["hash", "trained", "bits"])

    priced = keep(words.select("hash", "trained", "word").mapInArrow(price, "hash long, trained long, bits double"), "prices")
    frequent = priced.orderBy(F.desc("trained"), "hash").limit(MOST_FREQUENT).toArrow()
    common = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("hash", "trained", "bits")))
    end_bits = -np.log2((ends + 1) / (total + 2)), -np.log2((total - ends + 1) / (total + 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, trained, bits = common.value
        index = HashIndex()
        index.add(hashes.view(np.uint64))
        trained, bits = np.append(trained, 0), np.append(bits, 0)
        known, base = trained > 0, np.log10(trained + 1.0)
        # a context holds a sixteenth of a part at most
        ways = 1 + 16 * parts * trained // max(total, 1)
        task = TaskContext.get().partitionId()
        block = task << 32
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(2), PART_BYTES):
                starts, ends_, of_row = find_words(data, offsets)
                found = span_hashes(BYTE_CODES[data], starts, ends_)
                at = index.find(found)
                sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[of_row]) for x in (known[at], base[at], bits[at])]
                rare = at < 0
                bounds = pa.array(np.concatenate(([0], np.cumsum(rare)))[of_row], pa.int32())
                size = np.diff(np.concatenate(([0], np.cumsum(ends_ - starts)))[of_row])
                columns = [batch.column(0)[rows], batch.column(1)[rows], *map(pa.array, (np.diff(of_row), size, *sums)), pa.ListArray.from_arrays(bounds, pa.array(found[rare].view(np.int64)))]
                summary = pa.RecordBatch.from_arrays(columns, SUMMARY)
                yield pa.RecordBatch.from_pylist([{"part": -1 - task, "block": block, "texts": len(summary), "summary": summary.serialize().to_pybytes()}], sent)

                part, keys = context_keys(found, of_row, ways[at], parts)
                training = batch.column(1)[rows].to_numpy(zero_copy_only=False).astype(np.uint32)
                owners = (row_numbers(of_row).astype(np.uint32) << np.uint32(1)) | np.repeat(training, np.diff(of_row))
                order = np.argsort(keys)
                order = order[np.argsort(part[order].astype(np.min_scalar_type(parts)), kind="stable")]
                edges = np.flatnonzero(np.diff(part[order])) + 1
                for some in np.split(order, edges) if len(order) else []:
                    row = {"part": int(part[some[0]]), "block": block, "texts": len(summary), "keys": pack_columns(keys[some]), "owners": pack_columns(owners[some])}
                    yield pa.RecordBatch.from_pylist([row], sent)
                block += 1

    def gather(block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, costs = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["summary"] is None:
                    costs = costs + unpack_columns(row["costs"], np.int64)
                else:
                    summary = pa.ipc.read_record_batch(row["summary"], summed_as)
        bits = summary.column("bits").to_numpy() + costs / FRACTION
        yield summary.set_column(SUMMARY.index("bits"), "bits", pa.array(bits))

    sent = pa.schema({"part": pa.int64(), "block": pa.int64(), "texts": pa.int64(), "summary": pa.binary(), "keys": pa.binary(), "owners": pa.binary()})
    kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())
    summed_as = pa.schema(list(zip(SUMMARY, kinds)))
    counted = texts.mapInArrow(count, "part long, block long, texts long, summary binary, keys binary, owners binary")
    schema = "doc_id long, training boolean, n long, size long, known long, base double, bits double, rare array<long>"
    summed = price_by_context(counted, nodes).groupBy("block").applyInArrow(gather, schema)
    summed = keep(summed.withColumn("row", F.monotonically_increasing_id()), "sums")
    rest = summed.select("row", F.explode("rare").alias("hash")).join(priced, "hash").groupBy("row")
    rest = rest.agg(F.count_if(known).alias("known_"), F.sum(F.log10(F.col("trained") + 1.0)).alias("base_"), F.sum("bits").alias("bits_"))
    both = lambda name: F.col(name) + F.coalesce(F.col(f"{name}_"), F.lit(0))
    tokens, every_bit = F.col("n") + 1, both("bits") + F.col("n") * float(end_bits[1]) + float(end_bits[0])
    return summed.join(rest, "row", "left").select(
        "doc_id",
        "training",
        tokens.alias("n_tokens"),
        (both("known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (both("base") + float(np.log10(ends + 1.0)) - tokens * smooth).alias("base_score"),
        (-every_bit * float(np.log10(2))).alias("score"),
        (every_bit / (F.col("size") + tokens)).alias("bits_per_byte"),
    )
