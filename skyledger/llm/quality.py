"""A small convolutional network over bytes that tells good text from bad.

Learned filters read overlapping chunks of 16 bytes that cover the whole text, each chunk starting
8 bytes after the last one. The strongest answer of every filter anywhere in the text goes into
one logistic unit. Training and scoring are plain numpy; Spark spreads the scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import gather_runs, text_blocks, utf8

STEP = 8
PADDING = 256
SHAPES = {"bytes": (257, 6), "near": (STEP * 6, 24), "far": (STEP * 6, 24), "shift": (24,), "mix": (24,), "bias": (1,)}
MOST_TRAINING_TEXTS = 8000
MOST_TRAINING_BYTES = 32_000

Network = dict[str, np.ndarray]


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as rows of ``STEP`` bytes with one padding row after each, and the first row of each."""
    lengths = np.diff(offsets)
    rows = np.maximum(-(-lengths // STEP), 1) + 1
    first = np.cumsum(rows) - rows
    codes = np.full(int(rows.sum()) * STEP, PADDING, dtype=np.int16)
    codes[gather_runs(first * STEP, lengths)[0]] = data
    return codes.reshape(-1, STEP), first


def answers(net: Network, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's answer to the chunk that starts at each row, and the rows as numbers."""
    seen = net["bytes"][codes].reshape(len(codes), -1)
    out = seen @ net["near"]
    out[:-1] += seen[1:] @ net["far"]
    return out, seen


def score(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability that each text is good."""
    codes, first = chunked(data, offsets)
    out, _ = answers(net, codes)
    out[np.append(first[1:], len(codes)) - 1] = -np.inf
    strongest = np.maximum(np.maximum.reduceat(out, first, axis=0) + net["shift"], 0)
    return 1 / (1 + np.exp(-np.clip(strongest.astype(np.float64) @ net["mix"] + net["bias"], -30, 30)))


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to labels 0 and 1 by stochastic gradients; without texts it answers one half."""
    dice = np.random.default_rng(seed)
    net = {k: dice.normal(0, 0.3 if k == "bytes" else 0.15, shape).astype(np.float32) for k, shape in SHAPES.items()}
    net["bias"][:] = 0
    if not texts:
        net["mix"][:] = 0
        return net
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    wanted = np.array(labels, dtype=np.float32)
    slope, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    steps = 0
    for epoch in range(epochs):
        order = dice.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            at, of_text = gather_runs(offsets[chosen], np.diff(offsets)[chosen])
            codes, first = chunked(data[at], of_text)
            out, seen = answers(net, codes)
            best = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(first, np.append(first[1:], len(codes)) - 1)])
            top = np.take_along_axis(out, best, axis=0) + net["shift"]
            held = np.maximum(top, 0)
            guess = 1 / (1 + np.exp(-np.clip(held @ net["mix"] + net["bias"], -30, 30)))
            error = (guess - wanted[chosen]) / len(chosen)
            back = error[:, None] * net["mix"] * (top > 0)
            grad = {"mix": held.T @ error, "bias": error.sum(keepdims=True), "shift": back.sum(axis=0)}
            grad["near"] = np.einsum("tfi,tf->if", seen[best], back)
            grad["far"] = np.einsum("tfi,tf->if", seen[best + 1], back)
            grad["bytes"] = np.zeros_like(net["bytes"])
            for rows, weights in ((best, "near"), (best + 1, "far")):
                spread = (back[:, :, None] * net[weights].T).reshape(-1, STEP, SHAPES["bytes"][1])
                np.add.at(grad["bytes"], codes[rows].reshape(-1, STEP), spread)
            steps += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            for k, g in grad.items():
                slope[k] += 0.1 * (g - slope[k])
                square[k] += 0.001 * (g * g - square[k])
                net[k] -= (pace * slope[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TRAINING_TEXTS) -> Network:
    """Train on at most ``most_texts`` labelled texts of up to ``MOST_TRAINING_BYTES`` bytes each.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``; rows with a
    null in either don't count. The sample is the texts with the smallest hash of their id, so it
    is the same in every run and its size has a fixed bound.
    """
    marked = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= MOST_TRAINING_BYTES)
    order = F.xxhash64("doc_id")
    # twice the bound leaves room for ids without a usable text
    chosen = marked.orderBy(order, "doc_id", "quality").limit(2 * most_texts)
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text", "quality").limit(most_texts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        net = train([text for text, _ in rows], [quality for _, quality in rows])
        yield pa.RecordBatch.from_arrays([pa.array([net[k].tobytes()]) for k in SHAPES], list(SHAPES))

    # one task trains, so that only the network reaches the driver
    learned = sample.select("text", "quality").coalesce(1).mapInArrow(learn, ", ".join(f"{k} binary" for k in SHAPES)).collect()
    return {k: np.frombuffer(learned[0][k], np.float32).reshape(shape) for k, shape in SHAPES.items()} if learned else train([], [])


def quality_score(text: Column, net: Network) -> Column:
    """The probability that the whole text is good; null counts as an empty text."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [score(net, data, offsets) for _, data, offsets in text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(text.cast("string"))
