"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary becomes a trie over UTF-8 bytes. Every node has a failure link, the node where
matching goes on when no further byte fits, and the number of pieces that are finished on the way
there. One pass over a word then gives its number of pieces, however often a long match has to be
given up. Distinct words are counted once per task, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from skyledger.llm.columns import EXACT_CODES, ODD, HashIndex, find_words, mix, span_hashes, text_blocks

MOST_WORDS = 1 << 21
NOWHERE = -1


def read_pieces(path: str) -> list[str]:
    """The text pieces of a sentence-piece model; those that start a word begin with U+2581."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


class PieceAutomaton:
    """Counts greedy longest-match pieces; a word that no pieces cover counts as one unknown token."""

    def __init__(self, pieces: list[str], mark: str = "▁") -> None:
        children, ends = [{}], [False]
        for piece in filter(None, pieces):
            node = 0
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = True
        link, pops, queue = [NOWHERE] * len(children), [0] * len(children), [0]
        for node in queue:
            for byte, child in children[node].items():
                queue.append(child)
                if ends[child]:
                    link[child], pops[child] = 0, 1
                    continue
                back, popped = link[node], pops[node]
                while back != NOWHERE and byte not in children[back]:
                    popped += pops[back]
                    back = link[back]
                if back != NOWHERE:
                    link[child], pops[child] = children[back][byte], popped
        self.link, self.pops = np.array(link), np.array(pops)
        edges = [(node << 8 | byte, child) for node, under in enumerate(children) for byte, child in under.items()]
        keys = np.array([key for key, _ in edges] or [0], dtype=np.uint64)
        self.edges, self.targets = HashIndex(), np.array([child for _, child in edges] + [NOWHERE])
        self.edges.add(mix((keys + np.uint64(1)) * ODD))
        self.mark = mark.encode()

    def step(self, nodes: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """The child of each node under each byte, or ``NOWHERE``."""
        keys = nodes.astype(np.uint64) << np.uint64(8) | bytes_.astype(np.uint64)
        return self.targets[self.edges.find(mix((keys + np.uint64(1)) * ODD))]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word ``data[start:end]``, all words one byte further at a time."""
        node, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")  # longest first, so the unfinished words lead
        starts, sizes = starts[order], (ends - starts)[order] + len(self.mark)
        left = len(starts)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            left = int(np.searchsorted(-sizes[:left], -k, side="left"))
            byte = np.full(left, self.mark[k]) if k < len(self.mark) else data[starts[:left] + k - len(self.mark)]
            at = np.flatnonzero(node[:left] != NOWHERE)
            while len(at):
                onward = self.step(node[at], byte[at])
                fits = onward != NOWHERE
                node[at[fits]] = onward[fits]
                at = at[~fits]
                total[at] += self.pops[node[at]]
                node[at] = self.link[node[at]]
                at = at[node[at] != NOWHERE]
        at = np.flatnonzero(node > 0)
        while len(at):
            total[at] += self.pops[node[at]]
            node[at] = self.link[node[at]]
            at = at[node[at] > 0]
        out = np.empty(len(total), np.int64)
        out[order] = np.where(node == NOWHERE, 1, total)
        return out


@lru_cache(maxsize=2)
def automaton(path: str) -> PieceAutomaton:
    """The automaton of a model file, built once per worker."""
    return PieceAutomaton(read_pieces(path))


def count_tokens(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text, by the model file at ``path``.

    Words lie between white space. A null or empty text has no words and no tokens. One row out
    per row in, whatever repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, seen, counts = automaton(path), HashIndex(), np.zeros(0, np.int64)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                starts, ends, of_row = find_words(data, offsets)
                hashes = span_hashes(EXACT_CODES[data], starts, ends)
                new = seen.find(hashes) < 0
                if new.any():
                    if seen.size > MOST_WORDS:
                        seen, counts = HashIndex(), counts[:0]
                        new[:] = True
                    fresh, at = np.unique(hashes[new], return_index=True)
                    at = np.flatnonzero(new)[at]
                    seen.add(fresh)
                    counts = np.concatenate((counts, pieces.count(data, starts[at], ends[at])))
                sums = np.concatenate(([0], np.cumsum(counts[seen.find(hashes)])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(of_row)), pa.array(np.diff(sums[of_row]))],
                    ["doc_id", "n_words", "n_tokens"],
                )

    texts = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
