"""Byte-pair encoding and decoding of whole texts with a tokenizer file.

Texts are cut into the pieces that the tokenizer never merges across. Each distinct piece is
encoded once per task and looked up from then on. A piece without any cut, such as a long run of
letters, is encoded as a tree: its halves are encoded apart, down to short leaves, and joined by
encoding a growing window around the join again until the window's outer tokens are those that
both sides had. A merge across the join can then no longer reach further, so the result equals
encoding the piece in one go.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from skyledger.llm.columns import ODD, HashIndex, gather_runs, mix, span_hashes

LEAF_CHARS = 256
BLOCK_CHARS = 1 << 20
MOST_PIECES = 1 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=2)
def char_classes(keep_space: bool) -> np.ndarray:
    """Letter, number, white space or other for every code point.

    The two kinds of tokenizer file are read with different editions of the Unicode tables: the
    ones that drop white space with those of the tokenizer library's own patterns.
    """
    table = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        find = regex.compile(pattern) if keep_space else pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for first in [*range(0, 0xD800, 1024), *range(0xE000, 0x110000, 1024)]:
            some = "".join(map(chr, range(first, first + 1024)))
            spans = [x.span() for x in find.finditer(some)] if keep_space else [x[1] for x in find.pre_tokenize_str(some)]
            for a, b in spans:
                table[first + a : first + b] = kind
    return table


def cut_pieces(codes: np.ndarray, offsets: np.ndarray, whole: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece of the texts laid end to end in ``codes``.

    With ``keep_space`` one blank before a word belongs to it, other white space forms pieces, and
    digits stay together; otherwise white space belongs to no piece and each digit is one. The
    texts marked ``whole`` are one piece each.
    """
    n = len(codes)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    kind = char_classes(keep_space)[codes]
    kind[np.repeat(whole, np.diff(offsets))] = LETTER
    begin = edge[:-1].copy()
    begin[1:] |= kind[1:] != kind[:-1]
    if not keep_space:
        begin |= kind == NUMBER
    blank = (kind == SPACE) & keep_space
    last_space = np.zeros(n, dtype=bool)
    last_space[:-1] = blank[:-1] & ~blank[1:] & ~edge[1:-1]
    begin |= last_space
    attached = np.flatnonzero(last_space & (codes == 32)) + 1
    begin[attached] = False
    quotes = np.flatnonzero((codes == 39) & begin)
    if len(quotes):
        padded = np.concatenate((codes, np.zeros(3, codes.dtype)))
        fence = np.concatenate((edge, np.ones(3, dtype=bool)))
        for ending in ENDINGS:
            fits = np.ones(len(quotes), dtype=bool)
            for k, letter in enumerate(ending, 1):
                fits &= (padded[quotes + k] == ord(letter)) & ~fence[quotes + k]
            at = quotes[fits]
            begin[at + 1] = False
            after = at + len(ending) + 1
            begin[after[after < n]] = True
    if keep_space:
        starts = np.flatnonzero(begin)
        return starts, np.concatenate((starts[1:], [n]))[: len(starts)]
    starts = np.flatnonzero(begin)
    ends = np.concatenate((starts[1:], [n]))[: len(starts)]
    return starts[kind[starts] != SPACE], ends[kind[starts] != SPACE]


class Vocabulary:
    """A tokenizer file with byte-level pairs, as encoder and decoder."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        model = self.spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.keep_space = self.spec["normalizer"] is None
        self.special = {x["content"]: x["id"] for x in self.spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        merges = [tuple(x) for x in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges)
        self.closing = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix) if self.suffix else self.inner
        self.tokens = {i: token for token, i in model["vocab"].items()} | {i: token for token, i in self.special.items()}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = iter(range(256, 512))
        self.letters = [chr(b) if b in printable else chr(next(rest)) for b in range(256)]
        self.bytes = {letter: b for b, letter in enumerate(self.letters)}
        self.decoder = Tokenizer.from_file(path)
        assigned = [chr(c) for c in range(0x80, 0x20000) if not 0xD800 <= c < 0xE000]
        lowered = normalizers.Lowercase().normalize_str("\n".join(assigned)).split("\n")
        self.lower = {ord(a): b for a, b in zip(assigned, lowered) if a.lower() != b}
        self.lower[ord("Σ")] = "σ"  # str.lower writes it otherwise at the end of a word
        self.lower_pattern = re.compile("[" + "".join(map(chr, self.lower)) + "]")

    def clean(self, text: str) -> str:
        """The text as the pairs were counted on."""
        if self.keep_space:
            return text
        text = unicodedata.normalize("NFC", text)
        if not text.isascii() and self.lower_pattern.search(text):
            text = text.translate(self.lower)
        return text.lower()

    def leaf(self, letters: str, closes: bool) -> list[int]:
        return [token.id for token in (self.closing if closes else self.inner).tokenize(letters)]

    def letters_of(self, ids: list[int], closes: bool) -> str:
        joined = "".join(self.tokens[i] for i in ids)
        return joined.removesuffix(self.suffix) if closes and self.suffix else joined

    def join(self, left: list[int], right: list[int], closes: bool) -> list[int]:
        """One encoding from those of two neighbouring parts; ``closes``: the right part ends the piece."""
        reach = 2
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            ends = closes and b == len(right)
            window = self.leaf(self.letters_of(left[a:] + right[:b], ends), ends)
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            reach *= 2

    def encode_piece(self, piece: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        """The ids of one piece; long ones are encoded by halves."""
        if piece in self.special:
            return [self.special[piece]]
        letters = "".join(map(self.letters.__getitem__, piece.encode("utf-8", "surrogatepass")))
        parts = [letters]
        while len(parts[0]) > leaf_chars:
            parts = [half for part in parts for half in (part[: (len(part) + 1) // 2], part[(len(part) + 1) // 2 :])]
        encoded = [self.leaf(part, i == len(parts) - 1) for i, part in enumerate(parts)]
        while len(encoded) > 1:
            encoded = [self.join(encoded[i], encoded[i + 1], i + 2 == len(encoded)) for i in range(0, len(encoded), 2)]
        return encoded[0]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, special tokens included."""
        return self.decoder.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per worker."""
    return Vocabulary(path)


class Encoder:
    """Encodes blocks of texts; distinct pieces are encoded once and kept, up to ``MOST_PIECES``."""

    def __init__(self, path: str) -> None:
        self.vocabulary = vocabulary(path)
        self.forget()

    def forget(self) -> None:
        self.index = HashIndex(18)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of rows: the first row, all ids, and the offsets of each row's ids. Null is empty."""
        first, held, size = 0, [], 0
        for row in range(len(texts)):
            held.append(texts[row].as_py() or "")
            size += len(held[-1])
            if size >= BLOCK_CHARS:
                yield first, *self.encode(held)
                first, held, size = row + 1, [], 0
        if held:
            yield first, *self.encode(held)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the offsets of each text's ids."""
        known = self.vocabulary
        parts, whole, of_text = [], [], [0]
        for text in texts:
            cut = known.special_pattern.split(text) if "<|" in text else [text]
            parts += [part if i % 2 else known.clean(part) for i, part in enumerate(cut)]
            whole += [i % 2 == 1 for i in range(len(cut))]
            of_text.append(len(parts))
        joined = "".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        offsets = np.concatenate(([0], np.cumsum([len(part) for part in parts], dtype=np.int64)))
        starts, ends = cut_pieces(codes, offsets, np.array(whole, dtype=bool), known.keep_space)
        hashes = span_hashes(mix((codes + np.uint64(1)) * ODD), starts, ends)
        found = self.index.find(hashes)
        if (new := found < 0).any():
            if self.index.size > MOST_PIECES:
                self.forget()
                new[:] = True
            fresh, at = np.unique(hashes[new], return_index=True)
            at = np.flatnonzero(new)[at]
            encoded = [known.encode_piece(joined[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            lengths = np.array([len(x) for x in encoded], dtype=np.int64)
            self.index.add(fresh)
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, np.array([i for x in encoded for i in x], dtype=np.uint32)))
            found = self.index.find(hashes)
        at, of_piece = gather_runs(self.starts[found], self.lengths[found])
        return self.ids[at], of_piece[np.searchsorted(starts, offsets[of_text])]


def encode_texts(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array of int): the token ids of every whole text, by the tokenizer file at ``path``.

    A null or empty text has an empty array. One row out per row in, whatever repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            for first, ids, offsets in encoder.blocks(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["doc_id", "ids"])

    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")
