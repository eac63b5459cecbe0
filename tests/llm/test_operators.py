"""The text operators against plain versions of themselves, on rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import bpe, contexts, likelihood, line_dedup, near_duplicates, neighbours, packing, quality, repetition, spelling, token_counts, url_filters
from skyledger.llm.columns import text_blocks, utf8

SCHEMA = "doc_id long, text string, size long, component string"  # two columns clash with names used inside
ODD_TEXTS = [None, "", " \n ", "one", "a b c d", "İ Σ漢 don't <|endoftext|> x", "ab" * 3000, "a " * 400]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(3)
    words = ["".join(dice.choice("abcdeé") for _ in range(dice.randrange(2, 7))) for _ in range(400)]
    base = [" ".join(dice.choices(words, k=60)) for _ in range(25)]
    near = []
    for text in base[:12]:
        for _ in range(3):
            changed = text.split()
            changed[dice.randrange(60)] = dice.choice(words)
            near.append(" ".join(changed))
    return [*ODD_TEXTS, *base, *near, *base[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(docs, texts, name):
    plain = Tokenizer.from_file(tokenizer(name))
    got = {row["doc_id"]: row["ids"] for row in bpe.encode_texts(docs, tokenizer(name)).collect()}
    assert got == {i: plain.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}


def test_halves_join_to_the_same_ids():
    vocabulary = bpe.vocabulary(tokenizer("word_bpe_49k.json"))
    dice = random.Random(1)
    for letters in ("ab", "thein", "a", "etaoins"):
        piece = "".join(dice.choices(letters, k=700))
        assert vocabulary.encode_piece(piece, leaf_chars=5) == vocabulary.encode_piece(piece, leaf_chars=1000)


def test_packing_loses_no_token_and_pads_nothing(docs):
    path = tokenizer("byte_bpe_50k.json")
    whole = {row["doc_id"]: [*row["ids"], 0] for row in bpe.encode_texts(docs, path).collect()}
    pieces = packing.pack_documents(docs, path, longest=64).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(len(p["ids"]) == p["length"] and p["length"] in (1, 2, 4, 8, 16, 32, 64) for p in pieces)
    again = {}
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        again.setdefault(piece["doc_id"], []).extend(piece["ids"])
    assert again == whole


def linked(sets, share=80):
    """Smallest index reachable from each by links, by comparing all pairs."""
    of = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b):
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return of


def shingles(text, width=5):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [shingles(text) for text in texts]
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, linked(sets)))}


def test_later_lines_go(spark):
    dice = random.Random(5)
    line = " ".join("".join(dice.choices("abcdef", k=5)) for _ in range(60))
    near, short = line + " end", "a b"
    rows = [(1, f"{line}\n\n{short}"), (2, f"{short}\n{near}\n\n \na b c\nquite another line of words here"), (3, None), (None, line), (4, ""), (5, "A  b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("gone", F.lit(1))
    got = {row["doc_id"]: row["text"] for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: f"{line}\n\n{short}", 2: "\n \na b c\nquite another line of words here", 3: None, None: line, 4: "", 5: ""}


def test_lines_go_only_for_an_earlier_similar_one(spark):
    dice = random.Random(11)
    word = lambda: "".join(dice.choices("abcdefgh", k=4))
    lines = []
    for _ in range(6):
        base = [word() for _ in range(40)]
        for _ in range(25):
            copy = list(base)
            for _ in range(dice.randrange(4)):
                copy[dice.randrange(-7, 7)] = word()
            lines.append(" ".join(copy[dice.randrange(3) : 40 - dice.randrange(4)]))
    common = [word() for _ in range(40)]
    # the first two are each similar to the third, not to one another
    lines += [" ".join(x) for x in ([*common, *"abcde"], ["v", "w", "x", "y", "z", *common], common)]
    lines += ["a b", "A  b", "", " ", "a b c d e f g h i", "a b c d e f g h i j", "\u00e9 x"]
    tail, lines = lines[-10:-7], lines[:-10] + lines[-7:]
    dice.shuffle(lines)
    lines += tail
    rows = [(i // 7, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]
    sets = [shingles(line) for line in lines]
    stays = [not any(a and b and 100 * len(a & b) >= 80 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    assert stays[-3:] == [True, True, False] and 20 < sum(stays) < len(lines) - 20
    docs = spark.createDataFrame(dice.sample(rows, len(rows)), "doc_id long, text string").repartition(3)
    got = {row["doc_id"]: row["text"] for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {k: "\n".join(line for line, stay in zip(lines[7 * k : 7 * k + 7], stays[7 * k : 7 * k + 7]) if stay) for k, _ in rows}


def test_repetition_measures():
    dice = random.Random(2)
    texts = ["".join(dice.choices(["a", "b", " ", " ", "\n", "é#"], k=dice.randrange(70))) for _ in range(150)]
    got = [row for _, data, offsets in text_blocks(pa.array(texts), 500) for row in zip(*repetition.measure(data, offsets, 4))]
    for text, measured in zip(texts, got):
        words = WORD.findall(text)
        longest = [max((next(k for k in range(99) if i + k >= len(words) or j + k >= len(words) or words[i + k] != words[j + k]) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]
        covered = [len({p for i, n in enumerate(longest) if n >= least for p in range(i, i + (n if least == 4 else 3))}) for least in (3, 4)]
        assert list(measured[4:]) == [*covered, max(longest, default=0)] and measured[0] == len(words)


def test_corpus_keeps_varied_text_only(spark):
    varied = " ".join(f"word{i}" for i in range(60))
    stuttered = " ".join(f"word{i} " * 7 for i in range(10))
    rows = [(1, varied), (2, stuttered), (3, "a few words"), (4, None), (5, f"{varied} {varied}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("measures", F.lit("own")).withColumn("measured_", F.lit("own"))
    assert {tuple(row) for row in corpus_pipeline.keep_varied_text(spark, docs, "").collect()} == {(*rows[i], "own", "own") for i in (0, 2, 3)}


def test_token_counts_equal_greedy_matching():
    pieces = ["▁a", "▁", "ab", "a", "b", "abab", "ba", "babb", "▁ab", "c", "cabx"]
    dice = random.Random(4)
    words = ["".join(dice.choices("abcabx", k=dice.randrange(1, 12))) for _ in range(500)]

    def greedy(rest):
        count = 0
        while rest:
            size = next((k for k in range(5, 0, -1) if rest[:k] in pieces), 0)
            if not size:
                return 1
            rest, count = rest[size:], count + 1
        return count

    data, offsets = utf8(pa.array(words))
    assert token_counts.PieceAutomaton(pieces).count(data, offsets[:-1], offsets[1:]).tolist() == [greedy("▁" + word) for word in words]


def test_quality_is_learned_outside_the_driver(spark, monkeypatch):
    fit, marks = quality.train, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a good text"), (2, "a bad one")], "doc_id long, text string")
    monkeypatch.setattr(quality, "train", lambda *rows: fit(*rows) | {"bias": np.array([os.getpid()], np.float32)})
    assert quality.fit_quality(docs, marks)["bias"][0] not in (0, os.getpid())
    monkeypatch.undo()
    assert not quality.fit_quality(docs, marks.where("quality > 1"))["mix"].any()


def test_quality_on_texts_it_has_not_seen():
    dice = random.Random(6)
    good = [" ".join(dice.choices(["the", "rain", "fell", "on", "hills"], k=40)) for _ in range(200)]
    texts, labels = [*good, *(x.replace(" ", "%% ") for x in good)], [1] * 200 + [0] * 200
    order = dice.sample(range(400), 400)
    network = quality.train([texts[i] for i in order[:300]], [labels[i] for i in order[:300]])
    data, offsets = utf8(pa.array([texts[i] for i in order[300:]] + [""]))
    scores = quality.score(network, data, offsets)
    assert ((scores[:-1] >= 0.5) == [labels[i] == 1 for i in order[300:]]).mean() > 0.95 and 0 <= scores[-1] <= 1


def test_url_filters(spark):
    urls = [None, "no address", "http://A.Example.net/en/1?x", "https://b.example.com#top", "x://shop.org/fr/", "http://bad.org/a"]
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.org",), ("b.example.com",), (None,), ("elsewhere.org",)], "key string")
    got = [tuple(row) for row in url_filters.judge_urls(pages, listed, ["net/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()]
    assert got == [
        (0, "", "", None, "allow"),
        (1, "", "", None, "allow"),
        (2, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (3, "b.example.com", "", None, "block"),
        (4, "shop.org", "/fr/", "org/fr/", "allow"),
        (5, "bad.org", "/a", None, "block"),
    ]


def test_filter_cascade_is_exact(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 7 = 0")
    cascade = url_filters.FilterCascade(keys, listed)
    assert keys.where(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_neighbours_against_all_distances(spark):
    points = np.random.default_rng(1).normal(size=(600, 16))
    points[1] = points[0]
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    right = 0
    for i in range(0, 600, 20):
        apart = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        wanted = set([j for j in np.argsort(apart, kind="stable") if j != i][:10])
        own = sorted((row for row in found if row["query_id"] == i), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 11))
        right += len(wanted & {row["vec_id"] for row in own})
    assert right >= 0.9 * 300


def test_likelihood_counts_every_word(docs, texts):
    words = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text in enumerate(texts)}
    counts = Counter(word for i, own in words.items() if i % 3 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    for row in likelihood.score_texts(docs, docs["doc_id"] % 3 != 0).collect():
        own = words[row["doc_id"]]
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_chances_of_all_next_words_add_up_to_one():
    dice = np.random.default_rng(8)
    ways = 1 << contexts.PATH_BITS
    seen = dice.integers(0, 2**64, 300, dtype=np.uint64)[dice.zipf(1.3, 20_000) % 300]
    levels = [np.bincount((seen >> np.uint64(64 - contexts.PATH_BITS)).astype(np.int64), minlength=ways)]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].reshape(-1, 2).sum(axis=1))
    mixture = contexts.ContextMixture(np.concatenate([[0], *levels]))
    _, keys = contexts.context_keys(seen, np.array([0, len(seen)]), np.ones(len(seen), np.int64), 1)
    keys, times = np.unique(keys, return_counts=True)
    mixture.price(keys, times)
    context = keys[np.argmax(times)] >> np.uint64(contexts.PATH_BITS)
    every = context << np.uint64(contexts.PATH_BITS) | np.arange(ways, dtype=np.uint64)
    followed = np.zeros(ways, np.int64)
    own = keys >> np.uint64(contexts.PATH_BITS) == context
    followed[(keys[own] & np.uint64(ways - 1)).astype(np.int64)] = times[own]
    assert (0.5 ** (mixture.price(every, followed) / contexts.FRACTION)).sum() == pytest.approx(1, abs=1e-3)


def test_counts_under_each_start_of_a_path():
    keys = np.unique(np.random.default_rng(3).integers(0, 5, 60, dtype=np.uint64) << np.uint64(17) | np.arange(60, dtype=np.uint64) % np.uint64(7))
    times = np.arange(len(keys))
    counts = contexts.counts_under(keys, times)
    for depth in range(contexts.PATH_BITS + 1):
        begun = [int(key) >> contexts.PATH_BITS - depth for key in keys]
        assert counts[depth].tolist() == [sum(n for other, n in zip(begun, times) if other == own) for own in begun]


def test_spelling_counts_every_training_word(spark):
    # made-up words; the last one alone tells what follows "zq"
    words = [f"word{n}".encode() for n in range(300)] + [b"zqx"]
    counts = spelling.bit_counts(spark.createDataFrame([(bytearray(word),) for word in words], "word binary").repartition(3))
    seen = Counter((k, word[max(0, at - k):at].rjust(k, b"\0"), bits[:n], bits[n]) for word in words for at, byte in enumerate([*word, 0])
                   for bits in [f"{byte:08b}"] for n in range(8) for k in (1, 2, 3))

    def cost(word):
        total = 0
        for at, byte in enumerate([*word, 0]):
            for n, bit in enumerate(bits := f"{byte:08b}"):
                chance = 0.5
                for k in (1, 2, 3):
                    zero, one = (seen[k, word[max(0, at - k):at].rjust(k, b"\0"), bits[:n], b] for b in "01")
                    chance = ((zero, one)[int(bit)] + spelling.TRUST * chance) / (zero + one + spelling.TRUST)
                total -= math.log2(chance)
        return total

    new = [b"zqx", b"zqy", b"word1000"]
    assert spelling.Speller(counts).bits(pa.array(new, pa.binary())) == pytest.approx([cost(word) for word in new], rel=1e-3)


def test_likelihood_is_the_same_however_rows_are_cut(docs, monkeypatch):
    monkeypatch.setattr(likelihood, "PART_BYTES", 5_000)  # several parts and blocks even for few rows
    scored = [likelihood.score_texts(docs.repartition(n), docs["doc_id"] % 3 != 0) for n in (1, 5)]
    one, five = ({row["doc_id"]: row["score"] for row in rows.collect()} for rows in scored)
    assert one.keys() == five.keys() and all(one[key] == pytest.approx(five[key], abs=1e-6) for key in one)


def test_familiar_passages_are_likelier(spark):
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(300)]
    passage = " ".join(dice.choices(words, k=80))
    rows = [(i, " ".join(dice.choices(words, k=80))) for i in range(100)] + [(i, passage) for i in range(100, 110)]
    shuffled = passage.split()
    dice.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (200, passage), (201, " ".join(shuffled))], "doc_id long, text string")
    scores = {row["doc_id"]: row for row in likelihood.score_texts(docs, docs["doc_id"] < 200).collect()}
    assert scores[200]["base_score"] == pytest.approx(scores[201]["base_score"])
    assert scores[200]["score"] > scores[201]["score"] / 2 and scores[200]["score"] > scores[200]["base_score"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer("byte_bpe_50k.json")
    assert packing.pack_documents(none, path).count() == 0
    assert token_counts.count_tokens(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert repetition.repetition_rules(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert likelihood.score_texts(none, F.lit(True)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filters.judge_urls(pages, spark.createDataFrame([], "key string"), [], []).count() == 0
