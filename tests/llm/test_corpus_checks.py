"""Manifest, benchmark search and spelling variants against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import decontamination, manifest
from skyledger.llm.decontamination import benchmark_passages
from skyledger.llm.manifest import verify_rows
from skyledger.llm.word_variants import spelling_variants

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and the siblings of each node on its way there."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = climb([sha(*run) for run in runs])
    return root, [[(run[:i], run[i + 1 :]), *above[k]] for k, run in enumerate(runs) for i in range(len(run))]


def plain_proofs(rows):
    """``verify_rows`` in plain steps: rows are (id, group, text, received text)."""
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda i, group, text: sha(value(i), value(group), value(text))
    groups = defaultdict(list)
    for i, group, text, received in rows:
        groups[group].append((i is not None, i or 0, leaf(i, group, text), leaf(i, group, received), i))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: climb([leaf_ for *_, leaf_, _, _ in sorted(groups[name])]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for (_, _, original, node, i), path in zip(sorted(groups[name]), paths):
            proof = sha(*(x for left, right in path + top for x in left + right))
            for left, right in path + top:
                node = sha(*left, node, *right)
            out.append((i, original, subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("groups, block", [(1, 64), (3, 8), (40, 64), (40, 4096)])
def test_proofs_equal_plain_ones(spark, monkeypatch, groups, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    dice = random.Random(groups)
    names = [None, "", "é", "z", *(f"g{i}" for i in range(groups))][:groups]
    rows = [(i, dice.choice(names[: 1 + i % groups]), dice.choice(["a", "B:-", None, ""]), dice.choice(["a", "B:-"])) for i in range(700)]
    rows += [(5, names[0], "again", "again")] * 2 + [(None, names[0], "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rank string").repartition(5)
    got = verify_rows(docs, ["doc_id", "source", "text"], {"text": F.col("rank")})
    assert sorted(map(tuple, got.collect()), key=str) == plain_proofs(rows)


def test_one_row_and_no_rows_have_manifests(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    (row,) = verify_rows(docs, ["text"]).collect()
    assert row["root"] == row["subroot"] == row["leaf"] == sha("1:x") and row["proof_sha256"] == sha() and row["verified"]
    assert verify_rows(docs.where("false"), ["text"]).collect() == []


def plain_passages(text, items):
    lower = lambda x: WORD.findall((x or "").encode().lower().decode())
    words, hit, found = lower(text), set(), set()
    for name, item in items:
        parts = lower(item)
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("item_bytes", [1 << 26, 200])
def test_passages_equal_a_plain_search(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(decontamination, "STRETCH", 7)
    dice = random.Random(5)
    words = ["the", "of", "Ünd", "x1", "9", "ab", "漢字"]
    say = lambda n: dice.choice([" ", "-", "\n"]).join(dice.choices(words, k=n))
    items = [(i, say(dice.randrange(8, 40))) for i in range(20)] + [(30, None), (31, " -- "), (32, "lone"), (33, "of of of the"), (3, say(12)), (None, say(15))]
    texts = [None, "", "...", "Lone", "a lone b", "of of of the", "x" * 9000]
    for _ in range(60):
        item = dice.choice(items)[1] or ""
        start = dice.randrange(len(item) + 1)
        texts.append(f"{say(dice.randrange(30))} {item[start : start + dice.randrange(20, 200)].upper()} {say(dice.randrange(30))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("clash")).repartition(3)
    got = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == {i: plain_passages(text, items) for i, text in enumerate(texts)}
    assert sum(row["n_hit"] for row in got.collect()) > 100


def test_an_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in benchmark_passages(docs, nothing).collect()] == [(1, 2, 0, [])]
    assert benchmark_passages(docs.where("false"), nothing).collect() == []


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def plain_variants(texts, shortest, least, times):
    every = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()) if len(w) >= shortest)
    n = {word: k for word, k in every.items() if k >= least}
    near = {word: [other for other in n if one_letter_apart(word, other)] for word in n}
    best = {word: min(near[word], key=lambda x: (-n[x], x), default=None) for word in n}
    form = {word: other if other and n[other] >= times * n[word] else None for word, other in best.items()}
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def test_variants_equal_those_of_all_pairs(spark):
    dice = random.Random(7)
    words = {"".join(dice.choice("aabcé") for _ in range(dice.randrange(4, 9))) for _ in range(120)}
    for word in list(words)[:60]:
        at = dice.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word + "a", "É" + word}
    texts = [None, "", "12 !", "x" * 3000 + " " + "x" * 3001]
    texts += [f"{word.upper()} " * dice.choice([1, 2, 3, 8, 30, 90, 900]) for word in sorted(words)]
    docs = spark.createDataFrame([(text,) for text in texts * 2], "text string").repartition(3)
    got = {tuple(row) for row in spelling_variants(docs, shortest=4, least=3, times=3).collect()}
    assert got == plain_variants(texts * 2, 4, 3, 3)
    assert any(row[1] and row[2] != row[1] for row in got)
    assert spelling_variants(docs.where("false")).collect() == []
