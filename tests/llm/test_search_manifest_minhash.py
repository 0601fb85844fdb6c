"""Lexical search, hash trees and min-max hashing against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.llm.test_near_dedup import brute_force
from venuelens.llm import lexical_search, manifest, minhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top):
    held = [(d, Counter(terms(text))) for d, text in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    count, length = len(held), sum(n for _, _, n in held)
    out = []
    for item, text in queries:
        scores = []
        for d, c, n in held:
            m, score = 50 + 50 * n * count // length, 0
            for t in set(terms(text)) & set(c):
                df = sum(t in other for _, other, _ in held)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("share,block", [(2, 1 << 20), (32, 300), (10**9, 60)])
def test_search_equals_scoring_every_document(spark, monkeypatch, share, block):
    monkeypatch.setattr(lexical_search, "LONG_SHARE", share)
    monkeypatch.setattr(lexical_search, "BLOCK_TEXT", block)
    rnd = random.Random(share)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, [1 / (i + 1) for i in range(60)], k=rnd.randrange(40))) for _ in range(300)]
    docs = [(None if i % 50 == 7 else i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "W1-Ünï w1"), (902, "w1")]
    queries = [("a", "w1 w50 W50"), ("b", " ".join(words)), ("c", None), (None, "ünï"), ("d", "..."), ("a", "w3 w40 w59"), ("e", "w0 unknown")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(4)
    got = lexical_search.search_documents(frame, spark.createDataFrame(queries, "item_id string, text string"), top=7)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, queries, 7)


def test_search_of_nothing(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert lexical_search.search_documents(none, some).count() == 0
    assert lexical_search.search_documents(some.select(F.lit(1).alias("doc_id"), "text"), some.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fan_out):
    """Root and, per leaf, the siblings before and after it on each level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i - i % fan_out
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + fan_out])))
        nodes = [digest(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
        at = [i // fan_out for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_a_plain_tree(spark, fan_out):
    rows = [(i, None if i % 3 else "s", lang, i % 5 or None, "é" * i) for i, lang in enumerate([None] * 5 + ["en"] * 12 + ["de"] + ["é", ""] * 2)]
    rows += [(None, "s", "en", 1, None), (3, "s", "en", 1, ""), (3, "s", "en", 1, "")]
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    docs = spark.createDataFrame(rows, schema).withColumn("slot", F.lit("x")).repartition(4)

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append((row[0], leaf(row)))
    langs = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    below = {lang: plain_tree([x for _, x in trees[lang]], fan_out) for lang in langs}
    root, above = plain_tree([below[lang][0] for lang in langs], fan_out)
    want = []
    for lang, top in zip(langs, above):
        for (doc_id, own), path in zip(trees[lang], below[lang][1]):
            want.append((doc_id, "x", own, below[lang][0], root, digest(*(b + a for b, a in path + top)), root))
    found = manifest.build_manifest(docs, fan_out=fan_out, keep=["slot"])
    found = found.select("doc_id", "slot", "leaf", "subroot", "root", manifest.path_digest(), manifest.fold("leaf"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = manifest.build_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.build_manifest(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_min_max_groups_equal_all_pairs(spark, size):
    rnd = random.Random(size)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (None, "A b"), (3, "a B"), (4, "a b c"), (5, "a b c"), (5, "a b c"), (None, "zz"), (None, "yy")]
    for n in (1, 4, 12, 40, 150, 600):  # made-up texts with copies that differ by more and more words
        text = [rnd.choice(words) for _ in range(n)]
        for edits in range(12):
            copy = list(text)
            for _ in range(rnd.randrange(edits + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append((len(rows) + rnd.randrange(1000) * 1000, " ".join(copy + rnd.choices(words, k=rnd.randrange(1 + edits // 3)))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int").repartition(3)
    got = minhash.similar_documents(docs, size).collect()
    want = brute_force(rows, size, 80)
    assert sorted((tuple(r)[:3] for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.similar_documents(docs.limit(0)).count() == 0


def test_documents_have_the_groups_of_all_pairs(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], 2, 80)
    got = minhash.near_copies(spark, f"{data_root()}/sf0.001").select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == want
