"""Lattice scores against listing every segmentation; base scores against plain counts; the pipeline end to end."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from venuelens.llm import lm_scoring


def all_segmentations(text, weights):
    if not text:
        return 1.0
    return sum(math.exp(weights[text[:k]]) * all_segmentations(text[k:], weights) for k in range(1, len(text) + 1) if text[:k] in weights)


def test_lattice_sums_every_segmentation():
    weights = {p: math.log(w) for p, w in {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.2, "▁a": 0.1, "aba": 0.05, "<0xC3>": 0.01, "<0xA9>": 0.02}.items()}
    lattice = lm_scoring.Lattice(weights)
    for word in ("a", "ab", "abab", "abaabab"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(all_segmentations("▁" + word, weights))
    assert math.exp(lattice.log_probability("é")) == pytest.approx(0.1 * 0.01 * 0.02)


def test_scores(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").select("doc_id", "text", F.lit(1).alias("hash"))
    odd = spark.createDataFrame([(None, "the of", 1), (900, None, 1), (901, "", 1), (7, "x" * 3000, 1), (7, "Ünseen wörd", 1)], docs.schema)
    docs = docs.unionByName(odd)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 1e-3)
    held_out = F.coalesce(F.col("doc_id") % 10 == 7, F.lit(False))
    got = lm_scoring.score_documents(docs, held_out).collect()
    bags = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None]) for r in docs.collect()]
    counts = Counter(w for i, bag in bags if i is None or i % 10 != 7 for w in bag)
    total = sum(counts.values())
    want = [
        (str(i), len(b), sum(counts[w] > 0 for w in b), sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in b))
        for i, b in bags
    ]
    rows = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in got)
    assert [r[:3] for r in rows] == [w[:3] for w in sorted(want)]
    assert np.allclose([r[3] for r in rows], [w[3] for w in sorted(want)])
    assert {r.train_tokens for r in got} == {total}
    assert all(-math.inf < r.score < 0 for r in got)
    known, made_up = (next(r.score / r.n_tokens for r in got if r.doc_id == i and r.n_tokens == 3) for i in (None, 7))
    assert known > made_up  # frequent words are more probable than words that only spelling explains
    assert lm_scoring.score_documents(docs.limit(0), held_out).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    folder = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= left
            left = docs.count()
    assert docs.where("start = 0").count() == left
