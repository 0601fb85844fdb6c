"""Held-out accuracy of language identification; token counts against a plain split."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from venuelens.llm import language_id, token_counts


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    known = [r for r in got if r.lang_pred != "und"]
    assert len(known) > 200 and np.mean([r.lang == r.lang_pred for r in known]) > 0.97
    assert np.mean([r.rejected for r in known]) < 0.02
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_and_filter(spark):
    # Made-up rows: without letters, empty, null, very long, with a clashing column name.
    texts = ["the cat and the dog", "der hund und die katze", None, "", "12 !?", "x", "die und der " * 20000, "é"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model = language_id.train(["the cat and a dog", "der hund und die katze"] * 40, ["en", "de"] * 40)
    got = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"] and got[6].lang_pred == "de"
    left = language_id.drop_rejected(docs, model)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, r in got.items() if not r.rejected)
    assert language_id.predict_languages(docs.limit(0), model).count() == 0
    empty = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, empty).collect()} == {"und"}


def test_training_reads_past_a_shared_header(spark):
    # Made-up rows: every text opens with the same long English header.
    header = "this page is part of the public archive " * 60
    rows = [(f"{header} {body * 60} {i}", lang) for i in range(60) for body, lang in [("der hund und die katze ", "de"), ("le chien et le chat ", "fr")]]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "die katze und der hund"), (2, "le chat et le chien")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()} == {1: "de", 2: "fr"}


def test_languages_of_copied_texts_are_learned(spark):
    # Made-up rows: each language is one text, copied a hundred times.
    rows = [(f"{name} " * 5, name) for name in ("aaa", "bbb", "ccc", "ddd", "eee", "fff") for _ in range(100)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=60)
    assert model.languages == ["aaa", "bbb", "ccc", "ddd", "eee", "fff"]


@pytest.mark.parametrize("seed", range(3))
def test_counts_equal_a_split_at_end_ids(spark, seed):
    rnd = random.Random(seed)
    blocks, want = [], []
    for file in range(4):
        ids = [rnd.choice([9, 1, 2, 3]) for _ in range(rnd.randrange(60))]
        start = number = 0
        for k, i in enumerate(ids, 1):
            if i == 9 or k == len(ids):
                want.append((file, number, start, k - start, i == 9))
                start, number = k, number + 1
        cuts = sorted(rnd.choices(range(len(ids) + 1), k=5))
        for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ids)])):
            blocks.append((file, n, np.array(ids[a:b], dtype="<u4").tobytes() if b > a else None))
    frame = spark.createDataFrame(blocks, "file long, block long, ids binary").repartition(3)
    got = token_counts.count_tokens(frame, 9).orderBy("file", F.col("number")).collect()
    assert [tuple(r) for r in got] == want
    assert token_counts.count_tokens(frame.limit(0), 9).count() == 0
