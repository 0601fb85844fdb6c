"""Near duplicates against a comparison of every pair."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import data_root
from venuelens.llm import near_dedup
from venuelens.llm.blocks import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            groups[find(i)] = min(groups.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), groups.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("size,percent,blocks", [(3, 90, 1500), (5, 80, 1500), (1, 50, 4)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", blocks)
    rnd = random.Random(size)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (None, "A b"), (3, "a B"), (4, "a b c"), (5, "a b c"), (5, "a b c"), (None, "zz")]
    for n in (1, 4, 12, 40, 150, 600):  # made-up texts with copies that differ by more and more words
        text = [rnd.choice(words) for _ in range(n)]
        for edits in range(12):
            copy = list(text)
            for _ in range(rnd.randrange(edits + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append((len(rows) + rnd.randrange(1000) * 1000, " ".join(copy + rnd.choices(words, k=rnd.randrange(1 + edits // 3)))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int").repartition(3)
    got = near_dedup.near_duplicates(docs, size, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, size, percent)


@pytest.mark.parametrize("smaller,larger", [(1080, 1090), (1200, 1210)])
def test_links_cross_a_size_class_between_blocks(spark, monkeypatch, smaller, larger):
    monkeypatch.setattr(near_dedup, "text_blocks", lambda column: text_blocks(column, 1))  # each text is a block of its own
    # Made-up texts of distinct words: the second has one word in thirty replaced, and more words at its end.
    text = [f"w{i}" for i in range(larger)]
    copy = [f"x{i}" if i % 30 == 0 else word for i, word in enumerate(text)]
    docs = spark.createDataFrame([(1, " ".join(text[:smaller])), (2, " ".join(copy))], "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, shingle_words=1, percent=90).collect()
    assert sorted(map(tuple, got)) == [(1, smaller, 1), (2, larger, 1)]


def test_one_row_stays_whatever_the_ids(spark):
    # Made-up rows: copies with null, repeated and distinct ids.
    rows = [(None, "a b c"), (None, "a b c"), (4, "d e f"), (4, "d e f"), (None, "g h"), (9, "g h"), (7, "g h"), (4, "i"), (None, ""), (None, None)]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(None, "a b c"), (4, "d e f"), (7, "g h"), (4, "i"), (None, ""), (None, None)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def test_documents_and_filter(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = brute_force(rows, 5, 80)
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, _, c in want})
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
