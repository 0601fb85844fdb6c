"""Repeat removal against counting every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from venuelens.llm import repeated_spans


def brute_force(rows, length):
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + length] for _, b in raw for k in range(len(b) - length + 1))
    out = []
    for doc_id, b in raw:
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [200, 40])
def test_removal_equals_counting_every_string(spark, length):
    rnd = random.Random(length)
    text = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (length - 1, length, length + 1, 3 * length)]
    rows = [(0, None), (1, ""), (2, "x" * (length + 30)), (3, text(length)), (None, passages[3]), (4, "ab" * length)]
    for i in range(60):  # made-up texts that share whole passages and parts of them
        cut = rnd.randrange(length)
        rows.append((10 + i // 2, text(rnd.randrange(300)) + rnd.choice(passages)[cut * (i % 3) // 2 :] + text(rnd.randrange(300))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(3)
    got = repeated_spans.remove_repeats(docs, length).collect()
    assert sorted(((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == brute_force(rows, length)
    assert repeated_spans.remove_repeats(docs.limit(0), length).count() == 0


def test_a_repeat_deep_inside_a_very_long_text(spark):
    # Made-up texts: a passage with a period of 13 bytes lies across byte 2**24 of one and stands alone in the other.
    passage = "abcdefghijklm" * 20
    before = "".join(random.Random(5).choices("nopqrstuvwxyz ", k=(1 << 24) - 100))
    docs = spark.createDataFrame([(1, before + passage + "."), (2, passage)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeated_spans.remove_repeats(docs).select("doc_id", "n_removed").collect()}
    assert got == {1: len(passage), 2: len(passage)}
