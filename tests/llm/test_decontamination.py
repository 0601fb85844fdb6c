"""Benchmark hits against a search of every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from venuelens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for name, item in items:
            parts = words_of(item)
            size = min(window, len(parts))
            wanted = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in wanted:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up_rows():
    rnd = random.Random(5)
    vocabulary = ["a", "b", "c", "Dä", "É", "x1"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 3, 9, 10, 11, 14, 30, 30])] + [(90, None), (91, "!!"), (None, "a b")]
    items.append((92, items[7][1]))
    docs = [(i, text(rnd.randrange(40))) for i in range(60)]
    docs += [(100 + i, f"{text(3)} {item[1]} {text(i)}".upper()) for i, item in enumerate(items[3:9])]
    return docs + [(200, None), (201, ""), (None, items[8][1]), (5, "again"), (5, "again")], items


@pytest.mark.parametrize("block", [dc.BLOCK_TEXT, 40])
def test_hits_equal_a_search_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_TEXT", block)
    docs, items = made_up_rows()
    docs += [(None, items[7][1]), (5, "a")]  # as many words as other rows with these ids, but other hits
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    hits = dc.benchmark_hits(frame, bench).withColumn("n_hit", dc.hit_words())
    got = sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in hits.collect()), key=str)
    assert got == brute_force(docs, [i for i in items if i[0] is not None])


def test_empty_tables_and_filter(spark):
    docs = spark.createDataFrame([(1, "one two", "k"), (2, "three", "k"), (3, None, None)], "doc_id long, text string, _x string")
    bench = spark.createDataFrame([(7, "Two")], "item_id long, text string")
    left = dc.drop_contaminated(docs, bench)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert dc.drop_contaminated(docs, bench.limit(0)).count() == 3
    assert dc.benchmark_hits(docs.limit(0), bench).count() == 0
