"""Exact dedup and sharding against plain Python over small and odd tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from venuelens.llm import exact_dedup, sharding

SCHEMA = "doc_id long, text string, part int, edge string"
# Made-up rows: nulls, repeats and columns whose names clash with those of the operators.
ODD = [
    (1, "a", 1, "x"), (2, "a", 2, None), (2, "a", 2, None), (3, None, 3, "y"), (4, "", None, "y"), (5, "ä" * 9000, 1, "z"),
    (6, "A", 1, "z"), (None, "a", 1, "z"), (None, "only", 1, "z"), (7, "a ", 1, "z"), (5, "b", 1, "z"), (8, "b", 1, "q"),
]


def expected_groups(rows, pick):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = pick(known) if known else None
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, sha) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("partitions", [1, 7])
def test_groups_of_odd_rows(spark, keep, pick, partitions):
    docs = spark.createDataFrame(ODD * 3 + [(100 + i, "hot", 0, "") for i in range(60)], SCHEMA).repartition(partitions)
    rows = [tuple(r) for r in docs.collect()]
    got = exact_dedup.group_equal_texts(docs, keep).collect()
    assert sorted(map(tuple, got), key=str) == expected_groups(rows, pick)


def test_dropping_keeps_one_row_per_text_and_all_columns(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    left = exact_dedup.drop_equal_texts(docs)
    assert left.columns == docs.columns
    got = sorted(((r.doc_id, r.text or "") for r in left.collect()), key=str)
    assert got == sorted([(1, "a"), (3, ""), (5, "ä" * 9000), (6, "A"), (None, "only"), (7, "a "), (5, "b")], key=str)
    assert exact_dedup.drop_equal_texts(docs.limit(0)).count() == 0


def check_shards(rows, got, shards):
    assert sorted(str((r.doc_id, r.text_crc32)) for r in got) == sorted(
        str((r[0], zlib.crc32((r[1] or "").encode()))) for r in rows
    )
    slots, load, homes = defaultdict(list), [0] * shards, defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    return load


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    check_shards([tuple(r) for r in docs.collect()], sharding.shard_by_bytes(docs, 4).collect(), 4)
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_shards_stay_even_beside_a_large_group(spark):
    rows = [(i, f"text {i} " * (1 + i % 9), 0, "") for i in range(4000)] + [(9000 + i, "copy " * 30, 0, "") for i in range(900)]
    load = check_shards(rows, sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 8).collect(), 8)
    hot = max(load)
    assert hot == 900 * 151  # the group of copies is larger than an even share and fills one shard
    rest = sorted(load)[:-1]
    assert max(rest) < 1.02 * min(rest)
