"""Packing against placing pieces one by one; the token store as an exact round trip."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from venuelens.llm import packing, token_store, tokens

ENCODER = tokens.Encoder(tokens.vocabulary_path())
# Made-up rows: nulls, repeats, a very long text and columns whose names clash with those of the operators.
ROWS = [
    (3, None, 1), (1, "The cat sat.", 2), (1, "The cat sat.", 2), (None, "no id", None), (2, "", 0), (9, "ab c! " * 4000, 1),
    (7, "<|endoftext|> it's", 5),
]
SCHEMA = "doc_id long, text string, part int"


def ids_of(row, end):
    return [*ENCODER.encode(row.text or ""), end]


def one_by_one(lengths, size):
    """Room left in each window when pieces are placed best-fit decreasing, one at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        room = min(fits) if fits else size
        if fits:
            rooms.remove(room)
        rooms.append(room - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_placing_one_by_one(seed):
    rnd = random.Random(seed)
    size = rnd.choice([1, 7, 16, 100])
    lengths = [rnd.randint(1, rnd.choice([size, max(1, size // 3)])) for _ in range(rnd.randrange(200))]
    counts = defaultdict(int)
    for n in lengths:
        counts[n] += 1
    plan, filled = packing.plan_packing(counts, size), defaultdict(list)
    for length, count in counts.items():
        rows = plan[plan[:, 0] == length]
        for rank in range(count):
            row = rows[np.searchsorted(rows[:, 1], rank, side="right") - 1]
            sequence, nth = divmod(rank - row[1], row[4])
            filled[row[2] + sequence].append((row[3] + nth * length, length))
    for spans in filled.values():
        ends = [0] + [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= size
    assert sorted(size - sum(n for _, n in s) for s in filled.values()) == one_by_one(lengths, size)
    assert sorted(filled) == list(range(len(filled)))


@pytest.mark.parametrize("run", [packing.RUN_PIECES, 3])
def test_every_token_is_packed_once(spark, monkeypatch, run):
    monkeypatch.setattr(packing, "RUN_PIECES", run)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = packing.pack_documents(docs, size=64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length
        parts[(r.doc_id, r.doc_tokens)].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = sorted(str(ids_of(r, 2)) for r in docs.dropDuplicates().collect())
    joined = []
    for (doc_id, n), pieces in parts.items():
        pieces = list(heapq.merge(sorted(pieces)))
        joined.append(str([i for at, (s, ids) in enumerate(pieces) if (s, ids) not in pieces[:at] for i in ids]))
    assert sorted(joined) == want
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 1, 2, 4, 8, 16, 32, 64], list(range(1, 300))])
def test_codes_are_complete_and_limited(counts):
    lengths = token_store.code_lengths(np.array(counts), 9)
    assert lengths.max() <= 9
    assert len(counts) == 1 or sum(2.0**-lengths) == 1
    free = token_store.code_lengths(np.array(counts), 40)
    heap = sorted(counts)
    cost = 0
    while len(heap) > 1:  # the cost of an unlimited Huffman code
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        cost += a + b
        heapq.heappush(heap, a + b)
    assert len(counts) == 1 or (free * np.array(counts)).sum() == cost


def test_store_round_trip(spark, scratch):
    for name, docs in (("rows", spark.createDataFrame(ROWS, SCHEMA).repartition(3)), ("none", spark.createDataFrame([], SCHEMA))):
        token_store.write_token_store(docs, f"{scratch}/{name}")
        got = token_store.read_token_store(spark, f"{scratch}/{name}").orderBy("start").collect()
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i or 0))
        assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
        want = sorted((str(r.doc_id), ids_of(r, 1)) for r in docs.collect())
        assert sorted((str(r.doc_id), np.frombuffer(r.ids, dtype="<u4").tolist()) for r in got) == want
