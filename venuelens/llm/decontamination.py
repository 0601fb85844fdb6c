"""Benchmark passages in documents, found with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A window is
contained in a document only if all of its shingles are, so joining on its
rarest shingle misses nothing: that shingle is the window's necessary prefix in
an order by rarity over all documents.  Position and length bounds then leave
one possible place for the window per match, and the words there are compared
in full.

The benchmark is a stated query set.  It is taken in blocks of bounded size,
and each block is broadcast against all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import ALPHANUMERIC, LOWER, Block, Words, find_words, shingle_hashes, text_blocks
from .staging import with_row_numbers, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bytes of benchmark text in one broadcast block.
BLOCK_TEXT = 8 << 20

HITS_SCHEMA = "doc_id long, n_words long, starts array<int>, ends array<int>, items array<string>"
NUMBERED_HITS_SCHEMA = f"row long, {HITS_SCHEMA}"


class WindowIndex:
    """Distinct windows of some benchmark items, with their words, items and shingles."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        found: dict[bytes, set[str]] = defaultdict(set)
        for name, text in items:
            raw = LOWER[np.frombuffer(text.encode(), dtype=np.uint8)]
            whole = Block(0, 1, raw, np.array([0, len(raw)]))
            words = find_words(whole, ALPHANUMERIC)
            parts = [raw[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
            for at in range(max(1, len(parts) - window + 1) if parts else 0):
                found[b" ".join(parts[at : at + window])].add(name)
        self.texts = sorted(found)
        self.items = [sorted(found[t]) for t in self.texts]
        self.lengths = np.array([t.count(b" ") + 1 for t in self.texts], dtype=np.int64)
        self.shingles = []
        for text, length in zip(self.texts, self.lengths):
            raw = np.frombuffer(text, dtype=np.uint8)
            words = find_words(Block(0, 1, raw, np.array([0, len(raw)])), ALPHANUMERIC)
            self.shingles.append(shingle_hashes(words.hashes, min(SHINGLE_WORDS, int(length))))

    def vocabulary(self) -> dict[int, np.ndarray]:
        """The distinct shingles of the windows, by their number of words."""
        out = {}
        for size in range(1, SHINGLE_WORDS + 1):
            own = [s for s, n in zip(self.shingles, self.lengths) if min(SHINGLE_WORDS, n) == size]
            if own:
                out[size] = np.unique(np.concatenate(own))
        return out

    def join_on_rarest(self, counts: dict[int, int]) -> None:
        """Keep each window's rarest shingle as the one to join on, with its place in the window."""
        self.joins = {}
        rarest = [min((counts.get(int(h), 0), int(h), k) for k, h in enumerate(s)) for s in self.shingles]
        for size in self.vocabulary():
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
            keys = np.array([rarest[w][1] for w in own], dtype=np.uint64)
            order = np.argsort(keys, kind="stable")
            places = np.array([rarest[w][2] for w in own], dtype=np.int64)
            self.joins[size] = (keys[order], own[order], places[order])
        del self.shingles


def _members(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of ``values`` that occur in sorted ``keys``; a bit table rules most of them out."""
    table = np.zeros(1 << 20, dtype=bool)
    table[(keys & np.uint64(0xFFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(values & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(keys, values[maybe]), len(keys) - 1)
    return maybe[keys[place] == values[maybe]]


def _count_shingles(vocabulary: dict[int, np.ndarray]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in vocabulary.items()}
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words = find_words(block, ALPHANUMERIC).hashes
                for size, keys in vocabulary.items():
                    here = shingle_hashes(words, size)
                    at = np.searchsorted(keys, here[_members(here, keys)])
                    totals[size] += np.bincount(at, minlength=len(keys))
        for size, keys in vocabulary.items():
            yield pa.record_batch({"shingle": keys.view(np.int64), "n": totals[size]})

    return count


def _occurrences(index: WindowIndex, block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and numbers of all windows that occur in a block."""
    at, which = [], []
    document = np.repeat(np.arange(len(words.counts)), words.counts)
    for size, (keys, windows, places) in index.joins.items():
        shingles = shingle_hashes(words.hashes, size)
        hits = _members(shingles, keys)
        low = np.searchsorted(keys, shingles[hits], side="left")
        many = np.searchsorted(keys, shingles[hits], side="right") - low
        pick = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        start = np.repeat(hits, many) - places[pick]
        document_of = document[np.repeat(hits, many)]
        fits = (start >= words.first[document_of]) & (
            start + index.lengths[windows[pick]] <= words.first[document_of + 1]
        )
        at.append(start[fits])
        which.append(windows[pick][fits])
    at, which = np.concatenate([*at, []]).astype(np.int64), np.concatenate([*which, []]).astype(np.int64)
    lower = LOWER[block.data]

    def same(start: int, window: int) -> bool:
        stop = start + index.lengths[window]
        spans = zip(words.starts[start:stop], words.ends[start:stop])
        return b" ".join(lower[a:b].tobytes() for a, b in spans) == index.texts[window]

    exact = np.fromiter((same(a, w) for a, w in zip(at, which)), dtype=bool, count=len(at))
    return at[exact], which[exact]


def _find_hits(broadcast):
    """Hits in the last column of each batch; the columns before it are kept."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast.value
        for batch in batches:
            *kept, text = batch.schema.names
            for block in text_blocks(batch.column(text)):
                words = find_words(block, ALPHANUMERIC)
                at, which = _occurrences(index, block, words)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + index.lengths[which], -1)
                hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
                fresh = np.zeros(len(hit) + 1, dtype=bool)
                fresh[words.first + 1] = True  # a run of hit words ends with its document
                starts = np.flatnonzero(hit[1:] & (~hit[:-1] | fresh[1 : len(hit)]))
                ends = np.flatnonzero(hit[:-1] & (~hit[1:] | fresh[1 : len(hit)]))
                items: dict[int, set[str]] = defaultdict(set)
                owner = np.searchsorted(words.first, at, side="right") - 1
                for row, window in set(zip(owner.tolist(), which.tolist())):
                    items[row].update(index.items[window])
                cut = np.searchsorted(starts, words.first).astype(np.int32)
                base = np.repeat(words.first[:-1], np.diff(cut))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(cut), pa.array(values, pa.int32()))
                yield pa.record_batch(
                    {
                        **{name: batch.column(name)[block.first : block.last] for name in kept},
                        "n_words": words.counts,
                        "starts": lists((starts - base).astype(np.int32)),
                        "ends": lists((ends - base).astype(np.int32)),
                        "items": pa.array(
                            [sorted(items.get(r, ())) for r in range(len(words.counts))], pa.list_(pa.string())
                        ),
                    }
                )

    return find


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of at most BLOCK_TEXT bytes, or of one item."""
    block, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null")
    for name, text in rows.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text) > BLOCK_TEXT:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of words in ``docs`` that ``benchmark`` windows cover.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, compared without regard to the case of A-Z.  An item shorter
    than a window is one window.

    Returns one row per document row: doc_id, n_words, starts and ends (word
    positions of the runs, which neither overlap nor touch within one block of
    the benchmark) and the sorted item ids.  Null texts have no words; items
    without an id or text are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = _benchmark_blocks(benchmark)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return rows.mapInArrow(_find_hits(_shared_index(rows, first, window)), HITS_SCHEMA)
    # Ids can be null or repeated, so the hits of a row are brought together by a number that is stored with it.
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-texts")
    parts = []
    for items in chain([first, second], blocks):
        hits = rows.mapInArrow(_find_hits(_shared_index(rows, items, window)), NUMBERED_HITS_SCHEMA)
        parts.append(written(hits, "benchmark-hits"))
    return _merged(parts)


def _shared_index(rows: DataFrame, items: list[tuple[str, str]], window: int) -> Broadcast[WindowIndex]:
    """The windows of some items, ready to be joined on the shingle that is rarest in ``rows``."""
    index = WindowIndex(items, window)
    counted = rows.select("text").mapInArrow(_count_shingles(index.vocabulary()), "shingle long, n long")
    counts = {r.shingle & (1 << 64) - 1: r.n for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}
    index.join_on_rarest(counts)
    return rows.sparkSession.sparkContext.broadcast(index)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """Join up the hits that several benchmark blocks found in the same row."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    merged = rows.groupBy("row", "doc_id", "n_words").agg(
        F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    covered = F.array_sort(
        F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["starts"], r["ends"] - 1))))
    )
    merged = merged.withColumn("words", covered)
    starts = F.filter("words", lambda w: ~F.array_contains("words", w - 1))
    ends = F.transform(F.filter("words", lambda w: ~F.array_contains("words", w + 1)), lambda w: w + 1)
    return merged.select("doc_id", "n_words", starts.alias("starts"), ends.alias("ends"), "items")


def hit_words() -> Column:
    """Number of words that the runs of a row of ``benchmark_hits`` cover."""
    sizes = F.zip_with("starts", "ends", lambda a, b: (b - a).cast("long"))
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark window; other rows with the same id stay."""
    numbered, row = with_row_numbers(docs)
    hits = benchmark_hits(numbered.select(F.col(row).alias("doc_id"), "text"), benchmark, window)
    bad = hits.where(F.size("items") > 0).select(F.col("doc_id").alias(row))
    return numbered.join(bad, row, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of benchmark words and the digest of the items found in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    hits = benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
