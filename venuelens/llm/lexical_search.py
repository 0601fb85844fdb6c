"""Ranked lexical search: the best documents for each query, by weighted term frequencies.

Every task scores its documents block by block and keeps the best ones of each
query, whose lowest score is the bar for later blocks.  In a block, the postings
of a query's rare terms are summed first, term by term.  The sums then act as one
more list, with known bounds, while the long lists of frequent terms are gone
through document by document: only documents that can still reach the bar are
looked up in them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .blocks import ALPHANUMERIC, Block, find_words, text_blocks
from .staging import written

TOP = 50
#: Queries are searched together in blocks of at most this many bytes of text.
BLOCK_TEXT = 4 << 20
#: A term that more than one in so many documents hold has a long list.
LONG_SHARE = 32
#: Numbers under which tasks report how many documents and terms they saw.
_DOCUMENTS, _TERMS = -1, -2
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Distinct terms of some queries, each query's term numbers, and the terms' weights in the collection."""

    terms: np.ndarray
    wanted: list[np.ndarray]
    weights: np.ndarray | None = None
    long: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Queries":
        found = []
        for block in text_blocks(pa.array(texts, pa.large_string())):
            words = find_words(block, ALPHANUMERIC)
            found += np.split(words.hashes, words.first[1:-1])
        terms = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        return cls(terms, [np.unique(np.searchsorted(terms, own)) for own in found])

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the weights from how many documents hold each term."""
        self.documents, self.length = counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0)
        held = [counts.get(k, 0) for k in range(len(self.terms))]
        weights = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in held]
        self.weights = np.array(weights, dtype=np.int64)
        self.long = np.array(held, dtype=np.int64) * LONG_SHARE > self.documents


@dataclass
class Postings:
    """Documents that hold the queries' terms: term by term, with ascending document numbers."""

    first: np.ndarray
    document: np.ndarray
    times: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: Block, terms: np.ndarray) -> "Postings":
        words = find_words(block, ALPHANUMERIC)
        count = len(words.counts)
        place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
        known = terms[place] == words.hashes if len(terms) else np.zeros(len(place), dtype=bool)
        owner = np.repeat(np.arange(count), words.counts)
        pairs, times = np.unique(place[known] * count + owner[known], return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(terms) + 1) * count)
        return cls(first, pairs % max(count, 1), times, words.counts)


def _count_terms(shared: Broadcast[Queries]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        held, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                postings = Postings.of(block, terms)
                held += np.diff(postings.first)
                documents += int((postings.lengths > 0).sum())
                length += int(postings.lengths.sum())
        used = np.flatnonzero(held)
        yield pa.record_batch({"term": np.append(used, [_DOCUMENTS, _TERMS]), "n": np.append(held[used], [documents, length])})

    return count


def _add_long_lists(
    found: np.ndarray, sums: np.ndarray, lists: list[tuple[int, np.ndarray, np.ndarray]], bar: int
) -> tuple[np.ndarray, np.ndarray]:
    """Complete the scores of the documents that can reach ``bar``; the others are left out.

    ``found`` and ``sums`` are documents and their scores so far; ``lists`` are
    (highest score, documents, scores) of the long lists.
    """
    lists = sorted(lists, key=lambda entry: -entry[0])
    left = sum(bound for bound, _, _ in lists)
    while lists and left >= max(bar, 1):  # a document in none of the lists before may reach the bar
        bound, document, score = lists.pop(0)
        both = np.union1d(found, document)
        total = np.zeros(len(both), dtype=np.int64)
        total[np.searchsorted(both, found)] += sums
        total[np.searchsorted(both, document)] += score
        found, sums, left = both, total, left - bound
    for bound, document, score in lists:
        able = sums + left >= bar
        found, sums = found[able], sums[able]
        place = np.minimum(np.searchsorted(document, found), len(document) - 1)
        sums, left = sums + np.where(document[place] == found, score[place], 0), left - bound
    return found, sums


class _Best:
    """The best documents of one query so far, highest score first, equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.top else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= max(self.bar, 1)
        scores, ids = np.concatenate([self.scores, scores[keep]]), np.concatenate([self.ids, ids[keep]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(block: Block, ids: np.ndarray, queries: Queries, best: list[_Best]) -> None:
    postings = Postings.of(block, queries.terms)
    size = 50 + 50 * postings.lengths * queries.documents // max(queries.length, 1)
    per_term = np.diff(postings.first)
    score = 1_000_000_000 * postings.times // (1000 * postings.times + 20 * size[postings.document])
    score *= np.repeat(queries.weights, per_term)
    bounds = np.zeros(len(per_term), dtype=np.int64)
    if len(score):
        bounds[per_term > 0] = np.maximum.reduceat(score, postings.first[:-1][per_term > 0])
    for wanted, own in zip(queries.wanted, best):
        wanted = wanted[per_term[wanted] > 0]
        if not len(wanted) or bounds[wanted].sum() < own.bar:
            continue
        short, lists = [], []
        for term in wanted:
            part = slice(postings.first[term], postings.first[term + 1])
            if queries.long[term]:
                lists.append((int(bounds[term]), postings.document[part], score[part]))
            else:
                short.append(part)
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if short:
            found, place = np.unique(np.concatenate([postings.document[p] for p in short]), return_inverse=True)
            sums = np.zeros(len(found), dtype=np.int64)
            np.add.at(sums, place, np.concatenate([score[p] for p in short]))
        found, sums = _add_long_lists(found, sums, lists, own.bar)
        own.add(sums, ids[found])


def _search(shared: Broadcast[Queries], top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [_Best(top) for _ in queries.wanted]
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for block in text_blocks(batch.column(1)):
                _search_block(block, ids[block.first : block.last], queries, best)
        found = np.concatenate([own.ids for own in best])
        number = np.repeat(np.arange(len(best), dtype=np.int32), [len(own.ids) for own in best])
        scores = np.concatenate([own.scores for own in best])
        yield pa.record_batch({"query": number, "doc_id": pa.array(found, mask=found == _NO_ID), "score": scores})

    return search


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(item_id, text) rows in blocks of at most BLOCK_TEXT bytes, or of one row."""
    block, size = [], 0
    for row in queries.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > BLOCK_TEXT:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row.text)
    if block:
        yield block


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each row of ``queries`` (item_id, text).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    compared without regard to the case of A-Z.  A term counts once per query,
    more for rare terms, and the more often a document has it for its length.
    All scores are whole numbers, so they do not depend on the order of addition.

    Returns item_id, rank, doc_id and score.  Documents without any term of the
    query are left out.  Equal scores go by ascending doc_id, documents without an
    id last.  Queries without terms have no rows; those with the same item_id are
    answered one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = queries.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in _query_blocks(queries):
        index = Queries.of([text for _, text in block])
        shared = spark.sparkContext.broadcast(index)
        counts = rows.select("text").mapInArrow(_count_terms(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        index.weigh({r.term: r.n for r in counts.collect()})
        found = rows.mapInArrow(_search(spark.sparkContext.broadcast(index), top), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "search-results")
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"query int, item_id {kind}")
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
