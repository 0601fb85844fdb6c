"""Document probabilities under a subword lattice model.

A word is written as one known word or as any sequence of pieces from an
existing subword vocabulary; its probability is the sum over all these
segmentations, found with a forward recursion in log space.  Pieces never cross
words, so the marginal probability of a document is the product over its words
and its end, and each distinct word is scored once for the whole corpus.

Word counts and the weights of the pieces come from all training documents.
Word scores return to the documents in two ways: words that make up at least
one millionth of all tokens, of which there can be a million at most, are
broadcast, and all others are joined by a shuffle in which no key is frequent.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import LOWER, NOT_SPACE, find_words, text_blocks
from .staging import written

PIECES = "piece_bpe_32k.model"
FREQUENT = 1e-6
SMOOTHING = 0.1
MARK = "▁"


@functools.lru_cache(maxsize=1)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


class Lattice:
    """All segmentations of a word into weighted pieces; bytes stand in for characters without a piece."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.longest = max(map(len, weights), default=1)

    def _bytes(self, character: str) -> float:
        return sum(self.weights.get(f"<0x{b:02X}>", -20.0) for b in character.encode())

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all segmentations."""
        text = MARK + word
        reached = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - self.longest), end):
                weight = self.weights.get(text[start:end])
                if weight is not None:
                    paths.append(reached[start] + weight)
            if self.weights.get(text[end - 1]) is None:
                paths.append(reached[end - 1] + self._bytes(text[end - 1]))
            top = max(paths)
            reached.append(top + math.log(sum(math.exp(p - top) for p in paths)) if len(paths) > 1 else top)
        return reached[-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block with their count in training texts, which may be 0."""
    for batch in batches:
        training = batch.column(0).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(1)):
            words = find_words(block, NOT_SPACE)
            _, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
            used = np.repeat(training[block.first : block.last], words.counts)
            lower = LOWER[block.data]
            names = [lower[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])]
            count = np.bincount(at[used], minlength=len(first))
            yield pa.record_batch(
                {"word": pa.array(names, pa.binary()).cast(pa.string()), "hash": words.hashes[first].view(np.int64), "n": count}
            )


def _count_pieces(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = _processor(path), Counter()
        for batch in batches:
            for pieces in model.encode(batch.column(0).to_pylist(), out_type=str, num_threads=1):
                total.update(pieces)
        yield pa.record_batch(
            {"piece": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())}
        )

    return count


def piece_weights(words: DataFrame, path: str) -> dict[str, float]:
    """Log probabilities of the vocabulary's pieces, from their use in the distinct ``words``."""
    counted = words.mapInArrow(_count_pieces(path), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    used = {r.piece: r.n for r in counted.collect()}  # bounded by the vocabulary and its characters
    model = _processor(path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size()) if not model.is_control(k) and not model.is_unknown(k)]
    total = sum(used.get(p, 0) for p in names) + SMOOTHING * len(names)
    return {p: math.log((used.get(p, 0) + SMOOTHING) / total) for p in names}


def _score_texts(frequent):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, base, model = frequent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words = find_words(block, NOT_SPACE)
                at = np.minimum(np.searchsorted(keys, words.hashes), len(keys) - 1)
                here = keys[at] == words.hashes
                texts = block.last - block.first

                def total(values: np.ndarray) -> np.ndarray:
                    owner = np.repeat(np.arange(texts), words.counts)
                    sums = np.bincount(owner, weights=np.where(here, values[at], 0), minlength=texts)
                    return sums.astype(np.float64)  # whole numbers if there are no words

                rare = np.concatenate([[0], np.cumsum(~here)])[words.first].astype(np.int32)
                yield pa.record_batch(
                    {
                        "row": np.arange(row, row + texts),
                        "doc_id": batch.column(0)[block.first : block.last],
                        "held_out": batch.column(1)[block.first : block.last],
                        "n_tokens": words.counts + 1,
                        "n_known": total(known).astype(np.int64),
                        "base": total(base),
                        "model": total(model),
                        "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hashes[~here].view(np.int64))),
                    }
                )
                row += texts

    return score


def score_documents(docs: DataFrame, held_out: Column, pieces: str | None = None) -> DataFrame:
    """Log10 probabilities of whole texts; ``held_out`` marks the rows not to learn from.

    Returns one row per document row: doc_id, held_out, n_tokens (words and the
    end), n_known (seen in training), train_tokens, base_score (smoothed word
    frequencies) and score (the lattice model).  A null or empty text has its
    end alone.  Null and repeated ids are scored like any other.
    """
    spark = docs.sparkSession
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    counted = rows.select(~F.col("held_out"), "text").mapInArrow(_count_words, "word string, hash long, n long")
    words = written(counted.groupBy("word", "hash").agg(F.sum("n").alias("n")), "word-counts")
    sums = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    ends = rows.where(~F.col("held_out")).count()
    tokens, distinct, single = sums[0] + ends, sums[1] + (ends > 0), sums[2]
    # As many new words are to come as words were seen once.
    fresh = (single + 1) / (tokens + 2)

    lattice = spark.sparkContext.broadcast(Lattice(piece_weights(words.where("n > 0").select("word"), pieces)))

    @F.pandas_udf("double")
    def spelled(word: pd.Series) -> pd.Series:
        return word.map(lattice.value.log_probability).astype(float)

    def base_of(n):
        return (n + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))

    whole = (1 - fresh) * F.col("n") / max(tokens, 1)
    # Beyond the range of doubles the spelling alone decides.
    model = F.when(whole > 0, F.log10(whole + fresh * F.exp("spelled"))).otherwise(
        F.lit(math.log10(fresh)) + F.col("spelled") / math.log(10)
    )
    scored = words.withColumn("spelled", spelled("word")).select(
        "hash", "n", (F.col("n") > 0).cast("double").alias("known"), F.log10(base_of(F.col("n"))).alias("base"), model.alias("model")
    )
    scored = written(scored, "word-scores")
    frequent = F.col("n") >= max(1.0, FREQUENT * tokens)
    table = scored.where(frequent).drop("n").toPandas().sort_values("hash", key=lambda h: h.to_numpy().view(np.uint64))
    columns = [table[c].to_numpy() for c in ("known", "base", "model")]
    if not len(table):
        columns = [np.zeros(1)] * 3
    keys = table["hash"].to_numpy().astype(np.int64).view(np.uint64) if len(table) else np.zeros(1, dtype=np.uint64)
    shared = spark.sparkContext.broadcast((keys, *columns))

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"
    texts = written(rows.mapInArrow(_score_texts(shared), schema), "text-scores")
    rare = texts.select("row", F.explode("rare").alias("hash")).join(scored.where(~frequent), "hash")
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "model")])
    end_model = math.log10((1 - fresh) * max(ends, SMOOTHING) / max(tokens, 1))
    add = lambda name, own, end: F.col(own) + F.coalesce(F.col(f"rare_{name}"), F.lit(0.0)) + F.lit(end)
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        add("known", "n_known", int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        add("base", "base", math.log10(base_of(ends))).alias("base_score"),
        add("model", "model", end_model).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability; one of ten, chosen by its id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_documents(docs, held_out)
