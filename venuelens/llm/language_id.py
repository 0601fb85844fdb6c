"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams, and a
linear softmax layer turns that mean into language probabilities.  The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled
rows.  Their whole texts are turned into n-gram counts where they are read, so
that only the counts are gathered.  Because everything before the softmax is linear, scoring needs one
number per n-gram and language, so whole texts are scored at the speed of a
table look-up.

A held-back part of the sample calibrates the probabilities with a temperature
and sets the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import CASELESS, NOT_SPACE, Block, mix, text_blocks

UNDETERMINED = "und"
#: Labelled rows used for training, in total.
SAMPLE_ROWS = 6000
BUCKETS = 1 << 16
DIMENSIONS = 16
SIZES = (2, 3, 4)
EPOCHS = 6
#: Share of correctly labelled, held-back texts that the rejection threshold may turn away.
REJECTED_SHARE = 0.001


@dataclass
class LanguageModel:
    """Scores per n-gram bucket and language, with the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, block: Block) -> np.ndarray:
        """Language probabilities of every text of a block."""
        total = np.zeros((len(block.bounds) - 1, len(self.languages)))
        count = np.zeros(len(block.bounds) - 1)
        for at, buckets in subwords(block):
            first = np.searchsorted(at, block.bounds)
            count += np.diff(first)
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.scores[k][buckets], dtype=np.float64)])
                total[:, k] += sums[first[1:]] - sums[first[:-1]]
        mean = total / np.maximum(count, 1)[:, None]
        return softmax((mean + self.bias) / self.temperature)


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def subwords(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hash buckets of the n-grams within words, one size at a time."""
    data = block.data
    values, solid = CASELESS[data], NOT_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.bounds] = True
    whole, rolled = solid, values
    for size in range(2, max(SIZES) + 1):
        if len(data) < size:
            return
        here = slice(size - 1, len(data))
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[here]
        whole = whole[:-1] & solid[here] & ~edge[size - 1 : len(data)]
        if size in SIZES:
            at = np.flatnonzero(whole)
            yield at, (mix(rolled[at]) >> np.uint64(48)).astype(np.int64) % BUCKETS


@dataclass
class Grams:
    """Distinct n-gram buckets of a whole text and the share of its n-grams in each."""

    buckets: np.ndarray
    shares: np.ndarray


def text_grams(texts: pa.Array) -> Iterator[Grams]:
    """The n-grams of each text; a text without any has no buckets."""
    for block in text_blocks(texts):
        parts = [(np.searchsorted(at, block.bounds), buckets) for at, buckets in subwords(block)]
        for row in range(block.last - block.first):
            found = np.concatenate([b[f[row] : f[row + 1]] for f, b in parts] or [np.zeros(0, dtype=np.int64)])
            buckets, counts = np.unique(found, return_counts=True)
            yield Grams(buckets.astype("<u2"), (counts / max(1, len(found))).astype("<f4"))


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit a model to some texts in memory."""
    return fit(list(text_grams(pa.array(texts, pa.string()))), labels)


def fit(texts: list[Grams], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by gradient descent; a fifth of the rows is held back for calibration."""
    languages = sorted(set(labels))
    number = {name: k for k, name in enumerate(languages)}
    rows = [(grams, number[label]) for grams, label in zip(texts, labels) if len(grams.buckets)]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = 1.0 * (1 - epoch / EPOCHS)
        for k in rng.permutation(used):
            grams, label = rows[k]
            mean = grams.shares @ embeddings[grams.buckets]
            error = softmax((mean @ weights + bias)[None])[0]
            error[label] -= 1
            step = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            embeddings[grams.buckets] -= np.outer(grams.shares, rate * step)
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T.astype(np.float32)), bias)
    if len(held):
        _calibrate(model, [rows[k] for k in held])
    return model


def _calibrate(model: LanguageModel, held: list[tuple[Grams, int]]) -> None:
    """Choose the temperature by likelihood, then the threshold that hardly any well-labelled text falls below."""
    values = np.array([model.scores[:, grams.buckets] @ grams.shares + model.bias for grams, _ in held])
    labels = np.array([label for _, label in held])
    rows = np.arange(len(labels))
    choices = np.geomspace(0.25, 16, 25)
    loss = [-np.log(softmax(values / t)[rows, labels] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    given = softmax(values / model.temperature)
    sure = given.max(axis=1)[given.argmax(axis=1) == labels]
    if len(sure):
        # Never above an even chance: a text that leans clearly to one language stays.
        model.threshold = min(0.5, float(np.quantile(sure, REJECTED_SHARE)))


def _gather_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = list(text_grams(batch.column(0)))
        buckets = pa.array([g.buckets.tobytes() for g in grams], pa.binary())
        shares = pa.array([g.shares.tobytes() for g in grams], pa.binary())
        yield pa.record_batch([*batch.columns[1:], buckets, shares], names=["lang", "key", "buckets", "shares"])


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on about ``sample_rows`` distinct texts of (text, lang) at most, spread evenly over the languages.

    Copies count once, so they neither fill the sample nor keep their language out of it.
    A sampled text takes six bytes for each of its distinct n-gram buckets, however long it is.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    distinct = F.approx_count_distinct("key", 0.02).alias("n")
    counts = {r.lang: r["n"] for r in labelled.groupBy("lang").agg(distinct).collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS), dtype=np.float32), np.zeros(1))
    share = 1.1 * sample_rows / len(counts) + 10  # the counts are estimates, and small languages are taken whole
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, share / n))])
    draw = F.pmod("key", F.lit(1 << 52)) / float(1 << 52)
    sample = labelled.where(draw < chance[F.col("lang")]).groupBy("lang", "key").agg(F.first("text").alias("text"))
    sample = sample.select("text", "lang", "key").mapInArrow(_gather_grams, "lang string, key long, buckets binary, shares binary")
    rows = sample.collect()
    rows.sort(key=lambda r: (r.lang, r.key))
    grams = [Grams(np.frombuffer(r.buckets, "<u2"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return fit(grams, [r.lang for r in rows])


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.value.languages, dtype=object)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                given = model.value.probabilities(block)
                own = batch[block.first : block.last]
                columns = [*own.columns[1:], pa.array(names[given.argmax(axis=1)]), pa.array(given.max(axis=1))]
                yield pa.record_batch(columns, names=[*own.schema.names[1:], "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, key: Column | None = None) -> DataFrame:
    """Languages of whole texts: doc_id, lang_pred, score (0 to 1), rejected.

    Texts that are null or have no letter get ``und`` with score 0 and are
    rejected, as are texts below the model's threshold.  Rows are scored one by
    one, so null and repeated ids do no harm.
    """
    key = F.col("doc_id").cast("long") if key is None else key
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("text", key.alias("doc_id"), letters.alias("letters"))
    scored = rows.mapInArrow(_predict(shared), "doc_id long, letters boolean, lang_pred string, score double")
    return scored.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("letters") | (F.col("score") < model.threshold)).alias("rejected"),
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose language the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def confidence(texts):
        parts = [shared.value.probabilities(b).max(axis=1) for b in text_blocks(pa.array(texts.tolist(), pa.string()))]
        return type(texts)(np.concatenate([*parts, np.zeros(0)]))

    return docs.where(F.col("text").rlike(r"\p{L}")).where(confidence("text") >= model.threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; the model learns from three of four parts of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    predicted = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
