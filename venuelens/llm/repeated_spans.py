"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: the place of its smallest
``GRAM``-byte hash, the leftmost on ties.  Equal strings have equal anchors, so
a string can repeat only where its anchor's hash repeats.  Neighbouring strings
mostly share an anchor and are judged together as a run.  A run has a core, the
bytes that all its strings hold, and a whole, the bytes that they cover:

* if the whole occurs twice, all strings of the run repeat;
* if the core occurs once, none does;
* otherwise the run is cut into shorter ones, down to single strings.

Runs with equal wholes are cut once, whatever their number.  Their bytes are taken
out of the texts first, so that later passes read only these passages.  The result is
exact, and what is shuffled is about one row per eighty bytes of text and a few
rows for each edge of a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import EXACT, Block, mix, ranges, span_hashes, text_blocks
from .staging import written

REPEAT_BYTES = 200
GRAM = 32
#: Most strings in the runs of each further pass; the last one judges single strings.
WIDTHS = (16, 1)
#: Low bits of an anchor key that hold its place, for the leftmost of equal hashes.
PLACE_BITS = 32
RUN = ("start", "count", "place", "core", "whole")
#: ``base`` is where the passage that a run was found in begins.
RUN_SCHEMA = "row long, base long, start long, count long, place long, core long, whole long"
PASSAGE_SCHEMA = "row long, base long, count long, place long, text binary"


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of aligned pieces in both directions."""
    count = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keys)] = keys
    pieces = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(pieces, axis=1).ravel()
    behind = np.minimum.accumulate(pieces[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(block: Block, length: int) -> dict[str, np.ndarray]:
    """Runs of strings that share an anchor: text, start in it, number of strings, place of the anchor, core and whole."""
    data, bounds = block.data, block.bounds
    gram = min(GRAM, length)
    if len(data) < length:
        return dict.fromkeys(("text", "start", "count", "place", "core", "whole"), np.zeros(0, dtype=np.int64))
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, at, at + gram, EXACT)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = _sliding_minimum((hashes & ~low) | (at.astype(np.uint64) & low), length - gram + 1)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    starts, text = ranges(bounds[:-1], sizes), np.repeat(np.arange(len(sizes)), sizes)
    key = least[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    place = begin + (((key[first] & low).astype(np.int64) - begin) & int(low))
    offset = bounds[text[first]]
    return {
        "text": text[first],
        "start": begin - offset,
        "count": count,
        "place": place - offset,
        "core": hashes[place].view(np.int64),
        "whole": _whole(data, begin, count, place, length),
    }


def _whole(data: np.ndarray, start: np.ndarray, count: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Hash of the bytes that a run covers, its number of strings and where its anchor lies."""
    shape = mix((place - start).astype(np.uint64) * np.uint64(1 << 32) + count.astype(np.uint64))
    return mix(span_hashes(data, start, start + count + length - 1, EXACT) + shape).view(np.int64)


def cut_runs(data: np.ndarray, runs: dict[str, np.ndarray], width: int, length: int) -> dict[str, np.ndarray]:
    """Cut runs at every ``width`` strings, counted back from the anchor, so that equal strings are cut alike.

    The core of a piece is that of a full piece, also where the run ends before.
    """
    start, count, place = runs["start"], runs["count"], runs["place"]
    nearest, farthest = (place - start - count + 1) // width, (place - start) // width
    pieces = farthest - nearest + 1
    step = ranges(nearest, pieces)
    start, end, place = (np.repeat(x, pieces) for x in (start, start + count, place))
    last = place - step * width
    first = last - width + 1
    start = np.maximum(start, first)
    count = np.minimum(end, last + 1) - start
    core = span_hashes(data, last, first + length, EXACT).view(np.int64)
    return {"start": start, "count": count, "place": place, "core": core, "whole": _whole(data, start, count, place, length)}


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        numbers = pa.array(np.arange(row, row + batch.num_rows))
        row += batch.num_rows
        yield pa.record_batch([numbers, *batch.columns], names=["row", *batch.schema.names])


def _find_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), 1 << 20):
                runs = anchored_runs(block, length)
                runs["row"] = batch.column(0)[block.first : block.last].to_numpy()[runs.pop("text")]
                yield pa.record_batch({"row": runs["row"], "base": np.zeros_like(runs["row"])} | {k: runs[k] for k in RUN})

    return find


def _take_out(length: int):
    """The bytes that each run covers, as passages of their own."""

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, base, text, runs in zip(*batch.columns):
                start, count, place = (x.to_numpy() for x in runs.values.flatten())
                raw, first = text.as_buffer(), start - base.as_py()
                parts = [raw[i : i + n] for i, n in zip(first.tolist(), (count + length - 1).tolist())]
                rows = np.full(len(start), row.as_py())
                yield pa.record_batch([rows, start, count, place, pa.array(map(bytes, parts), pa.binary())], names=["row", "base", "count", "place", "text"])

    return take_out


def _cut_passages(width: int, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, base, count, place = (batch.column(k).to_numpy() for k in range(4))
            for block in text_blocks(batch.column(4)):
                own = slice(block.first, block.last)
                shift = base[own] - block.bounds[:-1]  # from places in the block to places in the texts
                pieces = cut_runs(block.data, {"start": block.bounds[:-1], "count": count[own], "place": place[own] - shift}, width, length)
                owner = np.searchsorted(block.bounds, pieces["start"], side="right") - 1
                pieces["start"], pieces["place"] = pieces["start"] + shift[owner], pieces["place"] + shift[owner]
                yield pa.record_batch({"row": row[own][owner], "base": base[own][owner]} | pieces)

    return cut


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch.column(1), batch.column(2)):
            raw = text.as_buffer()
            edges = np.zeros(raw.size + 1, dtype=np.int64)
            if runs.is_valid:
                first, last = (x.to_numpy() for x in runs.values.flatten())
                np.add.at(edges, first, 1)
                np.add.at(edges, last, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes())
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def _recurring(runs: DataFrame) -> DataFrame:
    """Runs whose core occurs more than once.  No string of the others repeats, and most runs are among those."""
    cores = runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    return written(runs.join(written(cores, "repeated-cores"), "core", "left_semi"), "recurring-runs")


def _repeated(runs: DataFrame, length: int) -> DataFrame:
    """Where the runs lie whose whole occurs more than once."""
    # Stored, so that a whole with very many runs can be split when it is joined.
    twice = written(runs.groupBy("whole").agg(F.count("*").alias("n")).where("n > 1").select("whole"), "repeated-wholes")
    return runs.join(twice, "whole").select("row", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))


def _unclear(runs: DataFrame) -> DataFrame:
    """One run for each whole whose core other wholes have too."""
    mixed = runs.groupBy("core").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least < most")
    mixed = written(mixed.select("core"), "mixed-cores")
    shared = runs.join(mixed, "core", "left_semi")
    return shared.groupBy("whole").agg(F.min(F.struct("row", "base", "start", "count", "place")).alias("run")).select("run.*")


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Strings are UTF-8 bytes of one text; overlapping repeats count.  Returns one
    row per document row: doc_id, n_removed, n_spans and kept, the remaining
    bytes.  Null is an empty text; null and repeated ids are treated like any other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    rows = written(rows.mapInArrow(_number_rows, "row long, doc_id long, text binary"), "numbered-texts")
    runs = written(rows.select("row", "text").mapInArrow(_find_runs(length), RUN_SCHEMA), "anchored-runs")
    runs = _recurring(runs)
    repeats = [_repeated(runs, length)]
    passages = rows.select("row", F.lit(0).cast("long").alias("base"), "text")
    for width in WIDTHS:
        unclear = _unclear(runs).groupBy("row", "base").agg(F.collect_list(F.struct("start", "count", "place")).alias("runs"))
        texts = passages.join(unclear.hint("merge"), ["row", "base"])  # grows with the corpus: no broadcast
        passages = written(texts.select("row", "base", "text", "runs").mapInArrow(_take_out(length), PASSAGE_SCHEMA), "unclear-passages")
        runs = written(passages.mapInArrow(_cut_passages(width, length), RUN_SCHEMA), "cut-runs")
        repeats.append(_repeated(runs, length))
    spans = reduce(DataFrame.unionByName, repeats).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return rows.join(spans.hint("merge"), "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
