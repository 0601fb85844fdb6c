"""Token sequences of equal length, packed best-fit decreasing.

Documents are first cut into full windows, so only their last pieces, shorter
than a window, need packing.  Pieces of equal length are alike: the packing of
the whole corpus is planned from one count per length, with a segment tree over
the remaining room of open windows that finds the tightest one that fits.  The
plan places whole ranges of equal pieces at once and gives the same result as
placing them one by one.  Its size depends on the window alone, so the driver
holds it at any scale, and each piece looks its place up by its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .blocks import text_blocks
from .staging import written
from .tokens import encoder, end_texts, id_lists, vocabulary_path

SEQUENCE_TOKENS = 4096
END_ID = 2
RUN_PIECES = 512

#: Pieces whose ids are unpacked at a time, which take 8 MB at most with the usual window.
UNPACKED_PIECES = 512

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, nth long"


class OpenWindows:
    """Runs of equally filled windows, found by their remaining room with a segment tree."""

    def __init__(self, size: int):
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        self.leaves = 1 << size.bit_length()
        self.some = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.some[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, need: int) -> int:
        """The least room of at least ``need`` among the open windows, or 0."""
        node = need + self.leaves
        if self.some[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self.some[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.some[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return 0


def plan_packing(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n.

    Rows of (length, rank, sequence, offset, each): from ``rank`` on, pieces of
    that length fill consecutive sequences from ``offset`` on, ``each`` per
    sequence.  Rows are sorted by length and rank.
    """
    windows, rows, opened = OpenWindows(size), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = windows.tightest(length)
            if not room:
                fresh = -(-left // (size // length))
                windows.add(size, opened, fresh)
                opened += fresh
                continue
            first, count = windows.take(room)
            each = room // length
            placed = min(left, count * each)
            full, rest = divmod(placed, each)
            rows.append((length, rank, first, size - room, each))
            windows.add(room - each * length, first, full)
            if rest:
                windows.add(room - rest * length, first + full, 1)
            windows.add(room, first + full + bool(rest), count - full - bool(rest))
            left, rank = left - placed, rank + placed
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _cut_texts(path: str, size: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, tokens = end_texts(*encoder(path).encode_block(block), end_id)
                pieces = -(-tokens // size)
                row = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, tokens[row] - start)
                order = np.argsort(length, kind="stable")
                by_length = np.bincount(length, minlength=size + 1)
                nth = np.empty(len(row), dtype=np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(by_length) - by_length, by_length)
                nth += seen[length]
                seen += by_length
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[block.first : block.last].take(pa.array(row)),
                        "start": start,
                        "length": length,
                        "doc_tokens": tokens[row],
                        "ids": pa.array([pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in id_lists(ids, length)], pa.binary()),
                        "part": np.full(len(row), part, dtype=np.int32),
                        "nth": nth,
                    }
                )

    return cut


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with their ids as they were before they were compressed."""
    for batch in batches:
        for first in range(0, batch.num_rows, UNPACKED_PIECES):
            rows = batch.slice(first, UNPACKED_PIECES)
            sizes = (4 * rows["length"].to_numpy()).tolist()
            ids = [pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) for x, n in zip(rows["ids"], sizes)]
            yield rows.set_column(rows.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))


def pack_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, vocabulary: str | None = None
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the
    document before it), length, doc_tokens, ids (little-endian unsigned 32-bit
    values), sequence_id (from 0, without gaps) and offset in that sequence.
    Every text ends with ``end_id``, so a null or empty one has that token
    alone.  Rows with null or repeated ids are packed like any other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = written(
        rows.mapInArrow(_cut_texts(vocabulary or vocabulary_path(), size, end_id), _PIECES), "pieces"
    )
    # Their ids stay compressed until the places are known: they are by far the most of what is stored and shuffled.
    # Pieces of one length and part are numbered from 0; runs of them keep every join key small.
    pieces = pieces.withColumn("run", F.floor(F.col("nth") / RUN_PIECES))
    per_run = pieces.groupBy("length", "part", "run").agg(F.count("*").alias("n"))
    plan = plan_packing({r.length: r.n for r in per_run.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        n, r = length.to_numpy(), rank.to_numpy()
        # Ranks stay below 2**48, so length and rank sort as one number.
        row = plan[np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (n << 48) + r, side="right") - 1]
        sequence, nth = np.divmod(r - row[:, 1], row[:, 4])
        return pd.DataFrame({"sequence_id": row[:, 2] + sequence, "offset": row[:, 3] + nth * n})

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part", "run")) - F.col("n")
    before = per_run.select("length", "part", "run", earlier.alias("before"))
    rank = F.col("before") + F.col("nth") % RUN_PIECES
    placed = pieces.join(before, ["length", "part", "run"]).withColumn("place", place("length", rank))
    placed = placed.select(
        "doc_id", "start", "length", "doc_tokens", "ids", F.col("place.sequence_id"), F.col("place.offset")
    )
    return placed.mapInArrow(_unpack, placed.schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
