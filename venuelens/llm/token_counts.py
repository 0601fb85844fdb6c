"""Tokens per document in flat token files.

A flat file is a run of token ids with an end-of-document id after each
document and no index.  It arrives as numbered blocks of any size, cut without
regard to documents.  Each block is searched for end ids on its own; sums over
the earlier blocks of a file then say which document a block begins in and
where that document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import written


def _find_ends(end_id: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, ends = [], []
            for ids in batch.column(2):
                tokens = np.frombuffer(ids.as_buffer() or b"", dtype="<u4")
                size.append(len(tokens))
                ends.append(np.flatnonzero(tokens == end_id))
            yield pa.record_batch(
                {
                    "file": batch.column(0),
                    "block": batch.column(1),
                    "size": pa.array(size, pa.int64()),
                    "ends": pa.array(ends, pa.list_(pa.int64())),
                }
            )

    return find


def count_tokens(blocks: DataFrame, end_id: int) -> DataFrame:
    """Token counts of the documents in flat token files.

    ``blocks`` has file (long), block (long, ascending in a file) and ids
    (little-endian unsigned 32-bit values; null is an empty block).

    Returns one row per document: file, number (from 0 in its file), start
    (tokens of the file before it), n_tokens (with its end id) and closed.
    Tokens after a file's last end id form a document that is not closed.
    """
    rows = blocks.select(
        F.col("file").cast("long"), F.col("block").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    found = written(rows.mapInArrow(_find_ends(end_id), "file long, block long, size long, ends array<long>"), "end-ids")
    # The prefix scan reads one short row per block, file by file.
    totals = found.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = totals.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    scan = so_far.select(
        "file",
        "block",
        "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max(F.col("at") + F.col("last") + 1).over(before), F.lit(0)).alias("open_at"),
    )
    ends = found.join(scan, ["file", "block"]).select(
        "file", "at", "number", "open_at", "ends", F.posexplode("ends").alias("k", "end")
    )
    start = F.when(F.col("k") == 0, F.col("open_at")).otherwise(F.col("at") + F.col("ends")[F.col("k") - 1] + 1)
    closed = ends.select(
        "file",
        (F.col("number") + F.col("k")).alias("number"),
        start.alias("start"),
        (F.col("at") + F.col("end") + 1 - start).alias("n_tokens"),
        F.lit(True).alias("closed"),
    )
    rest = so_far.groupBy("file").agg(
        F.sum("n").alias("number"),
        F.coalesce(F.max(F.col("at") + F.col("last") + 1), F.lit(0)).alias("start"),
        F.sum("size").alias("size"),
    )
    rest = rest.where("size > start").select(
        "file", "number", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed")
    )
    return closed.unionByName(rest)
