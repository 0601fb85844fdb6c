"""Exact duplicate removal by sorting the texts.

Sampled splitters range-partition the rows by (text, id), each partition is
sorted externally, and neighbouring texts are compared in full.  Because the id
is part of the sort key, a text that holds a large share of all rows spreads
over many partitions.  Runs that touch the edge of a partition are joined up
afterwards from at most two summary rows per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import one_row_per_group, written

_RUN_SCHEMA = "doc_id long, text_sha256 string, part int, edge int, part_keep long, part_size long, n_bytes long"
_ARROW_RUNS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_sha256", pa.string()),
        ("part", pa.int32()),
        ("edge", pa.int32()),
        ("part_keep", pa.int64()),
        ("part_size", pa.int64()),
        ("n_bytes", pa.int64()),
    ]
)

#: Bytes of a text that its sort key starts with.
HEAD_BYTES = 32
_NO_ID = np.iinfo(np.int64).min


def _changes(text: pa.Array) -> np.ndarray:
    """Positions whose text differs from the one before, by full comparison."""
    return np.flatnonzero(pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)) + 1


def _rows(ids: pa.Array, sizes: np.ndarray, texts: list, part: int, edge: bool) -> pa.RecordBatch:
    """Output rows of complete runs: ``ids`` in order, with each run's row count and text."""
    values = ids.fill_null(_NO_ID).to_numpy()
    keep = np.maximum.reduceat(values, np.cumsum(sizes) - sizes)
    raw = [t.as_buffer() for t in texts]
    digests = pa.array([hashlib.sha256(r).hexdigest() for r in raw])
    each = np.repeat(np.arange(len(sizes)), sizes)
    return pa.record_batch(
        [
            ids,
            digests.take(pa.array(each)),
            pa.array(np.full(len(each), part, dtype=np.int32)),
            pa.array(np.full(len(each), int(edge), dtype=np.int32)),
            pa.array(keep[each], mask=keep[each] == _NO_ID),
            pa.array(sizes[each]),
            pa.array(np.array([r.size for r in raw], dtype=np.int64)[each]),
        ],
        schema=_ARROW_RUNS,
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in sorted rows; of an unfinished run only its ids and one text are held."""
    part = TaskContext.get().partitionId()
    text, held, at_start = None, [], True

    def finish(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        return _rows(ids, np.array([len(ids)]), [text], part, edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column(0), batch.column(1)
        cuts = np.concatenate([[0], _changes(texts), [batch.num_rows]])
        if text is not None and text.equals(texts[0]):
            held.append(ids[: cuts[1]])
            cuts = cuts[1:]
        if len(cuts) < 2:
            continue
        if text is not None:
            yield finish(at_start)
            at_start = False
        elif len(cuts) > 2:  # the partition's first run ends within this batch
            yield _rows(ids[: cuts[1]], cuts[1:2], [texts[0]], part, True)
            cuts, at_start = cuts[1:], False
        if len(cuts) > 2:
            inner = ids[cuts[0] : cuts[-2]]
            yield _rows(inner, np.diff(cuts[:-1]), [texts[int(i)] for i in cuts[:-2]], part, False)
        text, held = texts[int(cuts[-2])], [ids[cuts[-2] :]]
    if text is not None:
        yield finish(True)


def group_equal_texts(docs: DataFrame, keep: str = "smallest", normalise: Column | None = None) -> DataFrame:
    """Group rows whose normalised texts are equal and mark the one that stays.

    ``keep`` is ``smallest`` or ``largest`` (by doc_id); ``normalise`` is a
    string column over ``docs``, by default the text itself.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  Null and empty texts are equal.  Null ids are grouped too but
    stay only in a group without other ids; if the id to keep is repeated with
    the same text, every row with it is marked.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is smallest or largest")
    sign = -1 if keep == "smallest" else 1
    text = F.coalesce(F.col("text") if normalise is None else normalise, F.lit("")).cast("binary")
    rows = docs.select((F.col("doc_id").cast("long") * sign).alias("doc_id"), text.alias("text"))
    # The order of the texts is that of their first bytes, then of a hash, so the sampled splitters stay short.
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD_BYTES), "hash": F.xxhash64("text")})
    runs = (
        rows.repartitionByRange("head", "hash", "doc_id")
        .sortWithinPartitions("head", "hash", "text", "doc_id")
        .select("doc_id", "text")
        .mapInArrow(_mark_runs, _RUN_SCHEMA)
    )
    runs = written(runs, "equal-texts")
    # At most two runs of a partition touch its edges: their summary is bounded by the partition count.
    edges = (
        runs.where("edge = 1")
        .groupBy("part", "text_sha256", "n_bytes")
        .agg(F.first("part_keep").alias("part_keep"), F.first("part_size").alias("part_size"))
        .groupBy("text_sha256", "n_bytes")
        .agg(F.max("part_keep").alias("all_keep"), F.sum("part_size").alias("all_size"))
        .withColumn("edge", F.lit(1))
    )
    joined = runs.join(F.broadcast(edges), ["text_sha256", "n_bytes", "edge"], "left")
    keep_id = F.coalesce("all_keep", "part_keep")
    return joined.select(
        (F.col("doc_id") * sign).alias("doc_id"),
        (keep_id * sign).alias("keep_id"),
        F.coalesce("all_size", "part_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each distinct text.

    The row with the ``smallest`` or ``largest`` id stays, one without an id only
    if no row with the same text has one.
    """

    def group(rows: DataFrame) -> DataFrame:
        return group_equal_texts(rows).withColumnRenamed("keep_id", "group")

    return one_row_per_group(docs, group, largest=keep == "largest")


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays (the largest id), its group's size and its text's digest."""
    return group_equal_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
