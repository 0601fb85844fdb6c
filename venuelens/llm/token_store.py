"""A compressed store of token ids.

The store is a folder with two tables.  ``codebook`` holds the code length of
every id that occurs: a canonical Huffman code, limited in length, made from
counts over the whole corpus.  ``blocks`` holds runs of whole documents in
ascending id order: their ids and token counts, the code bits, and the bit
offset of every ``LANE``-th token.  Blocks are independent, and because a block
can be entered at any checkpoint, all of its lanes are decoded side by side
with one table look-up per token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_root
from .blocks import text_blocks
from .staging import written
from .tokens import encoder, end_texts, id_lists, vocabulary_path

END_ID = 1
#: Tokens between two checkpoints.
LANE = 256
#: Longest code; it grows only for vocabularies of over 2**15 ids in use.
CODE_BITS = 16
#: Bytes of text in a block.
BLOCK_TEXT = 1 << 20

_RAW = "part int, before long, doc_ids array<long>, counts array<int>, ids binary"
_CODED = "part int, before long, doc_ids array<long>, counts array<int>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with no code over ``limit`` bits, by package-merge."""
    n = len(counts)
    if n == 1:
        return np.ones(1, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    packages, levels = np.zeros(0, dtype=np.int64), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank]
        pairs = len(merged) // 2
        packages = merged[0 : 2 * pairs : 2] + merged[1 : 2 * pairs : 2]
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """A canonical code: codes count upwards by (length, id)."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint64)
        self.bits = int(self.lengths.max(initial=1))
        widths = np.uint64(1) << (np.uint64(self.bits) - self.lengths)
        self.codes = (np.cumsum(widths) - widths) >> (np.uint64(self.bits) - self.lengths)
        self.widths = widths.astype(np.int64)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Checkpoints and code bits of some ids."""
        by_id = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int64)
        by_id[self.ids] = np.arange(len(self.ids))
        at = by_id[ids]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Codes are shorter than a 32-bit word, so a code begins in every word and ends in it or the next.
        values = self.codes[at] << (np.uint64(64) - lengths - (starts & np.uint64(31)))
        word = starts >> np.uint64(5)
        sums = np.add.reduceat(values, np.flatnonzero(np.diff(word, prepend=np.uint64(1 << 60)) != 0))
        words = np.zeros(len(sums) + 3, dtype=np.uint32)
        words[: len(sums)] = sums >> np.uint64(32)
        words[1 : len(sums) + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return starts[::LANE].astype("<u4").tobytes(), words.astype(">u4").tobytes()

    def unpack(self, checkpoints: bytes, bits: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block; each step decodes one token of every lane."""
        symbols = np.repeat(self.ids, self.widths)
        steps = np.repeat(self.lengths, self.widths)
        missing = (1 << self.bits) - len(symbols)  # a code with a single id leaves half of the table unused
        symbols, steps = np.pad(symbols, (0, missing)), np.pad(steps, (0, missing))
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.frombuffer(checkpoints, dtype="<u4").astype(np.uint64)
        out = np.empty((LANE, len(at)), dtype=np.uint32)
        last = np.uint64(len(pairs) - 1)
        for k in range(LANE):
            window = pairs[np.minimum(at >> np.uint64(5), last)] << (at & np.uint64(31))
            entry = window >> np.uint64(64 - self.bits)
            out[k] = symbols[entry]
            at = at + steps[entry]
        return out.T.ravel()[:count]


def _token_blocks(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_TEXT):
                ids, counts = end_texts(*encoder(path).encode_block(block), end_id)
                doc_ids = batch.column(0)[block.first : block.last]
                row = [[part], [before], [doc_ids.to_pylist()], [counts.tolist()], [ids.astype("<u4").tobytes()]]
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(row, _RAW_ARROW)], schema=_RAW_ARROW)
                before += len(ids)

    return encode


_RAW_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("ids", pa.binary()),
    ]
)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0):
            here = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"))
            size = max(len(here), len(total))
            total = np.pad(total, (0, size - len(total))) + np.pad(here, (0, size - len(here)))
    used = np.flatnonzero(total)
    yield pa.record_batch({"id": used, "n": total[used]})


def _pack_blocks(code):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ids in enumerate(batch.column(4)):
                checkpoints, bits = code.value.pack(np.frombuffer(ids.as_buffer(), dtype="<u4"))
                row = batch[k : k + 1]
                columns = [*row.columns[:4], pa.array([checkpoints], pa.binary()), pa.array([bits], pa.binary())]
                yield pa.record_batch(columns, names=[*row.schema.names[:4], "checkpoints", "bits"])

    return pack


def write_token_store(
    docs: DataFrame, path: str, end_id: int = END_ID, vocabulary: str | None = None
) -> None:
    """Encode all documents and write them to a new store at ``path``.

    Each text ends with ``end_id``; a null or empty one has that id alone.
    Null doc_ids come first; rows that repeat an id are kept side by side.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = written(ordered.mapInArrow(_token_blocks(vocabulary or vocabulary_path(), end_id), _RAW), "token-blocks")
    counted = raw.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    used = counted.orderBy("id").collect()  # at most one row per id of the vocabulary
    ids = np.array([r.id for r in used], dtype=np.int64)
    lengths = np.zeros(0, dtype=np.int64)
    if used:
        limit = max(CODE_BITS, len(ids).bit_length() + 1)
        lengths = code_lengths(np.array([r.n for r in used], dtype=np.int64), limit)
    spark = docs.sparkSession
    book = spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, bits long")
    book.coalesce(1).write.parquet(f"{path}/codebook")
    code = spark.sparkContext.broadcast(Code(ids, lengths))
    raw.mapInArrow(_pack_blocks(code), _CODED).write.option("compression", "zstd").parquet(f"{path}/blocks")


def _unpack_blocks(code):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                before, doc_ids, counts, checkpoints, bits = (batch.column(c)[k] for c in range(1, 6))
                counts = counts.values.to_numpy().astype(np.int64)
                ids = code.value.unpack(checkpoints.as_buffer(), bits.as_buffer(), int(counts.sum()))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "part": pa.repeat(batch.column(0)[k], len(counts)),
                        "start": before.as_py() + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "ids": id_lists(ids, counts),
                    }
                )

    return unpack


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: doc_id, start (ids of all documents before), n_tokens, ids (32-bit little-endian)."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    ids, lengths = (np.array([r[k] for r in book], dtype=np.int64) for k in (0, 1))
    code = spark.sparkContext.broadcast(Code(ids, lengths))
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("n"))
    # One row per partition of the writing job.
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    rows = blocks.mapInArrow(_unpack_blocks(code), "doc_id long, part int, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(earlier), "part").select(
        "doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and give each document's place and checksum."""
    path = f"{work_root(spark)}/llm/token-store-{uuid.uuid4().hex}"
    write_token_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
