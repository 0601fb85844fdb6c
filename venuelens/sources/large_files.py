"""Large delimited files, read by many tasks each.

A line break inside quotes does not end a record, so where a record begins
depends on everything before it.  Each task therefore notes, for its chunk of
lines, whether a quoted field is open after it, both if one was open before and if
none was.  A window over these notes, which are a few bytes a chunk, tells every
chunk how it really begins.  Only records that lie across chunks are put together
by a shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.session import work_root
from venuelens.sources.delivered import parse_delivered

CHUNK_CHARS = 4 << 20
CHUNK_SCHEMA = """file_name string, block long, part int, text string, header string,
    open_if_closed boolean, open_if_open boolean, starts_if_open boolean"""
PIECE_SCHEMA = "file_name string, header string, owner long, number long, text string"
#: Matches a line that ends inside quotes.  Quotes open a field only at its start; elsewhere they are ordinary characters.
ENDS_OPEN = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]|"")*+\Z')


def _open_after(line: str, is_open: bool) -> bool:
    return ENDS_OPEN.match('"' + line if is_open else line) is not None if '"' in line else is_open


def _record_starts(lines: Iterable[str], is_open: bool) -> tuple[list[int], bool]:
    """The lines that begin a record, and whether a quoted field is open after the last one."""
    starts = []
    for i, line in enumerate(lines):
        if not is_open:
            starts.append(i)
        is_open = _open_after(line, is_open)
    return starts, is_open


def _chunks(lines: Iterator[str], size: int, with_header: bool) -> Iterator[list[str]]:
    """Lines in chunks of about ``size`` characters; a header stays in one."""
    chunk, chars, in_header, is_open = [], 0, with_header, False
    for line in lines:
        chunk.append(line)
        chars += len(line) + 1
        if in_header:
            in_header = is_open = _open_after(line, is_open)
        if chars >= size and not in_header:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def _note_chunks(size: int):
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (file_name, block), own in groupby(rows, key=itemgetter(0, 1)):
            for part, lines in enumerate(_chunks(map(itemgetter(2), own), size, block == 0)):
                starts, after_closed = _record_starts(lines, False)
                header = None
                if block == part == 0:
                    if len(starts) == 1 and after_closed:
                        raise ValueError(f"the header of {file_name} does not end")
                    header = "\n".join(lines[: (starts + [len(lines)])[1]])
                starts_if_open, after_open = _record_starts(lines, True)
                row = (file_name, block, part, "\n".join(lines), header, after_closed, after_open, bool(starts_if_open))
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, _CHUNK_TYPES)], names=_CHUNK_NAMES)

    return note


_CHUNK_NAMES = ["file_name", "block", "part", "text", "header", "open_if_closed", "open_if_open", "starts_if_open"]
_CHUNK_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]


def _cut_chunks(whole: bool):
    """Whole records of each chunk, or else what belongs to records that lie across chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = row["text"].split("\n")
                starts, open_after = _record_starts(lines, row["is_open"])
                first = starts[0] if starts else len(lines)
                last = starts[-1] if starts and open_after else len(lines)
                if whole:
                    begin = first if row["number"] > 1 else row["header"].count("\n") + 1
                    pieces = [(None, lines[begin:last])]
                else:
                    pieces = [(row["before"], lines[:first]), (row["number"], lines[last:])]
                for owner, own in pieces:
                    if own:
                        values = (row["file_name"], row["header"], owner, row["number"], "\n".join(own))
                        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
                        yield pa.record_batch(
                            [pa.array([v], t) for v, t in zip(values, types)], names=["file_name", "header", "owner", "number", "text"]
                        )

    return cut


def _with_beginnings(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each file from 1; say whether each begins inside quotes, and which one before it began the open record."""
    order = Window.partitionBy("file_name").orderBy("block", "part")
    upto, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    # A chunk keeps the state, swaps it, or settles it whatever it was: the last settled state counts, and the swaps since.
    settles = F.col("open_if_closed") == F.col("open_if_open")
    swaps = F.sum((F.col("open_if_closed") & ~F.col("open_if_open")).cast("int")).over(upto) % 2
    noted = chunks.drop("text").withColumns({"number": F.row_number().over(order).cast("long"), "_swaps": swaps})
    settled = F.when(settles, F.col("open_if_closed").cast("int").bitwiseXOR(F.col("_swaps").cast("int")))
    noted = noted.withColumn("_after", F.coalesce(F.last(settled, True).over(upto), F.lit(0)).bitwiseXOR(F.col("_swaps").cast("int")) == 1)
    noted = noted.withColumn("is_open", F.coalesce(F.lag("_after").over(order), F.lit(False)))
    begins = F.when(~F.col("is_open") | F.col("starts_if_open"), F.col("number"))
    noted = noted.withColumns({"before": F.last(begins, True).over(before), "header": F.first("header", True).over(upto)})
    return noted.select("file_name", "block", "part", "number", "header", "is_open", "before", F.col("_after").alias("open_after"))


def cut_files(spark: SparkSession, paths: str | list[str], chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The delimited files at ``paths`` as many small ones: file_name (its path) and content, whole records below the header.

    Lines end with a line feed, after a carriage return or not.  An empty file has no rows.
    """
    lines = spark.read.text(paths, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")
    # Stored, because Spark may split the files in another way when it reads them again.
    folder = f"{work_root(spark)}/delimited/{uuid.uuid4().hex}"
    lines.mapInArrow(_note_chunks(chunk_chars), CHUNK_SCHEMA).write.option("compression", "zstd").parquet(folder)
    chunks = spark.read.parquet(folder)
    known = _with_beginnings(chunks).join(chunks.select("file_name", "block", "part", "text"), ["file_name", "block", "part"])
    whole = known.mapInArrow(_cut_chunks(True), PIECE_SCHEMA).select("file_name", "header", "text")
    pieces = known.where("is_open OR open_after").mapInArrow(_cut_chunks(False), PIECE_SCHEMA)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "text"))), lambda p: p["text"]), "\n")
    across = pieces.groupBy("file_name", "header", "owner").agg(text.alias("text")).drop("owner")
    return whole.unionByName(across).select("file_name", F.concat("header", F.lit("\n"), "text").alias("content"))


def read_large_files(spark: SparkSession, paths: str | list[str], declared: T.StructType, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Typed records of delimited files of any size, as ``parse_delivered`` returns them."""
    return parse_delivered(cut_files(spark, paths, chunk_chars), declared)
