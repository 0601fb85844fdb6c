"""Typed records from delimited files that arrive as text, one row per file."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field texts that mean "no value".
MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)
WHOLE = r"\A([+-]?[0-9]+)(\.0*)?\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BATCH_RECORDS = 5000


def _split_files(names: list[str]):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for file_name, content in zip(*(column.to_pylist() for column in batch.columns)):
                records = csv.reader(io.StringIO(content, newline=""))
                header = next(records, [])
                if absent := [n for n in names if n not in header]:
                    raise ValueError(f"{file_name} lacks the columns {absent}")
                places = [header.index(n) for n in names]
                for some in batched(filter(None, records), BATCH_RECORDS):
                    if any(len(record) > len(header) for record in some):
                        raise ValueError(f"{file_name} has a record whose fields do not match its header")
                    columns = [pa.array([record[p] if p < len(record) else None for record in some], pa.string()) for p in places]
                    yield pa.record_batch([pa.array([file_name] * len(some), pa.string()), *columns], names=["file_name", *names])

    return split


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE), F.regexp_extract(text, WHOLE, 1)).try_cast(kind)
    return F.when(text.rlike(DECIMAL), text).try_cast(kind)


def parse_delivered(files: DataFrame, declared: T.StructType) -> DataFrame:
    """Records of the files (file_name, content): file_name, the declared columns and bad_columns.

    Fields are found by header name; undeclared ones are ignored.  A number
    that cannot be read is null and its column is named in bad_columns.  Fields
    that a short record lacks are null.  A file without a declared column, or a
    record with more fields than its header, is an error.
    """
    names = declared.fieldNames()
    text = T.StructType([T.StructField(n, T.StringType()) for n in ("file_name", *names)])
    records = files.select("file_name", "content").mapInArrow(_split_files(names), text)
    known = records.select("file_name", *[F.when(~F.col(n).isin(*MISSING), F.col(n)).alias(n) for n in names])
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in declared.fields}
    bad = [F.when(F.col(n).isNotNull() & value.isNull(), F.lit(n)) for n, value in sorted(typed.items())]
    return known.select("file_name", *[v.alias(n) for n, v in typed.items()], F.array_compact(F.array(*bad)).alias("bad_columns"))
