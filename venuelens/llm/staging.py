"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root

#: Size of a row group before compression.
ROW_GROUP_BYTES = 16 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the work root and read it back.

    This cuts the lineage: what follows depends on files that every executor
    sees, and the rows are computed exactly once.

    Tasks hold a row group while they write it, and up to one while they read long
    values, so groups are kept small and their size is checked from the first rows on.
    """
    folder = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    small = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 4}
    df.write.options(compression="zstd", **small).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` whose rows are told apart by a number, and the name of that column.

    Ids can be null or repeated, and any name can be taken, so neither is relied on.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name


def one_row_per_group(docs: DataFrame, group: Callable[[DataFrame], DataFrame], largest: bool = False) -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each group.

    ``group`` takes rows with distinct doc_ids and their texts, and returns the
    doc_id and the group of each.  The row with the smallest (or ``largest``) id of
    ``docs`` stays, one without an id only if no row of its group has one.
    """
    numbered, row = with_row_numbers(docs)
    own = F.col("doc_id").cast("long")
    rank = F.struct(own.isNull().alias("unknown"), (-own if largest else own).alias("id"), F.col(row).alias("number"))
    ranks = numbered.select(F.col(row).alias("number"), rank.alias("rank"))
    groups = group(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias("number"), "group")
    members = written(groups.join(ranks, "number"), "ranked-rows")
    first = members.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that a group with very many rows can be split when it is joined.
    first = written(first.select("group", F.col("first.number").alias("first")), "first-rows")
    gone = members.join(first, "group").where("number <> first").select(F.col("number").alias(row))
    return numbered.join(gone, row, "left_anti").select(*[f"`{c}`" for c in docs.columns])
