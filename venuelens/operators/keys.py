"""Joins on nullable keys.

A null key never matches, but a shuffle join still hashes every null-key row
to the same partition; when most rows have no key (prospects), that one task
would get them all.  Rows with a null key therefore skip the join and come
back with nulls for the other side's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_key(df: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """``df`` left-joined to ``other`` on ``df[key] == other[other_key]``; null keys bypass the shuffle."""
    keyed = df.where(F.col(key).isNotNull()).join(other, F.col(key) == F.col(other_key), "left")
    unkeyed = df.where(F.col(key).isNull())
    return keyed.unionByName(unkeyed, allowMissingColumns=True)
