"""Audits of data drops: column profiles, snapshot diffs, lookups and overwrites.

Drops and scorecards are entity-sized tables, so comparisons are
sort-merge (or adaptive broadcast) joins on the place id.  Key lookups first
reduce the other side to one row per key with ``max_by`` (map-side combined),
so a lookup never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.operators.keys import left_join_on_key

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_profile(df: DataFrame, snapshot: str) -> DataFrame:
    """One row per column: rows, nulls, non-nulls, null rate, and zero rate for numeric columns.

    A single aggregate pass computes every column's counts; empty strings are
    values, not nulls.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        aggs.append(F.count_if(column.isNull()).alias(f"_n{i}"))
        numeric = isinstance(field.dataType, NUMERIC_TYPES)
        if numeric:
            aggs.append(F.count_if(column == 0).alias(f"_z{i}"))
        zero = F.try_divide(F.col(f"_z{i}").cast("double"), F.col("_rows").cast("double")) if numeric else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column"),
                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                zero.alias("zero_rate"),
            )
        )
    totals = df.agg(*aggs)
    long = totals.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(F.array(*entries)))
    return long.select(
        F.lit(snapshot).alias("snapshot"),
        "column",
        "rows",
        "nulls",
        (F.col("rows") - F.col("nulls")).alias("non_nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("null_rate"),
        "zero_rate",
    )


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    key: str = "global_place_id",
    witness: str = "restaurant_name",
    carry: Sequence[str] = ("restaurant_key", "score"),
) -> DataFrame:
    """Full outer join of two snapshots on ``key`` with ``_old``/``_new`` columns and a change label.

    'both' when the witness is present on both sides; otherwise 'removed' when
    the new witness is null (also when both are null); otherwise 'new'.
    """
    cols = [witness, *carry]
    left = old.select(F.col(key), *[F.col(c).alias(f"{c}_old") for c in cols])
    right = new.select(F.col(key), *[F.col(c).alias(f"{c}_new") for c in cols])
    joined = left.join(right, key, "full")
    change = (
        F.when(F.col(f"{witness}_old").isNotNull() & F.col(f"{witness}_new").isNotNull(), F.lit("both"))
        .when(F.col(f"{witness}_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("new"))
    )
    return joined.withColumn("change", change)


def top_movers(diff: DataFrame, n: int = 10, key: str = "global_place_id") -> DataFrame:
    """The n largest signed score rises among records in both snapshots, ranked 1..n.

    A distributed top-n (partial top-n per task, then a merge of n rows per
    task); the numbering runs over those n rows only.
    """
    candidates = diff.where((F.col("change") == "both") & F.col("score_diff").isNotNull())
    top = candidates.orderBy(F.col("score_diff").desc(), F.col(key).asc()).limit(n)
    order = F.row_number().over(Window.orderBy(F.col("score_diff").desc(), F.col(key).asc()))
    return top.select(order.cast("int").alias("rank"), key, "score_old", "score_new", "score_diff")


def change_counts(diff: DataFrame) -> DataFrame:
    """Records per change label, largest count first."""
    return diff.groupBy("change").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc(), "change")


def latest_by_key(df: DataFrame, key: str, value: str, order: str, alias: str) -> DataFrame:
    """One row per non-null key: the value of the row with the largest ``order`` (may be null)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(f"_{alias}_key"))
        .agg(F.max_by(F.col(value), F.col(order)).alias(alias))
    )


def lookup(df: DataFrame, other: DataFrame, key: str, value: str, order: str, alias: str) -> DataFrame:
    """Add ``alias`` = ``value`` of the matching ``other`` row (largest ``order`` wins); never adds rows."""
    latest = latest_by_key(other, key, value, order, alias)
    return left_join_on_key(df, latest, key, f"_{alias}_key").drop(f"_{alias}_key")


def patch_column(df: DataFrame, other: DataFrame, key: str, column: str, order: str) -> DataFrame:
    """Overwrite ``column`` with the other snapshot's value by key; unmatched rows become null.

    The previous value is kept as ``<column>_before``; column order is unchanged.
    """
    looked = lookup(df, other, key, column, order, "_patched")
    cols = [F.col("_patched").alias(column) if c == column else F.col(f"`{c}`") for c in df.columns]
    return looked.select(*cols, F.col(f"`{column}`").alias(f"{column}_before"))


def rating_drop_rate(previous: DataFrame, current: DataFrame, key: str = "global_place_id", rating: str = "maps_rating") -> DataFrame:
    """Pairs in both drops, how many fell from a non-zero rating to exactly 0, and the share."""
    pairs = previous.select(key, F.col(rating).alias("_prev")).join(current.select(key, F.col(rating).alias("_cur")), key, "inner")
    dropped = F.col("_prev").isNotNull() & (F.col("_prev") != 0) & (F.col("_cur") == 0)
    out = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(dropped).alias("dropped"))
    return out.select(
        F.col("pairs").cast("bigint"),
        F.col("dropped").cast("bigint"),
        F.try_divide(F.col("dropped").cast("double"), F.col("pairs").cast("double")).alias("rate"),
    )
