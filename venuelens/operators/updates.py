"""Merging a newly delivered drop into the records known so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_drop(known: DataFrame, delivered: DataFrame, declared: T.StructType, key: str = "global_place_id") -> DataFrame:
    """One row per ``key`` of either table: the updated record, ``change`` and ``changed_columns``.

    A delivered record replaces the known one as a whole if any declared column
    differs.  Null equals null, and in text columns also the empty text.
    """
    names = declared.fieldNames()
    old = known.select(key, F.struct(*names).alias("_old"))
    new = delivered.select(key, F.struct(*names).alias("_new"))

    def differs(field: T.StructField) -> Column:
        values = [F.col(side)[field.name] for side in ("_old", "_new")]
        if isinstance(field.dataType, T.StringType):
            values = [F.coalesce(v, F.lit("")) for v in values]
        return ~values[0].eqNullSafe(values[1])

    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changed = [F.when(both & differs(f), F.lit(f.name)) for f in sorted(declared.fields, key=lambda f: f.name)]
    merged = old.join(new, key, "full").withColumn("changed_columns", F.array_compact(F.array(*changed)))
    change = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new").isNull(), "absent")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    merged = merged.withColumn("change", change)
    record = F.when(F.col("change").isin("new", "changed"), F.col("_new")).otherwise(F.col("_old"))
    return merged.select("change", "changed_columns", record.alias("_record")).select("_record.*", "change", "changed_columns")
