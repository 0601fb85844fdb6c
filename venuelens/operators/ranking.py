"""Ranks of rows inside groups of any size.

A window over the group would put each group into one task.  Here the rows are
range-partitioned by group and value, so a large group spreads over many tasks;
each task ranks its own rows, and the counts of the partitions before it are
added.  Those counts have one row for each group in each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.session import work_root


def rank_in_groups(df: DataFrame, group: str, value: str, output: str) -> DataFrame:
    """Add ``output``: 1 plus the number of rows of the same group with a higher ``value``.

    Equal values share a rank.  Null groups form one group, and null values rank
    behind all others.
    """
    spark = df.sparkSession
    work_root(spark)  # makes sure the checkpoint folder for the ordered rows is set
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    # The hash lets equal values spread over several partitions too.
    ordered = (
        df.withColumn("_any", F.xxhash64(*df.columns))
        .repartitionByRange(parts, F.col(group), F.col(value).desc_nulls_last(), "_any")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    own = Window.partitionBy("_part", group).orderBy(F.col(value).desc_nulls_last())
    ranked = ordered.withColumn("_local", F.rank().over(own))

    # Per partition and group: its rows, its first and last value, and the rows that lie above the last one.
    counts = ranked.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(F.struct(value), "_local").alias("_first"),
        F.max_by(F.struct(value), "_local").alias("_last"),
        (F.max("_local") - 1).alias("_above"),
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # A partition's first value may have begun in an earlier one; it then keeps the rank it got there.
    begun = counts.groupBy(F.col(group).alias("_g"), F.col("_last").alias("_v")).agg(F.min(F.col("_before") + F.col("_above")).alias("_begun"))
    counts = counts.join(begun, F.col(group).eqNullSafe(F.col("_g")) & F.col("_first").eqNullSafe(F.col("_v")), "left")
    counts = counts.select(
        F.col("_part").alias("_p"), F.col(group).alias("_of"), "_before", F.least("_before", "_begun").alias("_first_before")
    )
    here = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_of"))
    rank = F.when(F.col("_local") == 1, F.col("_first_before") + 1).otherwise(F.col("_before") + F.col("_local"))
    return ranked.join(counts, here).select(*df.columns, rank.cast("long").alias(output))
