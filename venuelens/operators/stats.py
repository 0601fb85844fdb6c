"""Distribution summaries: exact quantiles, box-plot numbers, fixed-width histograms, fit metrics.

Exact quantiles never hold a group's values in one buffer (Spark's
``percentile`` does): ``exact_quantiles`` ranks values through a
range-partitioned sort and picks only the rows at the needed ranks, so a group
holding a third of all rows is spread over many tasks.  Box whiskers need the
quartiles first, so the quartiles are joined back per group and the fences
are applied in a second aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.session import work_root

QUARTILES = (0.25, 0.5, 0.75)
BROADCAST_GROUPS = 100_000


def exact_quantiles(df: DataFrame, value: str, levels: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``by`` columns, ``n`` and ``quantiles`` (array in level order).

    Equal values are counted first, so ties never gather in one task.  The
    distinct values are range-partitioned by (group, value), which spreads a
    large group over many tasks.  The ranks of a value follow from the counts
    before it in its partition and the group's totals in earlier partitions.
    Quantile q of n values interpolates between ranks floor(q (n-1)) and
    ceil(q (n-1)); between equal values it is that value itself.
    """
    by = list(by)
    spark = df.sparkSession
    work_root(spark)  # makes sure the checkpoint folder for the ordered values is set
    values = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ordered = (
        values.agg(F.count(F.lit(1)).alias("_c"))
        .repartitionByRange(parts, *by, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    # One row per partition and group: how many values of the group lie in earlier partitions, and in all.
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_pid", *by).agg(F.sum("_c").alias("_t"))
    totals = totals.select(
        F.col("_pid").alias("_part"),
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_t").over(Window.partitionBy(*by)).alias("_n"),
    )
    same = F.col("_pid") == F.col("_part")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by{i}"))
    within = F.sum("_c").over(Window.partitionBy("_pid", *by).orderBy("_v"))
    ranked = ordered.withColumn("_upto", within).join(totals, same).withColumn("_end", F.col("_before") + F.col("_upto"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    positions = [F.lit(float(q)) * (F.col("_n") - 1) for q in levels]
    bounds = [at(f(p)).alias(f"_{side}{i}") for i, p in enumerate(positions) for side, f in (("lo", F.floor), ("hi", F.ceil))]
    picked = ranked.groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("_n"), *bounds)
    edges = [interpolated(p, F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i, p in enumerate(positions)]
    return picked.select(*by, F.col("_n").cast("bigint").alias("n"), F.when(F.col("_n") > 0, F.array(*edges)).alias("quantiles"))


def interpolated(position: Column, low: Column, high: Column) -> Column:
    """Value at a fractional rank between the values at the ranks below and above it."""
    between = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
    return F.when(low == high, low).otherwise(between)


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std (null below 2 values), min, linear quartiles, max of non-null values."""
    x = F.col(value)
    moments = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
    )
    quartiles = exact_quantiles(df, value, QUARTILES).select(F.col("quantiles").alias("_q"))
    return moments.join(quartiles, F.lit(True), "left").select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers (furthest values within 1.5 IQR) and outlier count.

    Null values are left out; groups without values are absent.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    quart = exact_quantiles(values, "_v", QUARTILES, by).select(
        *by, "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3")
    )
    quart = quart.checkpoint()
    # With few groups the values stay where they are, so that a large group isn't one task.
    few = quart.count() <= BROADCAST_GROUPS
    fenced = values.join(F.broadcast(quart) if few else quart, by, "inner")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(1.5) * iqr
    high = F.col("q3") + F.lit(1.5) * iqr
    inside = (F.col("_v") >= low) & (F.col("_v") <= high)
    return fenced.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= low, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )


def fixed_bins(
    spark: SparkSession,
    df: DataFrame,
    value: str,
    lower: float,
    upper: float,
    bins: int,
    by: str,
    groups: Sequence[str],
) -> DataFrame:
    """Counts in ``bins`` equal bins over [lower, upper] per group, every bin listed.

    Bin b holds lower + (b-1)w <= x < lower + bw; x == upper falls in the last
    bin; values outside [lower, upper] are not counted.
    """
    width = (upper - lower) / bins
    x = F.col(value).cast("double")
    index = F.least(F.floor((x - F.lit(lower)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counted = (
        df.where(x.isNotNull() & (x >= lower) & (x <= upper))
        .select(F.col(by), index.alias("bin"))
        .groupBy(by, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.createDataFrame([(g, b) for g in groups for b in range(1, bins + 1)], f"{by} string, bin int")
    grid = grid.withColumns(
        {
            "lower": F.lit(lower) + (F.col("bin") - 1) * F.lit(width),
            "upper": F.lit(lower) + F.col("bin") * F.lit(width),
        }
    )
    return grid.join(F.broadcast(counted), [by, "bin"], "left").select(
        by, "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, r2, mae, mse pooled over rows where both values are present.

    r2 = 1 - mse / population variance of the label; for a constant label it is
    1 when every prediction is exact, else 0.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    pairs = df.where(y.isNotNull() & p.isNotNull())
    out = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("_var"),
    )
    r2 = F.when(
        F.col("_var") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var")))
    return out.select(F.col("n").cast("bigint"), r2.alias("r2"), "mae", "mse")


def grouped_errors(df: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """records, r2, mae and mse of each group; r2 is null where the label does not vary."""
    error = F.col(label) - F.col(prediction)
    sums = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
        F.var_pop(label).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var"))
    return sums.select(*by, "records", r2.alias("r2"), "mae", "mse")


def metrics_long(metrics: DataFrame, model: Column | str) -> DataFrame:
    """(model, metric, value, step 0) rows for r2, mae and mse of a ``regression_metrics`` row."""
    model_col = F.lit(model) if isinstance(model, str) else model
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("r2", "mae", "mse")]
    )
    return metrics.select(model_col.alias("model"), F.inline(rows)).withColumn("step", F.lit(0))


def seeded_sample(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """n rows drawn uniformly without replacement (all rows if fewer), fixed by the seed.

    Rows are ordered by a seeded hash of the key and the first n kept: a
    distributed top-n, with no full sort and no row reaching the driver.
    """
    order = F.xxhash64(F.col(key), F.lit(int(seed)))
    return df.withColumn("_draw", order).orderBy("_draw", key).limit(int(n)).drop("_draw")


def backtest(
    rated: DataFrame,
    reference_scores: DataFrame,
    total_rows: DataFrame,
    key: str = "restaurant_key",
    prediction: str = "predicted",
) -> DataFrame:
    """Predictions of rated rows against reference scores by key: coverage and fit metrics.

    ``reference_scores`` holds one (key, actual) row per key; ``total_rows`` is
    a one-row frame with column ``rows`` (the size of the table the coverage
    refers to).
    """
    joined = rated.join(reference_scores, key, "left")
    pairs = joined.where(F.col("actual").isNotNull() & F.col(prediction).isNotNull())
    rated_rows = rated.agg(F.count(F.lit(1)).alias("rated_rows"))
    fit = regression_metrics(pairs, "actual", prediction).withColumnRenamed("n", "pairs")
    out = rated_rows.crossJoin(fit).crossJoin(total_rows)
    return out.select(
        F.col("rated_rows").cast("bigint"),
        F.col("pairs").cast("bigint"),
        F.try_divide(F.col("pairs").cast("double"), F.col("rows").cast("double")).alias("coverage"),
        "r2",
        "mae",
        "mse",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, rows) for every non-null value of each column, largest first, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    exploded = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counted = exploded.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.orderBy(F.col("rows").desc(), "column", "value")
