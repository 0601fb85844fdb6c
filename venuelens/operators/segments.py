"""Segments: k-means restarts, nearest-centre assignment and cluster profiles.

Centres are k short vectors, so they travel to the executors inside the task
closure.  Distances of a row to every centre are computed per Arrow batch with
numpy (one vectorised pass per centre over the batch), which is far cheaper
than per-element lambdas for k x features terms per row.  Per-cluster
summaries are partial aggregates keyed by (k, cluster), whose results have k
rows per feature.  Nothing per row reaches the driver.
All k-means starts move together, so their passes over the rows are shared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


#: How often a start with too few centres is drawn again.
REDRAWS = 20
#: Features of a partition that is read in every pass.
PART_BYTES = 32 << 20
#: About as many random rows of a larger table are those that all first centres are drawn from.
DRAWN_FROM = 20_000
#: Rows that a task compares with all centres at a time.
BLOCK_ROWS = 512


@dataclass(frozen=True)
class KMeansOptions:
    """Random starts, best of ``starts`` by total within-cluster squared distance."""

    starts: int = 10
    max_iter: int = 300
    tol: float = 1e-4
    seed: int = 0


def nearest_centre(features: Column, centres: Sequence[Sequence[float]], places: int | None = None) -> Column:
    """Struct (distance, cluster) of the nearest centre by squared Euclidean distance.

    Ties go to the lower cluster; with ``places`` the distances are rounded
    half-even before comparing.
    """
    matrix = np.asarray(centres, dtype="float64")

    @F.pandas_udf("distance double, cluster int")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        if len(rows) == 0:
            return pd.DataFrame({"distance": pd.Series([], dtype="float64"), "cluster": pd.Series([], dtype="int32")})
        x = np.stack(rows.to_numpy()).astype("float64", copy=False)
        dist = np.empty((x.shape[0], matrix.shape[0]))
        for j in range(matrix.shape[0]):
            diff = x - matrix[j]
            dist[:, j] = np.einsum("ij,ij->i", diff, diff)
        if places is not None:
            dist = np.round(dist, places)
        best = dist.argmin(axis=1)
        return pd.DataFrame({"distance": dist[np.arange(len(best)), best], "cluster": best.astype("int32")})

    return nearest(features)


def assign_to_centres(
    df: DataFrame, centres: Sequence[Sequence[float]], k_label: int, features: str = "features", places: int | None = 9
) -> DataFrame:
    """Add ``k``, ``cluster`` and ``distance`` (rounded squared distance) from fixed centres."""
    best = nearest_centre(F.col(features), centres, places)
    return df.withColumn("_best", best).select(
        "*",
        F.lit(int(k_label)).alias("k"),
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.col("_best.distance").alias("distance"),
    ).drop("_best")


def _values(data: DataFrame, column: str) -> Column:
    """The column as arrays of doubles, whether it holds those or MLlib vectors."""
    return F.col(column) if isinstance(data.schema[column].dataType, ArrayType) else vector_to_array(column)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        blocks = [table[i : i + BLOCK_ROWS].tobytes() for i in range(0, len(table), BLOCK_ROWS)]
        yield pa.record_batch([pa.array(blocks, pa.binary())], names=["block"])


def _blocks(data: DataFrame, column: str, parts: int | None = None) -> DataFrame:
    """The rows in blocks of bytes, which reach a task far faster than arrays do; dealt evenly over ``parts`` partitions."""
    values = data.select(_values(data, column))
    return (values.repartition(parts) if parts else values).mapInArrow(_to_blocks, "block binary")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [block.as_buffer() for block in batch.column(0)]
        packed = [pa.compress(block, "lz4", asbytes=True) for block in blocks]
        yield pa.record_batch([pa.array(packed, pa.binary()), pa.array([b.size for b in blocks], pa.int32())], names=["block", "bytes"])


def _packed(blocks: DataFrame) -> DataFrame:
    """The blocks compressed, with their full sizes: most features are 0, so far less is kept and handed to the tasks."""
    return blocks.mapInArrow(_pack, "block binary, bytes int")


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The values of each block, whether it is packed or not."""
    if batch.num_columns == 1:
        yield from (np.frombuffer(block.as_buffer()) for block in batch.column(0))
    else:
        yield from (np.frombuffer(pa.decompress(b.as_buffer(), n.as_py(), "lz4")) for b, n in zip(*batch.columns))


def _drawn_centres(data: DataFrame, k: int, start: int, options: KMeansOptions, vector: str) -> np.ndarray:
    """Random rows as the first centres of a start.

    They may hold equal rows, which leaves fewer than k centres; they are then drawn
    again with other seeds, up to ``REDRAWS`` times.
    """
    draws = KMeans(k=k, initMode="random", maxIter=0, featuresCol=vector, predictionCol="cluster")
    for draw in range(REDRAWS + 1):
        centres = np.array(draws.setSeed(options.seed + start + draw * options.starts).fit(data).clusterCenters())
        if len(centres) == k:
            break
    return centres


def _assign_and_add(starts: Sequence[np.ndarray]):
    """Sums and sizes of all clusters of all starts, and the cost of each start, over the rows of a task."""
    centres = np.concatenate(starts)
    half = np.einsum("ij,ij->i", centres, centres) / 2
    widths = [len(own) for own in starts]
    bounds = np.cumsum([0, *widths])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, costs = np.zeros(centres.shape), np.zeros(len(centres)), np.zeros(len(starts))
        for batch in batches:
            for values in _unpacked(batch):
                x = values.reshape(-1, centres.shape[1])
                # Half the squared distance, less half the row's own size, which changes no order.
                distance = half[:, None] - centres @ x.T
                least = np.stack([own.min(axis=0) for own in np.split(distance, bounds[1:-1])])
                member = distance == np.repeat(least, widths, axis=0)
                if np.count_nonzero(member) > least.size:  # of equally near centres, the first counts
                    for own in np.split(member, bounds[1:-1]):
                        own &= own.cumsum(axis=0) == 1
                costs += np.einsum("ij,ij->", x, x) + 2 * least.sum(axis=1)
                sums += member.astype(np.float64) @ x
                sizes += np.count_nonzero(member, axis=1)
        yield pa.record_batch([pa.array([c.tobytes()]) for c in (sums, sizes, costs)], names=["sums", "sizes", "costs"])

    return add


def _pass(data: DataFrame, starts: Sequence[np.ndarray], vector: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The mean of every start's clusters (an empty one keeps its centre) and every start's cost, in one pass over the rows."""
    blocks = data if data.columns[0] == "block" else _blocks(data, vector)
    parts = blocks.mapInArrow(_assign_and_add(starts), "sums binary, sizes binary, costs binary").collect()
    sums, sizes, costs = (sum(np.frombuffer(part[i]) for part in parts) for i in range(3))
    centres = np.concatenate(starts)
    means = np.where(sizes[:, None] > 0, sums.reshape(centres.shape) / np.maximum(sizes, 1)[:, None], centres)
    return np.split(means, np.cumsum([len(s) for s in starts])[:-1]), costs


def fit_kmeans_starts(
    data: DataFrame, ks: Sequence[int], options: KMeansOptions = KMeansOptions(), vector: str = "vector", parallelism: int = 4
) -> dict[int, list[tuple[np.ndarray, float]]]:
    """Centres and cost of every random start of every k.

    All starts move together: one pass over the rows serves each of them, and those
    whose centres have come to rest drop out.
    """
    wanted = [(k, start) for k in ks for start in range(options.starts)]
    # A random row of a random subset is a random row, so the draws need not read a large table again and again.
    rows, drawn = data.count(), data.select(array_to_vector(_values(data, vector)).alias("vector"))
    if rows > DRAWN_FROM:
        drawn = drawn.sample(DRAWN_FROM / rows, options.seed)
    drawn = drawn.persist()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        starts = list(pool.map(lambda w: _drawn_centres(drawn, *w, options, "vector"), wanted))
    drawn.unpersist()
    parts = max(math.ceil(rows * starts[0].shape[1] * 8 / PART_BYTES), min(parallelism, math.ceil(rows / BLOCK_ROWS)))
    # The rows of a large table are dealt in packed blocks, which are much less to move than single rows.
    blocks = _packed(_blocks(data, vector)).repartition(parts) if rows > DRAWN_FROM else _packed(_blocks(data, vector, parts))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    moving = list(range(len(starts)))
    for _ in range(options.max_iter):
        if not moving:
            break
        moved, _costs = _pass(blocks, [starts[i] for i in moving], vector)
        rest = []
        for i, centres in zip(moving, moved):
            if (((centres - starts[i]) ** 2).sum(axis=1) > options.tol**2).any():
                rest.append(i)
            starts[i] = centres
        moving = rest
    _moved, costs = _pass(blocks, starts, vector)
    blocks.unpersist()
    return {k: [(starts[i], float(costs[i])) for i, (own, _) in enumerate(wanted) if own == k] for k in ks}


def kept_start(starts: Sequence[tuple[np.ndarray, float]]) -> int:
    """The start with the lowest cost among those with the most centres, ties to the lower start."""
    return min(range(len(starts)), key=lambda i: (-len(starts[i][0]), starts[i][1], i))


# -- profiles ------------------------------------------------------------------


def cluster_means(assigned: DataFrame, names: Sequence[str], features: str = "features", by: Sequence[str] = ("k", "cluster")) -> DataFrame:
    """Mean of each feature per (k, cluster), long: (k, cluster, feature, col_index, value)."""
    by = list(by)
    means = assigned.groupBy(*by).agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(len(names))])
    rows = F.array(
        *[F.struct(F.lit(n).alias("feature"), F.lit(i).alias("col_index"), F.col(f"m{i}").alias("value")) for i, n in enumerate(names)]
    )
    return means.select(*by, F.inline(rows))


def cluster_profile(means: DataFrame) -> DataFrame:
    """Cluster means standardised across the clusters of each k (unweighted, population deviation; 0 if constant)."""
    w = Window.partitionBy("k", "feature")
    centred = F.col("value") - F.avg("value").over(w)
    sd = F.stddev_pop("value").over(w)
    z = F.when(sd == 0, F.lit(0.0)).otherwise(F.try_divide(centred, sd))
    return means.select("k", "cluster", "feature", z.alias("value"), F.col("col_index").cast("int"))


def centres_long(centres: dict[int, Sequence[Sequence[float]]], names: Sequence[str], spark) -> DataFrame:
    """(k, cluster, feature, centre_value) of fixed centres (k x features rows)."""
    rows = [
        (int(k), j, names[i], float(v)) for k, cs in centres.items() for j, c in enumerate(cs) for i, v in enumerate(c)
    ]
    return spark.createDataFrame(rows, "k int, cluster int, feature string, centre_value double")


def top_features(centres: DataFrame, n: int = 3) -> DataFrame:
    """The n largest centre coordinates per (k, cluster); rank 1 is the smallest of them.

    Among equal values the feature later in name order wins.
    """
    w = Window.partitionBy("k", "cluster").orderBy(F.col("centre_value").desc(), F.col("feature").desc())
    top = centres.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.select(
        "k",
        "cluster",
        (F.lit(n + 1) - F.col("_rn")).cast("int").alias("rank"),
        "feature",
        "centre_value",
        F.lit(1).alias("in_union"),
    )


def contrast(profile: DataFrame, top: DataFrame) -> DataFrame:
    """Profile rows of features that are top in any cluster of the same k."""
    union = top.select("k", "feature").distinct()
    return profile.join(union, ["k", "feature"], "left_semi")


def numeric_breakdown(assigned: DataFrame, top: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Per (k, cluster) mean and non-null count, in original units, of each numeric top feature."""
    union = [r["feature"] for r in top.select("feature").distinct().collect() if r["feature"] in set(numeric)]
    if not union:
        spark = assigned.sparkSession
        return spark.createDataFrame([], "k int, cluster int, feature string, mean_value double, rows_used bigint")
    aggs = []
    for f in union:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"a_{f}"), F.count(F.col(f)).alias(f"c_{f}")]
    per = assigned.groupBy("k", "cluster").agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"a_{f}").alias("mean_value"), F.col(f"c_{f}").alias("rows_used")) for f in union]
    )
    long = per.select("k", "cluster", F.inline(rows))
    return long.join(top.select("k", "feature").distinct(), ["k", "feature"], "left_semi").select(
        "k", "cluster", "feature", "mean_value", F.col("rows_used").cast("bigint")
    )


def flag_breakdown(assigned: DataFrame, top: DataFrame, names: Sequence[str], numeric: Sequence[str], raw: str = "raw_features") -> DataFrame:
    """Members per (k, cluster, feature, unscaled value) for the non-numeric top features."""
    union = sorted({r["feature"] for r in top.select("feature").distinct().collect()} - set(numeric))
    if not union:
        spark = assigned.sparkSession
        return spark.createDataFrame([], "k int, cluster int, feature string, value bigint, rows bigint")
    index = {n: i for i, n in enumerate(names)}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(raw)[index[f]].cast("bigint").alias("value")) for f in union])
    long = assigned.select("k", "cluster", F.inline(pairs))
    counted = long.groupBy("k", "cluster", "feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(top.select("k", "feature").distinct(), ["k", "feature"], "left_semi").select(
        "k", "cluster", "feature", F.coalesce(F.col("value"), F.lit(0)).alias("value"), "rows"
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Members per (k, cluster) beside the mean size of the non-empty clusters of that k."""
    sizes = assigned.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("k")
    return sizes.withColumn("mean_size", F.sum("rows").over(w) / F.count(F.lit(1)).over(w))


def cluster_report(top: DataFrame) -> DataFrame:
    """'Cluster <c>: f1, f2, f3' per (k, cluster), features in rank order."""
    ordered = top.groupBy("k", "cluster").agg(F.sort_array(F.collect_list(F.struct("rank", "feature"))).alias("_f"))
    names = F.array_join(F.transform(F.col("_f"), lambda s: s["feature"]), ", ")
    return ordered.select("k", "cluster", F.concat(F.lit("Cluster "), F.col("cluster").cast("string"), F.lit(": "), names).alias("line"))
