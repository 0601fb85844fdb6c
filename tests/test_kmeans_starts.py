"""All random starts of k-means share their passes over the rows and end where MLlib's own fits end."""

import numpy as np
from pyspark.sql import functions as F

from venuelens.operators import segments as seg


def test_rows_are_dealt_evenly_in_blocks_and_ties_go_to_the_first_centre(spark):
    rows = [([float(i % 7), float(i % 2)],) for i in range(3000)]
    data = spark.createDataFrame(rows, "features array<double>").coalesce(1)
    blocks = seg._blocks(data, "features", 4).select(F.spark_partition_id().alias("part"), F.length("block").alias("bytes"))
    sizes = [r.n for r in blocks.groupBy("part").agg(F.sum("bytes").alias("n")).collect()]
    assert len(sizes) == 4 and sum(sizes) == 3000 * 16 and max(sizes) - min(sizes) <= 16 * 4
    same = np.array([[1.0, 0.0], [1.0, 0.0], [5.0, 1.0]])
    (moved,), costs = seg._pass(seg._blocks(data, "features", 4), [same], "features")
    x = np.array([r[0] for r in rows])
    distance = ((x[:, None] - same) ** 2).sum(axis=2)
    nearest = distance.argmin(axis=1)
    assert np.allclose(moved, [x[nearest == 0].mean(axis=0), same[1], x[nearest == 2].mean(axis=0)])
    assert np.isclose(costs[0], distance.min(axis=1).sum())


def test_first_centres_of_a_large_table_are_rows_of_it(spark, monkeypatch):
    monkeypatch.setattr(seg, "DRAWN_FROM", 50)
    data = spark.range(500).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"))
    fitted = seg.fit_kmeans_starts(data, (3,), seg.KMeansOptions(starts=4, max_iter=0), "features")
    assert len(fitted[3]) == 4
    for centres, _cost in fitted[3]:
        assert len({tuple(c) for c in centres}) == 3
        assert all(c[0] in range(500) and c[1] == 1 for c in centres)


def test_packed_blocks_are_small_and_give_the_same_means(spark):
    data = spark.range(3000).select(F.array(*[(F.col("id") % 50 == i).cast("double") for i in range(40)]).alias("features"))
    blocks = seg._blocks(data, "features")
    packed = seg._packed(blocks)
    assert packed.agg(F.sum(F.length("block"))).first()[0] < 3000 * 40 * 8 / 5
    starts = [np.eye(40)[:3], np.eye(40)[5:7]]
    plain, small = seg._pass(blocks, starts, "features"), seg._pass(packed, starts, "features")
    assert np.allclose(np.concatenate(plain[0]), np.concatenate(small[0])) and np.allclose(plain[1], small[1])
