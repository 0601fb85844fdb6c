"""Laws of the fitted models and the streams, with light settings on small inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from venuelens.operators import segments as seg
from venuelens.plans import models, preparation, segments, streams
from venuelens.plans.stages import ScoringRun
from venuelens.sources.tables import MENU_SCHEMA, read_menu
from venuelens.sources.workspace import Workspace
from venuelens.streaming import menu_prices as mp
LIGHT_KMEANS = seg.KMeansOptions(starts=3, max_iter=100)


def test_kmeans_laws(spark, small_dir):
    sr = segments.SegmentRun(spark, small_dir, LIGHT_KMEANS)
    assigned = segments.kmeans_segments(spark, small_dir, LIGHT_KMEANS)
    starts = segments.kmeans_restarts(spark, small_dir, LIGHT_KMEANS).collect()
    for k in segments.KS:
        rows = [r for r in starts if r["k"] == k]
        kept = [r for r in rows if r["kept"] == 1]
        assert len(kept) == 1 and kept[0]["cost"] == min(r["cost"] for r in rows)
        assert all(r["cost"] >= 0 for r in rows)
        centres = sr.centres(k)
        features = sr.run.population_features().select("global_place_id", "features")
        members = assigned.where(F.col("k") == k).join(features, "global_place_id").collect()
        assert {r["cluster"] for r in members} == set(range(k))
        x, labels = np.array([r["features"] for r in members]), np.array([r["cluster"] for r in members])
        distance = ((x[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
        own = distance[np.arange(len(x)), labels]
        assert np.allclose(own, distance.min(axis=1)) and own.sum() == pytest.approx(kept[0]["cost"])
        tolerance = 0.01 * np.sqrt(x.var(axis=0).mean())
        means = np.array([x[labels == c].mean(axis=0) for c in range(k)])
        assert np.linalg.norm(means - centres, axis=1).max() <= tolerance


def test_stream_prices_equal_batch_whatever_the_batches(spark, small_dir, scratch):
    menu = read_menu(spark, small_dir)
    landing = f"{scratch}/menu_landing"
    parts = menu.randomSplit([0.2, 0.3, 0.5], seed=11)
    ws = Workspace(spark, f"{scratch}/menu_stream_ws")
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/part={i}")
        lines = mp.menu_line_stream(spark, f"{landing}/part=*/*.parquet", MENU_SCHEMA, files_per_trigger=1)
        mp.run_menu_price_stream(lines, ws, compact_every=2)
    got = mp.read_menu_prices(spark, ws)
    want = preparation.avg_main_price(spark, small_dir)
    joined = got.alias("g").join(want.alias("w"), "rest_key", "full")
    bad = joined.where("g.lines IS NULL OR w.lines IS NULL OR g.lines <> w.lines OR abs(g.avg_main_price - w.avg_main_price) > 1e-9")
    assert bad.count() == 0


def test_stream_job_restart_does_not_double_count(spark, small_dir):
    first = streams.stream_menu_prices(spark, small_dir).collect()
    second = streams.stream_menu_prices(spark, small_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_stream_encoding_equals_batch(spark, small_dir):
    from venuelens.plans import features

    streamed = streams.stream_encode_prospects(spark, small_dir)
    batch = features.encode_prospects(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_workspace_builds_once(spark, scratch):
    ws = Workspace(spark, f"{scratch}/ws_once")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert ws.stage("t", build).count() == 3
    assert ws.stage("t", build).count() == 3
    assert len(calls) == 1
