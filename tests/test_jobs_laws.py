"""Laws of the jobs that have no SQL check: approximate ranks, search, combined predictions, segments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from venuelens.operators import segments as seg
from venuelens.plans import models, scoring, segments
from venuelens.plans.stages import ScoringRun
LIGHT_KMEANS = seg.KMeansOptions(starts=2, max_iter=20)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_ranks_stay_within_one(spark, small_dir, scale):
    folder = small_dir.replace("sf0.001", scale)
    exact = {r["global_place_id"]: (r["score"], r["score_rank"]) for r in scoring.build_scorecard(spark, folder).collect()}
    approx = {r["global_place_id"]: (r["score"], r["score_rank"]) for r in scoring.score_rank_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, (score, rank) in approx.items():
        assert abs(rank - exact[key][1]) <= 1
    ordered = sorted(approx.values())
    assert [r for _s, r in ordered] == sorted(r for _s, r in ordered)
    ties = {}
    for s, r in ordered:
        ties.setdefault(s, set()).add(r)
    assert all(len(v) == 1 for v in ties.values())


def test_fitted_segment_views(spark, small_dir):
    profile = segments.segment_profile(spark, small_dir)
    spread = profile.groupBy("k", "feature").agg(F.avg("value").alias("m")).collect()
    assert all(abs(r["m"]) < 1e-9 for r in spread)
    top = segments.segment_top_features(spark, small_dir)
    per_cluster = {(r["k"], r["cluster"]): r["count"] for r in top.groupBy("k", "cluster").count().collect()}
    assert set(v for v in per_cluster.values()) == {3}
    lines = segments.segment_report(spark, small_dir).collect()
    assert all(r["line"].startswith(f"Cluster {r['cluster']}: ") for r in lines)
