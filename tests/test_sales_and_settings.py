"""Rankings inside groups, scorecards under several settings, and models over time, against plain versions."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.sql import types as T
from venuelens.operators.qualify import QualifyOptions
from venuelens.operators.ranking import rank_in_groups
from venuelens.operators.segments import KMeansOptions
from venuelens.operators.updates import merge_drop
from venuelens.plans import models, scoring, segments
from venuelens.plans.stages import ScoringRun
LIGHT_KMEANS = KMeansOptions(starts=3, max_iter=100)


@pytest.mark.parametrize("values", [1, 3, 1000])
def test_ranks_equal_a_plain_count_of_higher_rows(spark, values):
    rnd = random.Random(values)
    rows = [(i, rnd.choice([None, None, None, "", "SE", " SE", "N"]), rnd.choice([None, *range(values)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, area string, v int").repartition(5)

    def rank(area, v):
        return 1 + sum(a == area and w is not None and (v is None or w > v) for _, a, w in rows)

    got = {r.id: r.place for r in rank_in_groups(df, "area", "v", "place").collect()}
    assert got == {i: rank(area, v) for i, area, v in rows}
    assert rank_in_groups(df.limit(0), "area", "v", "place").count() == 0


def test_each_setting_equals_its_own_scorecard(spark, small_dir):
    rows = scoring.compare_scorecard_settings(spark, small_dir).collect()
    got = {s: {r.global_place_id: (r.restaurant_key, r.score, r.score_rank) for r in rows if r.setting == s} for s in scoring.SETTINGS}
    options = {
        "default": QualifyOptions(),
        "independents": QualifyOptions(include_chains=False),
        "chains": QualifyOptions(include_independents=False),
        "busy": QualifyOptions(min_orders=1000),
    }
    for name, qualify in options.items():
        card = scoring.build_scorecard(spark, small_dir, qualify).select("global_place_id", "restaurant_key", "score", "score_rank")
        want = {r[0]: tuple(r)[1:] for r in card.collect()}
        assert {k: v[::2] for k, v in got[name].items()} == {k: v[::2] for k, v in want.items()}
        assert all(v[1] == pytest.approx(want[k][1]) for k, v in got[name].items())
    assert not got["neither"] and got["top_band"].keys() == got["default"].keys()
    assert max(v[1] for v in got["top_band"].values()) <= 1 and min(v[1] for v in got["top_band"].values()) >= 0


def test_duplicate_keys_name_their_qualified_records(spark, odd_dir):
    keys = {}
    for r in ScoringRun(spark, odd_dir).qualified().select("restaurant_key", "global_place_id").collect():
        keys.setdefault(r.restaurant_key, []).append(r.global_place_id)
    got = {r.restaurant_key: (r.records, r.global_place_ids) for r in scoring.scorecard_duplicate_keys(spark, odd_dir).collect()}
    assert got == {k: (len(ids), sorted(ids)) for k, ids in keys.items() if k is not None and len(ids) > 1}


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    """A copy of the input tables that a test can add to."""
    for name in ("partner_outlets", "partner_outlets_prev", "menu_items", "prospect_outlets", "prospect_drop_files"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_contrast_marks_three_top_features_per_segment(spark, small_dir):
    rows = segments.segment_contrast(spark, small_dir, LIGHT_KMEANS).collect()
    for k in segments.KS:
        own = [r for r in rows if r.k == k]
        assert len(own) == k * len({r.feature for r in own})
        assert all(sum(r.is_top for r in own if r.cluster == c) == 3 for c in range(k))
        assert all(any(r.is_top for r in own if r.feature == f) for f in {r.feature for r in own})


def test_a_drop_is_merged_column_by_column(spark):
    schema = T.StructType().add("global_place_id", T.StringType()).add("name", T.StringType()).add("x", T.DoubleType())
    # Made-up records: unchanged, changed to null, absent and new.
    known = spark.createDataFrame([("a", None, 1.0), ("b", "B", 2.0), ("c", "C", None)], schema)
    delivered = spark.createDataFrame([("a", "", 1.0), ("b", "b", None), ("d", "D", 4.0)], schema)
    got = {r.global_place_id: tuple(r)[1:] for r in merge_drop(known, delivered, schema).collect()}
    assert got == {
        "a": (None, 1.0, "unchanged", []),
        "b": ("b", None, "changed", ["name", "x"]),
        "c": ("C", None, "absent", []),
        "d": ("D", 4.0, "new", []),
    }


def test_unchanged_partners_stay_in_their_segment(spark, small_dir):
    rows = segments.segment_migration(spark, small_dir, LIGHT_KMEANS).collect()
    run = ScoringRun(spark, small_dir)
    both = run.qualified().join(run.qualified(models.PREVIOUS), "global_place_id", "left_semi").count()
    assert len(rows) == both * len(segments.KS) and all(r.moved == (r.cluster_before != r.cluster_now) for r in rows)
    old = {r.global_place_id: r.features for r in run.encoder().transform(run.qualified(models.PREVIOUS)).collect()}
    new = {r.global_place_id: r.features for r in run.train_features().collect()}
    assert not any(r.moved for r in rows if old[r.global_place_id] == new[r.global_place_id])


def test_clusterings_are_fitted_while_the_models_are_trained(spark, small_dir, monkeypatch):
    begun = threading.Event()
    monkeypatch.setattr(segments.SegmentRun, "fit_all", lambda _: begun.set())
    assert segments.SegmentRun(spark, small_dir, LIGHT_KMEANS).fit_beside(lambda: begun.wait(60))
