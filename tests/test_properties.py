"""Properties that hold for any input: share sums, rank order, feature ranges, partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuelens.operators import scorecard
from venuelens.operators.features import FeatureEncoder, FeatureRoles
from venuelens.plans.stages import ScoringRun

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counts = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=5000)), min_size=10, max_size=10)


@SETTINGS
@given(st.lists(counts, min_size=1, max_size=6))
def test_decile_shares_add_to_100(spark, histograms):
    from tests.test_units import _card_rows

    entries = [(i, dict(zip(range(1, 11), h)), dict(zip(range(1, 11), h)), 1, 1) for i, h in enumerate(histograms)]
    dist = scorecard.decile_distribution(_card_rows(spark, entries))
    sums = dist.groupBy("restaurant_key").agg(F.sum("pcn_orders").alias("s"), F.max("total_orders").alias("t")).collect()
    for row in sums:
        if row["t"] == 0:
            assert row["s"] is None
        else:
            assert abs(row["s"] - 100.0) <= 0.05 + 1e-9


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=10, allow_nan=False), min_size=1, max_size=40))
def test_rank_is_monotone_and_ties_share_a_rank(spark, scores):
    df = spark.createDataFrame([(float(s),) for s in scores], "score double")
    ranked = sorted((r["score"], r["score_rank"]) for r in scorecard.rank_scores(df).collect())
    by_score = {}
    for s, r in ranked:
        by_score.setdefault(s, set()).add(r)
        assert 0 <= r <= 10
    assert all(len(v) == 1 for v in by_score.values())
    ranks = [r for _s, r in ranked]
    assert ranks == sorted(ranks)


def test_training_features_lie_in_unit_range(spark, small_dir):
    train = ScoringRun(spark, small_dir).train_features()
    values = train.select(F.explode("features").alias("v")).agg(F.min("v"), F.max("v")).collect()[0]
    assert values[0] >= 0.0 and values[1] <= 1.0


def test_scorecard_survives_repartitioning_and_column_order(spark, small_dir):
    qualified = ScoringRun(spark, small_dir).qualified()
    base = {r["global_place_id"]: (r["score"], r["score_rank"]) for r in scorecard.build_scorecard(qualified).collect()}
    shuffled = qualified.select(*reversed(qualified.columns)).repartition(5, "restaurant_name")
    again = {r["global_place_id"]: (r["score"], r["score_rank"]) for r in scorecard.build_scorecard(shuffled).collect()}
    assert base == again


def test_encoder_is_independent_of_row_order(spark):
    roles = FeatureRoles(flags=(), presence_flags=(), equals_flags=(), numeric=("x",), nominal=("c",), tags=("t",))
    rows = [(str(i), float(i % 7), ["u", "v", None][i % 3], ["a,b", "b", None][i % 3]) for i in range(30)]
    df = spark.createDataFrame(rows, "global_place_id string, x double, c string, t string")
    one = FeatureEncoder.fit(df, roles)
    two = FeatureEncoder.fit(df.orderBy(F.desc("global_place_id")).repartition(3), roles)
    assert (one.names, one.mins, one.maxs) == (two.names, two.mins, two.maxs)
