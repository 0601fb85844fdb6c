"""Delimited round trips, stored metrics, role audits and the shape of the main plans."""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from tests.support import assert_same
from venuelens.plans import audits, features, preparation, scoring
from venuelens.plans.stages import ScoringRun
from venuelens.plans import features_sql as fsql
from venuelens.sources.sinks import append_run_metrics, read_run_metrics, write_delimited, write_report
from venuelens.sources.tables import PARTNER_SCHEMA, SchemaMismatch, read_delimited_drop, read_partners


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delimited_round_trip_binds_by_name(spark, small_dir, scratch):
    drop = read_partners(spark, small_dir)
    path = f"{scratch}/drop_csv"
    # Columns are written in reverse order: the reader must bind them by header name.
    write_delimited(drop.select(*reversed(drop.columns)), path)
    back = read_delimited_drop(spark, path, PARTNER_SCHEMA).select(*drop.columns)
    key_cols = ["global_place_id", "restaurant_key", "decile_total_orders", "maps_rating", "online_date"]
    want = sorted(tuple(r) for r in drop.select(*key_cols).collect())
    got = sorted(tuple(r) for r in back.select(*key_cols).collect())
    # Empty text and null tokens both read back as null in a delimited file.
    norm = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
    assert norm(got) == norm(want)


def test_delimited_reader_rejects_missing_columns(spark, scratch):
    path = f"{scratch}/short_csv"
    spark.createDataFrame([("a", "1")], "global_place_id string, restaurant_key string").write.option("header", True).csv(path)
    with pytest.raises(SchemaMismatch):
        read_delimited_drop(spark, path, PARTNER_SCHEMA)


def test_text_report_and_metrics_log(spark, scratch):
    lines = spark.createDataFrame([(3, 1, "Cluster 1: a, b, c"), (3, 0, "Cluster 0: x, y, z")], "k int, cluster int, line string")
    write_report(lines.orderBy("cluster"), f"{scratch}/report", partition_by=["k"])
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/report/k=3").collect()) == ["Cluster 0: x, y, z", "Cluster 1: a, b, c"]
    table = f"{scratch}/metrics"
    m1 = spark.createDataFrame([("m", "r2", 0.1, 0)], "model string, metric string, value double, step int")
    m2 = spark.createDataFrame([("m", "r2", 0.2, 0)], "model string, metric string, value double, step int")
    append_run_metrics(m1, "run-a", table)
    append_run_metrics(m1, "run-b", table)
    append_run_metrics(m2, "run-a", table)
    got = {r["run_id"]: r["value"] for r in read_run_metrics(spark, table).collect()}
    assert got == {"run-a": 0.2, "run-b": 0.1}


def test_category_counts_match_sql(spark, small_dir):
    assert_same(features.category_counts(spark, small_dir), duck_views(small_dir), fsql.CATEGORY_COUNTS_SQL, ["rows"], ["column", "value"])


def test_every_prepared_column_has_a_role(spark, small_dir):
    audit = features.column_role_audit(spark, small_dir).collect()
    roles = {r["column"]: r["role"] for r in audit}
    assert roles["maps_location_types"] == "nested" and roles["url"] == "flag" and roles["decile_1_orders"] == "unused"
    assert [c for c, r in roles.items() if r == "unassigned"] == []


@pytest.mark.parametrize(
    "job",
    [scoring.build_scorecard, scoring.decile_distribution, audits.snapshot_diff, audits.column_profile,
     preparation.location_tag_counts, features.population_features],
    ids=lambda j: j.__name__,
)
def test_main_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_menu_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(preparation.avg_main_price(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,main)" in plan or "EqualTo(category,main)" in plan
    assert "ReadSchema: struct<rest_key:bigint,item_name:string,category:string,item_price:double>" in plan


def test_location_tags_need_no_shuffle(spark, small_dir):
    assert "Exchange" not in _plan(preparation.location_tag_counts(spark, small_dir))


def test_decile_views_shuffle_once(spark, small_dir):
    qualified = ScoringRun(spark, small_dir).qualified()
    from venuelens.operators.scorecard import decile_distribution

    plan = _plan(decile_distribution(qualified))
    assert plan.count("Exchange hashpartitioning") == 1

