"""Feature jobs agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from tests.support import assert_same
from venuelens.plans import features
from venuelens.plans import features_sql as fsql

CASES = [
    (features.fit_feature_encoder, fsql.FIT_FEATURE_ENCODER_SQL, ["value"], ["global_place_id", "feature"]),
    (features.encode_prospects, fsql.ENCODE_PROSPECTS_SQL, ["value"], ["global_place_id", "feature"]),
    (features.population_features, fsql.POPULATION_FEATURES_SQL, ["value"], ["global_place_id", "feature"]),
    (features.feature_name_map, fsql.FEATURE_NAME_MAP_SQL, ["kind", "source_column", "source_value"], ["feature"]),
    (features.feature_schema_audit, fsql.FEATURE_SCHEMA_AUDIT_SQL, ["status"], ["feature"]),
    (features.scoring_population, fsql.SCORING_POPULATION_SQL,
     ["restaurant_key", "model_training_data", "in_operation_flag"], ["global_place_id"]),
    (features.features_with_target, fsql.FEATURES_WITH_TARGET_SQL,
     ["restaurant_key", "score", "score_rank"], ["global_place_id"]),
    (features.extract_area_population, fsql.EXTRACT_AREA_POPULATION_SQL,
     ["restaurant_area", "platform_active"], ["global_place_id"]),
]


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_features_match_sql(spark, sf_dir, job, sql, columns, key):
    con = duck_views(sf_dir)
    assert_same(job(spark, sf_dir), con, sql, columns, key)


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_features_match_sql_on_odd_rows(spark, odd_dir, job, sql, columns, key):
    con = duck_views(odd_dir)
    assert_same(job(spark, odd_dir), con, sql, columns, key)
