"""Drop audits agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from tests.support import assert_same
from venuelens.plans import audits
from venuelens.plans import audits_sql as asql

CASES = [
    (audits.snapshot_diff, asql.SNAPSHOT_DIFF_SQL,
     ["restaurant_key_old", "restaurant_key_new", "score_old", "score_new", "score_diff", "change"], ["global_place_id"]),
    (audits.top_movers, asql.TOP_MOVERS_SQL, ["global_place_id", "score_old", "score_new", "score_diff"], ["rank"]),
    (audits.describe_score_change, asql.DESCRIBE_SCORE_CHANGE_SQL,
     ["count", "mean", "std", "min", "q25", "median", "q75", "max"], []),
    (audits.change_counts, asql.CHANGE_COUNTS_SQL, ["rows"], ["change"]),
    (audits.column_profile, asql.COLUMN_PROFILE_SQL,
     ["rows", "nulls", "non_nulls", "null_rate", "zero_rate"], ["snapshot", "column"]),
    (audits.rating_histogram, asql.RATING_HISTOGRAM_SQL, ["lower", "upper", "rows"], ["snapshot", "bin"]),
    (audits.score_histogram, asql.SCORE_HISTOGRAM_SQL, ["rows"], ["snapshot", "bin"]),
    (audits.snapshot_score_box, asql.SNAPSHOT_SCORE_BOX_SQL,
     ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"], ["snapshot"]),
    (audits.rating_drop_rate, asql.RATING_DROP_RATE_SQL, ["pairs", "dropped", "rate"], []),
    (audits.lookup_prev_rating, asql.LOOKUP_PREV_RATING_SQL, ["restaurant_key", "prev_maps_rating"], ["global_place_id"]),
    (audits.patch_rating_from_prev, asql.PATCH_RATING_FROM_PREV_SQL, ["maps_rating_before", "maps_rating"], ["global_place_id"]),
    (audits.scores_fallen_to_zero, asql.SCORES_FALLEN_TO_ZERO_SQL,
     ["score_old", "score_new", "top_orders_pcn_scaled_old", "top_orders_pcn_scaled_new",
      "top_customers_pcn_scaled_old", "top_customers_pcn_scaled_new", "total_rating_old", "total_rating_new"],
     ["global_place_id"]),
    (audits.snapshot_audit, asql.SNAPSHOT_AUDIT_SQL, ["value"], ["metric"]),
]


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, sf_dir, job, sql, columns, key):
    con = duck_views(sf_dir)
    assert_same(job(spark, sf_dir), con, sql, columns, key)


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql_on_odd_rows(spark, odd_dir, job, sql, columns, key):
    con = duck_views(odd_dir)
    assert_same(job(spark, odd_dir), con, sql, columns, key)
