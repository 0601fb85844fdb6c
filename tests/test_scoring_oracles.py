"""Preparation and scorecard jobs agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from tests.support import assert_same
from venuelens.plans import preparation, scoring
from venuelens.plans import preparation_sql as psql
from venuelens.plans import scoring_sql as ssql

CASES = [
    (preparation.prepare_menus, psql.PREPARE_MENUS_SQL,
     ["rest_key", "item_name", "category", "item_price", "menu_file", "is_bundle"], []),
    (preparation.avg_main_price, psql.AVG_MAIN_PRICE_SQL, ["avg_main_price", "lines"], ["rest_key"]),
    (preparation.distinct_menu_rows, psql.DISTINCT_MENU_ROWS_SQL,
     ["rest_key", "item_name", "category", "item_price", "menu_file", "copies"], []),
    (preparation.prepare_partners, psql.PREPARE_PARTNERS_SQL,
     ["restaurant_key", "district_num", "restaurant_area", "cuisine", "online_ts", "in_operation_flag",
      "model_training_data", "platform_active", "avg_main_price", "total_rating", "total_rating_with_platform"],
     ["global_place_id"]),
    (preparation.prepare_prospects, psql.PREPARE_PROSPECTS_SQL,
     ["restaurant_key", "district_num", "restaurant_area", "cuisine", "online_ts", "model_training_data",
      "platform_active", "avg_main_price", "total_rating", "total_rating_with_platform"], ["global_place_id"]),
    (preparation.qualify_partners, psql.QUALIFY_PARTNERS_SQL,
     ["restaurant_key", "online_ts", "chain_flag", "decile_total_orders"], ["global_place_id"]),
    (preparation.qualification_funnel, psql.QUALIFICATION_FUNNEL_SQL, ["name", "rows"], ["step"]),
    (preparation.location_tag_counts, psql.LOCATION_TAG_COUNTS_SQL, ["tag_count"], ["global_place_id", "tag"]),
    (preparation.ingest_partner_drop, psql.INGEST_PARTNER_DROP_SQL,
     ["restaurant_key", "issues", "issue_count"], ["global_place_id"]),
    (preparation.ingest_prospect_drop, psql.INGEST_PROSPECT_DROP_SQL,
     ["has_key", "issues", "issue_count"], ["global_place_id"]),
    (preparation.extract_rated_partners, psql.EXTRACT_RATED_PARTNERS_SQL, ["maps_rating"], ["global_place_id"]),
    (scoring.build_scorecard, ssql.BUILD_SCORECARD_SQL,
     [c.strip() for c in ssql.SCORECARD_COLUMNS.replace("\n", " ").split(",")], ["global_place_id"]),
    (scoring.decile_distribution, ssql.DECILE_DISTRIBUTION_SQL,
     ["orders", "customers", "total_orders", "total_customers", "pcn_orders", "pcn_customers",
      "orders_per_customer", "pcn_orders_rolling", "band", "band_orders"], ["restaurant_key", "decile"]),
    (scoring.band_shares, ssql.BAND_SHARES_SQL,
     ["band_orders", "band_customers", "orders_pcn", "customers_pcn", "repeat_orders"], ["restaurant_key", "band"]),
]


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql, columns, key):
    con = duck_views(sf_dir)
    assert assert_same(job(spark, sf_dir), con, sql, columns, key) > 0


@pytest.mark.parametrize("job,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, columns, key):
    con = duck_views(odd_dir)
    assert_same(job(spark, odd_dir), con, sql, columns, key)
