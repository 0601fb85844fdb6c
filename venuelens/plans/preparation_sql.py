"""Check SQL (DuckDB dialect) for the preparation jobs, used by the tests.

Each constant computes, over views named like the input tables, the columns
a job promises.  The SQL is written independently of the Spark code so the
two can check each other.
"""

from __future__ import annotations

BUNDLE_TEST = """(
    coalesce(lower(item_name) LIKE '%for %' OR lower(item_name) LIKE '%meal%' OR lower(item_name) LIKE '%set%'
    OR lower(item_name) LIKE '%persons%' OR lower(item_name) LIKE '%deal%' OR lower(item_name) LIKE '%family%'
    OR lower(item_name) LIKE '%bundle%' OR lower(item_name) LIKE '%feast%' OR lower(item_name) LIKE '%combo%'
    OR lower(item_name) LIKE '%dozen%', false))"""

MENUS_CTE = f"""menus AS (
    SELECT *, CASE WHEN {BUNDLE_TEST} THEN 1 ELSE 0 END AS is_bundle FROM menu_items
)"""

PRICES_CTE = """prices AS (
    SELECT rest_key, avg(item_price) AS avg_main_price, count(*)::BIGINT AS lines
    FROM menus WHERE category = 'main' AND is_bundle = 0 AND item_price IS NOT NULL
    GROUP BY rest_key
)"""

ONLINE_TS = """CASE
    WHEN regexp_full_match(online_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(online_date, '%Y-%m-%d')
    WHEN regexp_full_match(online_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(online_date, '%Y-%m-%d %H:%M:%S')
    END"""

RATING_MEAN_4 = """(coalesce(maps_rating, 0) + coalesce(courier_a_rating, 0) + coalesce(courier_b_rating, 0)
    + coalesce(guide_rating, 0)) / nullif((maps_rating IS NOT NULL)::INT + (courier_a_rating IS NOT NULL)::INT
    + (courier_b_rating IS NOT NULL)::INT + (guide_rating IS NOT NULL)::INT, 0)"""

RATING_MEAN_5 = """(coalesce(maps_rating, 0) + coalesce(courier_a_rating, 0) + coalesce(courier_b_rating, 0)
    + coalesce(guide_rating, 0) + coalesce(platform_rating, 0)) / nullif((maps_rating IS NOT NULL)::INT
    + (courier_a_rating IS NOT NULL)::INT + (courier_b_rating IS NOT NULL)::INT + (guide_rating IS NOT NULL)::INT
    + (platform_rating IS NOT NULL)::INT, 0)"""


def prepared_outlets_cte(table: str, name: str, is_prospect: bool) -> str:
    """CTE ``name`` of prepared rows of an outlet table (needs the menus and prices CTEs)."""
    platform = "NULL::DOUBLE AS platform_rating, NULL::BIGINT AS platform_reviews," if is_prospect else ""
    tenure = (
        "NULL::INT AS in_operation_flag"
        if is_prospect
        else "CASE WHEN online_ts <= (max(online_ts) OVER () - INTERVAL 1 YEAR) THEN 1 END AS in_operation_flag"
    )
    return f"""{name}_raw AS (
    SELECT o.* EXCLUDE (restaurant_district, cuisine_secondary, total_rating), {platform}
        nullif(restaurant_district, '') AS restaurant_district,
        nullif(cuisine_secondary, '') AS cuisine_secondary,
        try_cast(nullif(regexp_replace(restaurant_district, '[^0-9]', '', 'g'), '') AS BIGINT) AS district_num,
        regexp_replace(restaurant_district, '[0-9]+', '', 'g') AS restaurant_area,
        [cuisine_primary, coalesce(nullif(cuisine_secondary, ''), '')] AS cuisine,
        {ONLINE_TS} AS online_ts
    FROM {table} o
), {name} AS (
    SELECT r.*, {tenure},
        {0 if is_prospect else 1} AS model_training_data,
        (restaurant_key IS NOT NULL)::INT AS platform_active,
        p.avg_main_price,
        {RATING_MEAN_4} AS total_rating,
        {RATING_MEAN_5} AS total_rating_with_platform
    FROM {name}_raw r LEFT JOIN prices p ON r.restaurant_key = p.rest_key
)"""


def qualified_cte(prepared: str, name: str, min_orders: int = 100) -> str:
    return f"""{name} AS (
    SELECT * FROM {prepared}
    WHERE in_operation_flag = 1 AND grocery_flag = 0 AND chain_flag IN (0, 1)
      AND decile_total_orders >= {int(min_orders)}
)"""


PREPARE_MENUS_SQL = f"""WITH {MENUS_CTE}
SELECT rest_key, item_name, category, item_price, menu_file, is_bundle FROM menus"""

AVG_MAIN_PRICE_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}
SELECT rest_key, avg_main_price, lines FROM prices"""

DISTINCT_MENU_ROWS_SQL = """SELECT rest_key, item_name, category, item_price, menu_file, count(*)::BIGINT AS copies
FROM menu_items GROUP BY ALL"""

PREPARED_COLUMNS = """global_place_id, restaurant_key, district_num, restaurant_area,
    cuisine, online_ts, model_training_data, platform_active,
    avg_main_price, total_rating, total_rating_with_platform"""

PREPARE_PARTNERS_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)}
SELECT {PREPARED_COLUMNS}, in_operation_flag FROM prepared"""

PREPARE_PROSPECTS_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('prospect_outlets', 'prepared', True)}
SELECT {PREPARED_COLUMNS} FROM prepared"""

QUALIFY_PARTNERS_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')}
SELECT global_place_id, restaurant_key, online_ts, chain_flag, decile_total_orders FROM qualified"""

QUALIFICATION_FUNNEL_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
flags AS (
    SELECT coalesce(in_operation_flag = 1, false) AS a,
           coalesce(grocery_flag = 0, false) AS b,
           coalesce(chain_flag IN (0, 1), false) AS c,
           coalesce(decile_total_orders >= 100, false) AS d
    FROM prepared
)
SELECT 1 AS step, 'all' AS name, count(*)::BIGINT AS rows FROM flags
UNION ALL SELECT 2, 'in_operation', count_if(a)::BIGINT FROM flags
UNION ALL SELECT 3, 'not_grocery', count_if(a AND b)::BIGINT FROM flags
UNION ALL SELECT 4, 'chain_kind', count_if(a AND b AND c)::BIGINT FROM flags
UNION ALL SELECT 5, 'min_orders', count_if(a AND b AND c AND d)::BIGINT FROM flags"""

LOCATION_TAG_COUNTS_SQL = """WITH outlets AS (
    SELECT global_place_id, maps_location_types FROM partner_outlets
    UNION ALL SELECT global_place_id, maps_location_types FROM prospect_outlets
), pieces AS (
    SELECT global_place_id,
        translate(regexp_replace(unnest(string_split(maps_location_types, ',')), '^\\s+', ''), '- ', '__') AS tag
    FROM outlets WHERE maps_location_types IS NOT NULL
)
SELECT global_place_id, tag, count(*)::INT AS tag_count FROM pieces GROUP BY ALL"""

DATE_OK = f"({ONLINE_TS}) IS NOT NULL"

INGEST_PARTNER_DROP_SQL = f"""WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_key) AS key_records FROM partner_outlets
), flags AS (
    SELECT global_place_id, restaurant_key,
        list_sort(list_filter([
            CASE WHEN online_date IS NOT NULL AND NOT {DATE_OK} THEN 'bad_online_date' END,
            CASE WHEN restaurant_key IS NOT NULL AND key_records > 1 THEN 'duplicate_key' END,
            CASE WHEN restaurant_key IS NULL THEN 'null_key' END], lambda x: x IS NOT NULL)) AS issues
    FROM keyed
)
SELECT global_place_id, restaurant_key, issues, len(issues)::INT AS issue_count
FROM flags"""

INGEST_PROSPECT_DROP_SQL = f"""WITH partner_keys AS (
    SELECT DISTINCT restaurant_key FROM partner_outlets WHERE restaurant_key IS NOT NULL
), flags AS (
    SELECT p.global_place_id, (p.restaurant_key IS NOT NULL)::INT AS has_key,
        list_sort(list_filter([
            CASE WHEN p.online_date IS NOT NULL AND NOT {DATE_OK} THEN 'bad_online_date' END,
            CASE WHEN k.restaurant_key IS NOT NULL THEN 'current_partner' END], lambda x: x IS NOT NULL)) AS issues
    FROM prospect_outlets p LEFT JOIN partner_keys k ON p.restaurant_key = k.restaurant_key
)
SELECT global_place_id, has_key, issues, len(issues)::INT AS issue_count
FROM flags"""

EXTRACT_RATED_PARTNERS_SQL = """SELECT global_place_id, maps_rating FROM partner_outlets WHERE maps_rating IS NOT NULL"""
