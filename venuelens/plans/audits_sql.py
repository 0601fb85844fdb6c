"""Check SQL (DuckDB dialect) for the drop audits, used by the tests."""

from __future__ import annotations

from venuelens.plans.preparation_sql import MENUS_CTE, PRICES_CTE, RATING_MEAN_4
from venuelens.plans.scoring_sql import scorecard_with
from venuelens.sources.tables import PARTNER_SCHEMA
from venuelens.operators.audit import NUMERIC_TYPES

CARDS = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {scorecard_with('partner_outlets_prev', 'old')},
{scorecard_with('partner_outlets', 'new')}"""

DIFF_CTE = """diff AS (
    SELECT coalesce(o.global_place_id, n.global_place_id) AS global_place_id,
        o.restaurant_key AS restaurant_key_old, n.restaurant_key AS restaurant_key_new,
        o.score AS score_old, n.score AS score_new, n.score - o.score AS score_diff,
        CASE WHEN o.restaurant_name IS NOT NULL AND n.restaurant_name IS NOT NULL THEN 'both'
             WHEN n.restaurant_name IS NULL THEN 'removed' ELSE 'new' END AS change
    FROM old o FULL OUTER JOIN new n ON o.global_place_id = n.global_place_id
)"""

SNAPSHOT_DIFF_SQL = f"""{CARDS}, {DIFF_CTE}
SELECT * FROM diff"""

TOP_MOVERS_SQL = f"""{CARDS}, {DIFF_CTE}
SELECT (row_number() OVER (ORDER BY score_diff DESC, global_place_id))::INT AS rank,
    global_place_id, score_old, score_new, score_diff
FROM diff WHERE change = 'both' AND score_diff IS NOT NULL
ORDER BY score_diff DESC, global_place_id LIMIT 10"""

DESCRIBE_SCORE_CHANGE_SQL = f"""{CARDS}, {DIFF_CTE}, d AS (SELECT score_diff AS x FROM diff WHERE change = 'both')
SELECT count(x)::BIGINT AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
    min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM d"""

CHANGE_COUNTS_SQL = f"""{CARDS}, {DIFF_CTE}
SELECT change, count(*)::BIGINT AS rows FROM diff GROUP BY change"""


def _profile_select(table: str, snapshot: str) -> str:
    parts = []
    for field in PARTNER_SCHEMA.fields:
        numeric = isinstance(field.dataType, NUMERIC_TYPES)
        zero = f"count_if({field.name} = 0)::DOUBLE / nullif(count(*), 0)" if numeric else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{snapshot}' AS snapshot, '{field.name}' AS \"column\", count(*)::BIGINT AS rows, "
            f"count_if({field.name} IS NULL)::BIGINT AS nulls, count({field.name})::BIGINT AS non_nulls, "
            f"count_if({field.name} IS NULL)::DOUBLE / nullif(count(*), 0) AS null_rate, {zero} AS zero_rate "
            f"FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_select("partner_outlets", "current") + "\nUNION ALL " + _profile_select(
    "partner_outlets_prev", "previous"
)

RATING_HISTOGRAM_SQL = """WITH r AS (
    SELECT 'current' AS snapshot, maps_rating AS x FROM partner_outlets
    UNION ALL SELECT 'previous', maps_rating FROM partner_outlets_prev
), binned AS (
    SELECT snapshot, least(floor(x / 0.5) + 1, 10)::INT AS bin FROM r WHERE x >= 0 AND x <= 5
), grid AS (
    SELECT s.snapshot, b.bin::INT AS bin FROM (VALUES ('current'), ('previous')) s(snapshot)
    CROSS JOIN (SELECT unnest(range(1, 11)) AS bin) b
)
SELECT g.snapshot, g.bin, 0.5 * (g.bin - 1) AS lower, 0.5 * g.bin AS upper, count(b.bin)::BIGINT AS rows
FROM grid g LEFT JOIN binned b ON g.snapshot = b.snapshot AND g.bin = b.bin
GROUP BY g.snapshot, g.bin"""

SCORE_HISTOGRAM_SQL = f"""{CARDS}, s AS (
    SELECT 'previous' AS snapshot, score AS x FROM old UNION ALL SELECT 'current', score FROM new
), binned AS (
    SELECT snapshot, least(floor(x) + 1, 10)::INT AS bin FROM s WHERE x >= 0 AND x <= 10
), grid AS (
    SELECT s.snapshot, b.bin::INT AS bin FROM (VALUES ('current'), ('previous')) s(snapshot)
    CROSS JOIN (SELECT unnest(range(1, 11)) AS bin) b
)
SELECT g.snapshot, g.bin, count(b.bin)::BIGINT AS rows
FROM grid g LEFT JOIN binned b ON g.snapshot = b.snapshot AND g.bin = b.bin
GROUP BY g.snapshot, g.bin"""


def box_sql(values_cte: str, group: str) -> str:
    """Box-plot numbers per ``group`` over CTE ``v(group, x)`` defined by ``values_cte``."""
    return f"""{values_cte}, q AS (
    SELECT {group}, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3
    FROM v WHERE x IS NOT NULL GROUP BY ALL
)
SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
    count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v USING ({group}) WHERE x IS NOT NULL
GROUP BY ALL"""


SNAPSHOT_SCORE_BOX_SQL = box_sql(
    f"""{CARDS}, v AS (SELECT 'previous' AS snapshot, score AS x FROM old UNION ALL SELECT 'current', score FROM new)""",
    "snapshot",
)

RATING_DROP_RATE_SQL = """SELECT count(*)::BIGINT AS pairs,
    count_if(p.maps_rating IS NOT NULL AND p.maps_rating <> 0 AND c.maps_rating = 0)::BIGINT AS dropped,
    count_if(p.maps_rating IS NOT NULL AND p.maps_rating <> 0 AND c.maps_rating = 0)::DOUBLE / nullif(count(*), 0) AS rate
FROM partner_outlets_prev p JOIN partner_outlets c ON p.global_place_id = c.global_place_id"""

PREV_LATEST_CTE = """prev_latest AS (
    SELECT restaurant_key, maps_rating AS prev_maps_rating FROM (
        SELECT restaurant_key, maps_rating,
            row_number() OVER (PARTITION BY restaurant_key ORDER BY global_place_id DESC) AS rn
        FROM partner_outlets_prev WHERE restaurant_key IS NOT NULL
    ) WHERE rn = 1
)"""

LOOKUP_PREV_RATING_SQL = f"""WITH {PREV_LATEST_CTE}
SELECT c.global_place_id, c.restaurant_key, p.prev_maps_rating
FROM partner_outlets c LEFT JOIN prev_latest p ON c.restaurant_key = p.restaurant_key"""

PATCH_RATING_FROM_PREV_SQL = f"""WITH {PREV_LATEST_CTE}
SELECT c.global_place_id, c.maps_rating AS maps_rating_before, p.prev_maps_rating AS maps_rating
FROM partner_outlets c LEFT JOIN prev_latest p ON c.restaurant_key = p.restaurant_key"""

SCORES_FALLEN_TO_ZERO_SQL = f"""{CARDS}, {DIFF_CTE}
SELECT d.global_place_id, d.score_old, d.score_new,
    o.top_orders_pcn_scaled AS top_orders_pcn_scaled_old, n.top_orders_pcn_scaled AS top_orders_pcn_scaled_new,
    o.top_customers_pcn_scaled AS top_customers_pcn_scaled_old,
    n.top_customers_pcn_scaled AS top_customers_pcn_scaled_new,
    (SELECT {RATING_MEAN_4} FROM partner_outlets_prev x WHERE x.global_place_id = d.global_place_id) AS total_rating_old,
    (SELECT {RATING_MEAN_4} FROM partner_outlets x WHERE x.global_place_id = d.global_place_id) AS total_rating_new
FROM diff d LEFT JOIN old o USING (global_place_id) LEFT JOIN new n USING (global_place_id)
WHERE d.score_new = 0 AND d.score_old IS NOT NULL AND d.score_old <> 0"""

SNAPSHOT_AUDIT_SQL = f"""{CARDS}, {DIFF_CTE}, m AS (
    SELECT 'rows_previous' AS metric, (SELECT count(*) FROM partner_outlets_prev)::DOUBLE AS value
    UNION ALL SELECT 'rows_current', (SELECT count(*) FROM partner_outlets)::DOUBLE
    UNION ALL SELECT 'scorecard_previous', (SELECT count(*) FROM old)::DOUBLE
    UNION ALL SELECT 'scorecard_current', (SELECT count(*) FROM new)::DOUBLE
    UNION ALL SELECT 'new', (SELECT count_if(change = 'new') FROM diff)::DOUBLE
    UNION ALL SELECT 'removed', (SELECT count_if(change = 'removed') FROM diff)::DOUBLE
    UNION ALL SELECT 'both', (SELECT count_if(change = 'both') FROM diff)::DOUBLE
    UNION ALL SELECT 'mean_score_diff', (SELECT avg(score_diff) FROM diff WHERE change = 'both')
    UNION ALL SELECT 'median_score_diff', (SELECT quantile_cont(score_diff, 0.5) FROM diff WHERE change = 'both')
    UNION ALL SELECT 'ratings_dropped_to_zero', (SELECT count_if(p.maps_rating IS NOT NULL AND p.maps_rating <> 0
        AND c.maps_rating = 0) FROM partner_outlets_prev p JOIN partner_outlets c USING (global_place_id))::DOUBLE
    UNION ALL SELECT 'maps_rating_null_rate_previous', (SELECT count_if(maps_rating IS NULL)::DOUBLE / count(*) FROM partner_outlets_prev)
    UNION ALL SELECT 'maps_rating_null_rate_current', (SELECT count_if(maps_rating IS NULL)::DOUBLE / count(*) FROM partner_outlets)
)
SELECT metric, value FROM m"""
