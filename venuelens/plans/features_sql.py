"""Check SQL (DuckDB dialect) for the feature jobs, used by the tests.

Fixed flag and numeric features are one SELECT each; learned indicator and
tag features come from a vocabulary table crossed with the records.
"""

from __future__ import annotations

from venuelens.operators.features import FeatureRoles
from venuelens.plans.preparation_sql import MENUS_CTE, PRICES_CTE, prepared_outlets_cte, qualified_cte

ROLES = FeatureRoles()


def _fixed_expressions() -> list[tuple[str, str]]:
    out = [(c, f"{c}::DOUBLE") for c in ROLES.flags]
    out += [(name, f"({src} IS NOT NULL)::INT::DOUBLE") for name, src in ROLES.presence_flags]
    out += [(name, f"coalesce({src} = '{value}', false)::INT::DOUBLE") for name, src, value in ROLES.equals_flags]
    out += [(c, f"{c}::DOUBLE") for c in ROLES.numeric]
    return out


TAGS = """list_transform(coalesce(string_split(maps_location_types, ','), []),
    lambda p: lower(replace('maps_location_types_' || translate(regexp_replace(p, '^\\s+', ''), '- ', '__'), ' ', '_')))"""


def _vocab_cte(source: str, name: str) -> str:
    parts = [
        f"SELECT DISTINCT lower(replace('{c}_' || {c}, ' ', '_')) AS feature, 'indicator' AS kind, '{c}' AS source_column "
        f"FROM {source} WHERE {c} IS NOT NULL"
        for c in ROLES.nominal
    ]
    parts.append(
        f"SELECT DISTINCT unnest({TAGS}) AS feature, 'tag' AS kind, 'maps_location_types' AS source_column FROM {source}"
    )
    return f"{name} AS (\n    " + "\n    UNION ".join(parts) + "\n)"


def _raw_cte(source: str, vocab: str, name: str) -> str:
    fixed = [
        f"SELECT global_place_id, '{f}' AS feature, coalesce({expr}, 0.0) AS raw FROM {source}"
        for f, expr in _fixed_expressions()
    ]
    nominal_value = "CASE v.source_column " + " ".join(f"WHEN '{c}' THEN s.{c}" for c in ROLES.nominal) + " END"
    learned = f"""SELECT s.global_place_id, v.feature,
        CASE WHEN v.kind = 'indicator'
             THEN coalesce(lower(replace(v.source_column || '_' || {nominal_value}, ' ', '_')) = v.feature, false)::INT::DOUBLE
             ELSE len(list_filter(s.tag_names, lambda n: n = v.feature))::DOUBLE END AS raw
    FROM (SELECT *, {TAGS} AS tag_names FROM {source}) s CROSS JOIN {vocab} v"""
    return f"{name} AS (\n    " + "\n    UNION ALL ".join(fixed + [learned]) + "\n)"


def _ranges_cte(raw: str, name: str) -> str:
    return f"{name} AS (SELECT feature, min(raw) AS mn, max(raw) AS mx FROM {raw} GROUP BY feature)"


def _scaled(raw: str, ranges: str) -> str:
    return f"""SELECT r.global_place_id, r.feature,
    CASE WHEN g.mx = g.mn THEN r.raw - g.mn ELSE (r.raw - g.mn) / (g.mx - g.mn) END AS value
FROM {raw} r JOIN {ranges} g USING (feature)"""


FEATURE_PREFIX = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')},
{prepared_outlets_cte('prospect_outlets', 'prospects', True)},
{_vocab_cte('qualified', 'vocab')},
{_raw_cte('qualified', 'vocab', 'train_raw')},
{_ranges_cte('train_raw', 'ranges')},
{_raw_cte('prospects', 'vocab', 'prospect_raw')}"""

FIT_FEATURE_ENCODER_SQL = f"""{FEATURE_PREFIX}
{_scaled('train_raw', 'ranges')}"""

ENCODE_PROSPECTS_SQL = f"""{FEATURE_PREFIX}
{_scaled('prospect_raw', 'ranges')}"""

POPULATION_FEATURES_SQL = f"""{FEATURE_PREFIX}
{_scaled('train_raw', 'ranges')}
UNION ALL
{_scaled('prospect_raw', 'ranges')}"""

_FIXED_KINDS = [(c, "flag", c) for c in ROLES.flags]
_FIXED_KINDS += [(n, "flag", s) for n, s in ROLES.presence_flags]
_FIXED_KINDS += [(n, "flag", s) for n, s, _v in ROLES.equals_flags]
_FIXED_KINDS += [(c, "numeric", c) for c in ROLES.numeric]
FIXED_NAMES = "(VALUES " + ", ".join(f"('{n}', '{k}', '{s}')" for n, k, s in _FIXED_KINDS) + ") f(feature, kind, source_column)"

FEATURE_NAME_MAP_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')},
indicators AS (
    {" UNION ALL ".join(f"SELECT lower(replace('{c}_' || {c}, ' ', '_')) AS feature, 'indicator' AS kind, '{c}' AS source_column, {c} AS v FROM qualified WHERE {c} IS NOT NULL" for c in ROLES.nominal)}
), tags AS (
    SELECT lower(replace('maps_location_types_' || t, ' ', '_')) AS feature, 'tag' AS kind,
        'maps_location_types' AS source_column, t AS v
    FROM (SELECT unnest(list_transform(coalesce(string_split(maps_location_types, ','), []),
        lambda p: translate(regexp_replace(p, '^\\s+', ''), '- ', '__'))) AS t FROM qualified)
)
SELECT feature, kind, source_column, NULL::VARCHAR AS source_value FROM {FIXED_NAMES}
UNION ALL
SELECT feature, kind, source_column, min(v) AS source_value FROM (SELECT * FROM indicators UNION ALL SELECT * FROM tags)
GROUP BY ALL"""

FEATURE_SCHEMA_AUDIT_SQL = f"""{FEATURE_PREFIX},
{_vocab_cte('prospects', 'prospect_vocab')}
SELECT coalesce(t.feature, p.feature) AS feature,
    CASE WHEN p.feature IS NULL THEN 'absent_in_prospects' ELSE 'unseen_in_training' END AS status
FROM (SELECT feature FROM vocab) t FULL OUTER JOIN (SELECT feature FROM prospect_vocab) p ON t.feature = p.feature
WHERE t.feature IS NULL OR p.feature IS NULL"""

SCORING_POPULATION_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')},
{prepared_outlets_cte('prospect_outlets', 'prospects', True)}
SELECT global_place_id, restaurant_key, model_training_data, NULL::INT AS in_operation_flag FROM prospects
UNION ALL
SELECT global_place_id, restaurant_key, model_training_data, in_operation_flag FROM qualified"""

def _features_with_target() -> str:
    from venuelens.plans.scoring_sql import scorecard_cte

    return f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')},
{scorecard_cte('qualified', 'card')}
SELECT global_place_id, restaurant_key, score, score_rank FROM card"""


FEATURES_WITH_TARGET_SQL = _features_with_target()

EXTRACT_AREA_POPULATION_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')},
{prepared_outlets_cte('prospect_outlets', 'prospects', True)}
SELECT global_place_id, restaurant_area, platform_active FROM (
    SELECT global_place_id, restaurant_area, platform_active FROM prospects
    UNION ALL SELECT global_place_id, restaurant_area, platform_active FROM qualified
) WHERE restaurant_area = 'SE'"""

CATEGORY_COUNTS_SQL = """SELECT "column", value, count(*)::BIGINT AS rows FROM (
    SELECT 'hygiene_rating' AS "column", hygiene_rating AS value FROM partner_outlets
    UNION ALL SELECT 'rural_classification', rural_classification FROM partner_outlets
    UNION ALL SELECT 'restaurant_segment', restaurant_segment FROM partner_outlets
    UNION ALL SELECT 'maps_open_status', maps_open_status FROM partner_outlets
) WHERE value IS NOT NULL GROUP BY ALL"""
