"""Check SQL (DuckDB dialect) for the scorecard jobs, used by the tests."""

from __future__ import annotations

from venuelens.plans.preparation_sql import MENUS_CTE, PRICES_CTE, prepared_outlets_cte, qualified_cte


def _sum(measure: str, deciles) -> str:
    return " + ".join(f"coalesce(decile_{d}_{measure}, 0)" for d in deciles)


def _key_sum(measure: str, deciles) -> str:
    return f"(sum({_sum(measure, deciles)}) OVER (PARTITION BY restaurant_key))"


def _weighted(measure: str) -> str:
    return " + ".join(f"{d} * coalesce(decile_{d}_{measure}, 0)" for d in range(1, 11))


def _pct(num: str, den: str) -> str:
    return f"round_even((({num})::DOUBLE / nullif({den}, 0)) * 100 * 100, 0) / 100"


def _finite(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN 0.0 ELSE ({expr}) END"


def _scaled(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN max({col}) OVER () = min({col}) OVER () THEN 0.0 "
        f"ELSE ({col} - min({col}) OVER ()) / (max({col}) OVER () - min({col}) OVER ()) END"
    )


TOP = (9, 10)
ALL = tuple(range(1, 11))


def scorecard_cte(qualified: str, name: str) -> str:
    """CTE ``name``: the scorecard of the qualified rows in CTE ``qualified``."""
    return f"""{name}_metrics AS (
    SELECT *,
        {_pct(_key_sum('orders', TOP), _key_sum('orders', ALL))} AS top_orders_pcn,
        {_pct(_key_sum('customers', TOP), _key_sum('customers', ALL))} AS top_customers_pcn,
        coalesce(round_even((({_key_sum('orders', TOP)})::DOUBLE / nullif({_key_sum('customers', TOP)}, 0)) * 100, 0) / 100, 0.0)
            AS top_repeat_orders,
        {_finite(f"({_weighted('orders')})::DOUBLE / nullif(decile_total_orders, 0)")} AS mean_decile_order,
        {_finite(f"({_weighted('customers')})::DOUBLE / nullif(decile_total_customers, 0)")} AS mean_decile_customer
    FROM {qualified}
), {name}_scored AS (
    SELECT *,
        {_scaled('top_orders_pcn')} AS top_orders_pcn_scaled,
        {_scaled('top_customers_pcn')} AS top_customers_pcn_scaled,
        {_scaled('top_repeat_orders')} AS top_repeat_orders_scaled,
        (mean_decile_order + mean_decile_customer) / 2 AS score
    FROM {name}_metrics
), {name}_edges AS (
    SELECT list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))
        AS edges FROM {name}_scored
), {name} AS (
    SELECT s.*,
        CASE WHEN s.score IS NULL OR len(e.edges) < 2 THEN 0
             ELSE greatest(1, len(list_filter(e.edges, lambda x: x < s.score))) END::INT AS score_rank
    FROM {name}_scored s CROSS JOIN {name}_edges e
)"""


SCORECARD_COLUMNS = """global_place_id, restaurant_key, restaurant_name, cuisine, restaurant_district,
    decile_total_customers, avg_main_price, restaurant_decile, top_orders_pcn, top_customers_pcn,
    top_repeat_orders, total_rating_with_platform, mean_decile_order, mean_decile_customer,
    top_orders_pcn_scaled, top_customers_pcn_scaled, top_repeat_orders_scaled, score, score_rank"""


def scorecard_with(table: str, name: str) -> str:
    """CTE chain ending in a scorecard CTE ``name`` over partner table ``table``."""
    return ",\n".join(
        [
            prepared_outlets_cte(table, f"{name}_prepared", False),
            qualified_cte(f"{name}_prepared", f"{name}_qualified"),
            scorecard_cte(f"{name}_qualified", name),
        ]
    )


BUILD_SCORECARD_SQL = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {scorecard_with('partner_outlets', 'card')}
SELECT {SCORECARD_COLUMNS} FROM card"""


KEY_HISTOGRAM_CTE = (
    """qualified_long AS (
    SELECT q.restaurant_key, d.decile,
        coalesce(CASE d.decile """
    + " ".join(f"WHEN {d} THEN decile_{d}_orders" for d in ALL)
    + """ END, 0) AS o,
        coalesce(CASE d.decile """
    + " ".join(f"WHEN {d} THEN decile_{d}_customers" for d in ALL)
    + """ END, 0) AS c
    FROM qualified q CROSS JOIN (SELECT unnest(range(1, 11)) AS decile) d
    WHERE q.restaurant_key IS NOT NULL
), per_decile AS (
    SELECT restaurant_key, decile, sum(o)::BIGINT AS orders, sum(c)::BIGINT AS customers,
        CASE WHEN decile <= 4 THEN 'bottom' WHEN decile <= 8 THEN 'mid' ELSE 'top' END AS band
    FROM qualified_long GROUP BY restaurant_key, decile
)"""
)

QUALIFIED_PREFIX = f"""WITH {MENUS_CTE}, {PRICES_CTE}, {prepared_outlets_cte('partner_outlets', 'prepared', False)},
{qualified_cte('prepared', 'qualified')}"""

DECILE_DISTRIBUTION_SQL = f"""{QUALIFIED_PREFIX}, {KEY_HISTOGRAM_CTE}, totals AS (
    SELECT *, sum(orders) OVER (PARTITION BY restaurant_key)::BIGINT AS total_orders,
        sum(customers) OVER (PARTITION BY restaurant_key)::BIGINT AS total_customers,
        sum(orders) OVER (PARTITION BY restaurant_key, band)::BIGINT AS band_orders
    FROM per_decile
), shares AS (
    SELECT *, {_pct('orders', 'total_orders')} AS pcn_orders,
        {_pct('customers', 'total_customers')} AS pcn_customers,
        orders::DOUBLE / nullif(customers, 0) AS orders_per_customer
    FROM totals
)
SELECT restaurant_key, decile::INT AS decile, orders, customers, total_orders, total_customers, pcn_orders,
    pcn_customers, orders_per_customer,
    CASE WHEN decile = 1 THEN NULL
         ELSE pcn_orders + lag(pcn_orders) OVER (PARTITION BY restaurant_key ORDER BY decile) END AS pcn_orders_rolling,
    band, band_orders
FROM shares"""

BAND_SHARES_SQL = f"""{QUALIFIED_PREFIX}, {KEY_HISTOGRAM_CTE}, bands AS (
    SELECT restaurant_key, band, sum(orders)::BIGINT AS band_orders, sum(customers)::BIGINT AS band_customers
    FROM per_decile GROUP BY ALL
)
SELECT restaurant_key, band, band_orders, band_customers,
    {_pct('band_orders', 'sum(band_orders) OVER (PARTITION BY restaurant_key)')} AS orders_pcn,
    {_pct('band_customers', 'sum(band_customers) OVER (PARTITION BY restaurant_key)')} AS customers_pcn,
    coalesce(round_even((band_orders::DOUBLE / nullif(band_customers, 0)) * 100, 0) / 100, 0.0) AS repeat_orders
FROM bands"""
