"""DuckDB SQL reference queries for the standard reports."""

from shelfcast.plans.shared_sql import HISTORY_METRICS_CTE, to_money_sql


def _decimal_mean(column: str) -> str:
    sum_tenths = f"sum(round({column} * 10)::BIGINT)"
    count = f"count({column})"
    return f"sign({sum_tenths}) * ((2 * abs({sum_tenths}) + {count}) // (2 * {count})) / 10"


_SNAPSHOT_CTE = f"""{HISTORY_METRICS_CTE},
    snapshot AS (
        SELECT region, category, sku, product_name, current_inventory,
               rolling_3m_avg AS avg_monthly_demand, cover AS coverage_months, inventory_risk
        FROM metrics WHERE date = (SELECT max(date) FROM demand_history)
    )"""

MONTHLY_SUMMARY = f"""
    WITH {HISTORY_METRICS_CTE}
    SELECT region, category, sku, product_name, year, month, month_name,
           sum(units_sold) AS total_units, {to_money_sql("revenue_usd")}::DOUBLE AS total_revenue_usd,
           {_decimal_mean("rolling_3m_avg")} AS avg_3m_demand,
           {_decimal_mean("cover")} AS avg_coverage_months,
           max(inventory_risk) AS inventory_risk, max(current_inventory) AS current_inventory
    FROM metrics GROUP BY ALL
"""

INVENTORY_RISK_SNAPSHOT = f"""
    WITH {_SNAPSHOT_CTE} SELECT * FROM snapshot ORDER BY coverage_months NULLS LAST, region, sku
"""

REGIONAL_PERFORMANCE = f"""
    WITH {HISTORY_METRICS_CTE}
    SELECT region, category, year, sum(units_sold) AS total_units,
           round({to_money_sql("revenue_usd")})::DOUBLE AS total_revenue_usd,
           count(DISTINCT sku) AS active_skus
    FROM metrics GROUP BY ALL ORDER BY region, category NULLS LAST, year
"""

RISK_DISTRIBUTION = f"""
    WITH {_SNAPSHOT_CTE}
    SELECT inventory_risk, count(*) AS sku_regions,
           round_even(count(*) / (SELECT count(*) FROM snapshot) * 100, 0)::INT AS share_pct
    FROM snapshot GROUP BY inventory_risk ORDER BY sku_regions DESC, inventory_risk
"""

LOWEST_COVER = f"""
    WITH {_SNAPSHOT_CTE}
    SELECT row_number() OVER (ORDER BY coverage_months NULLS LAST, region, sku)::INT AS place, *
    FROM snapshot ORDER BY place LIMIT 10
"""

TOP_SKUS_BY_REVENUE = f"""
    WITH {HISTORY_METRICS_CTE},
    totals AS (
        SELECT sku, product_name, round({to_money_sql("revenue_usd")})::DOUBLE AS total_revenue_usd
        FROM metrics GROUP BY ALL
    )
    SELECT row_number() OVER (
               ORDER BY total_revenue_usd DESC NULLS LAST, sku, product_name NULLS LAST
           )::INT AS place, *
    FROM totals ORDER BY place LIMIT 5
"""

AUDIT_TOTALS = f"""
    WITH {HISTORY_METRICS_CTE}
    SELECT count(*) AS row_count, count(DISTINCT sku) AS distinct_skus,
           min(date) AS first_date, max(date) AS last_date,
           coalesce(string_agg(DISTINCT region, ',' ORDER BY region), '') AS regions,
           coalesce(string_agg(DISTINCT category, ',' ORDER BY category), '') AS categories,
           coalesce(sum(units_sold), 0) AS total_units,
           coalesce({to_money_sql("revenue_usd")}, 0)::DOUBLE AS total_revenue_usd
    FROM metrics
"""
