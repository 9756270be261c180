"""DuckDB SQL reference queries for the replenishment jobs."""

from shelfcast.plans.shared_sql import (
    DEDUPLICATED_REPORTS_CTE,
    PLAN_ROWS_CTE,
    PROJECTED_STOCK_CTE,
    URGENCY_RANK_EXPR,
    round_exact_sql,
    to_money_sql,
    round_scaled_sql,
)

REPLENISHMENT_PLAN = f"WITH {PLAN_ROWS_CTE} SELECT * FROM plan"

PLANNER_LIST = f"""
    WITH {PLAN_ROWS_CTE}
    SELECT row_number() OVER (ORDER BY {URGENCY_RANK_EXPR}, coverage_months, position_id) AS priority,
           * EXCLUDE (safety_stock_months, target_cover_months, order_needed)
    FROM plan
"""

URGENCY_SUMMARY = f"""
    WITH {PLAN_ROWS_CTE}
    SELECT urgency, {URGENCY_RANK_EXPR}::INT AS urgency_rank, count(*) AS skus,
           sum(order_qty)::BIGINT AS total_units,
           coalesce({to_money_sql("order_value_usd")}, 0)::DOUBLE AS total_value
    FROM plan GROUP BY urgency ORDER BY urgency_rank
"""

ORDER_TOTALS = f"""
    WITH {PLAN_ROWS_CTE}
    SELECT count(*) AS orders_needed, coalesce(sum(order_qty), 0)::BIGINT AS total_units,
           coalesce({to_money_sql("order_value_usd")}, 0)::DOUBLE AS total_value_usd
    FROM plan WHERE order_needed
"""

_SERIES_JOIN_CONDITION = "o.sku = p.sku AND o.region = p.region"
_VALIDATION_RULES = (
    ("missing_key", True, "sku IS NULL OR region IS NULL"),
    ("missing_stock", True, "current_inventory IS NULL"),
    ("missing_demand", True, "forecast_monthly_avg IS NULL"),
    (
        "no_forecast",
        True,
        f"NOT EXISTS (FROM planner_forecasts o WHERE {_SERIES_JOIN_CONDITION})",
    ),
    ("bad_moq", True, "sku IN (SELECT sku FROM order_minimums WHERE moq < 1)"),
    (
        "repeated_position",
        False,
        f"(SELECT count(*) FROM stock_positions o WHERE {_SERIES_JOIN_CONDITION}) > 1",
    ),
    (
        "repeated_forecast_date",
        False,
        f"(SELECT count(*) > count(DISTINCT date) FROM planner_forecasts o WHERE {_SERIES_JOIN_CONDITION})",
    ),
    ("missing_price", False, "price_usd IS NULL"),
    ("missing_cover", False, "coverage_months IS NULL"),
    ("default_moq", False, "NOT EXISTS (FROM order_minimums o WHERE o.sku = p.sku)"),
    (
        "default_lead_time",
        False,
        "NOT EXISTS (FROM lead_times o WHERE o.category = p.category)",
    ),
)

PLANNER_INPUT_PROBLEMS = " UNION ALL ".join(
    f"""SELECT position_id, '{rule_name}' AS problem, sku, region, {is_blocking} AS blocking
        FROM stock_positions p WHERE {condition}"""
    for rule_name, is_blocking, condition in _VALIDATION_RULES
)

INVENTORY_PROJECTION = f"""
    WITH {PROJECTED_STOCK_CTE},
    covered AS (SELECT *, CASE WHEN a > 0 THEN stock / a ELSE 99 END AS cover FROM projected)
    SELECT position_id, sku, region, date AS month, demand::DOUBLE AS demand,
           {round_exact_sql("stock", 0)} AS stock_end, {round_exact_sql("cover", 1)} AS coverage_months,
           stock = 0 AS out_of_stock, cover < 1.5 AS below_safety
    FROM covered
"""

DISPUTED_STOCK_FIGURES = f"""
    WITH {DEDUPLICATED_REPORTS_CTE},
    counts AS (
        SELECT sku, region, first(current_inventory ORDER BY date DESC) AS counted
        FROM kept WHERE current_inventory IS NOT NULL GROUP BY ALL
    ),
    means AS (SELECT sku, region, avg(forecast_units) AS mean FROM planner_forecasts GROUP BY ALL),
    compared AS (
        SELECT position_id, sku, region, price_usd, unnest([1, 1, forecast_monthly_avg]) AS units,
               unnest(['current_inventory', 'forecast_monthly_avg', 'coverage_months']) AS figure,
               unnest([current_inventory, forecast_monthly_avg, coverage_months]) AS listed,
               unnest([counted, mean,
                       {round_scaled_sql("current_inventory / nullif(forecast_monthly_avg, 0)", 1)}
               ]) AS expected
        FROM stock_positions
        LEFT JOIN counts USING (sku, region) LEFT JOIN means USING (sku, region)
    )
    SELECT * EXCLUDE (price_usd, units), listed - expected AS gap,
           abs((listed - expected) * units) * price_usd * 0.4 AS gap_cost_usd
    FROM compared WHERE abs(listed - expected) > 0.1::DOUBLE * abs(expected)
"""
