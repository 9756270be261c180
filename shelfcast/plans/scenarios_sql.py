"""DuckDB SQL reference queries for the scenario and budget jobs."""

from shelfcast.plans.shared_sql import (
    PLAN_ROWS_CTE,
    POSITIONS_WITH_TERMS_CTE,
    PROJECTED_STOCK_CTE,
    URGENCY_RANK_EXPR,
    to_money_sql,
    month_start_sql,
)

_FORECAST_TOTALS_CTE = f"""{POSITIONS_WITH_TERMS_CTE},
    totals AS (
        SELECT * FROM terms JOIN (
            SELECT sku, region, sum(forecast_units)::BIGINT AS forecast_total
            FROM planner_forecasts GROUP BY sku, region
        ) USING (sku, region)
    )"""

STOCKOUT_SCENARIOS = f"""
    WITH {POSITIONS_WITH_TERMS_CTE},
    demand AS (
        SELECT sku, region, date, unnest(['low', 'point', 'high']) AS scenario,
               unnest([sum(forecast_low), sum(forecast_units), sum(forecast_high)]) AS units
        FROM planner_forecasts GROUP BY sku, region, date
    ),
    run_down AS (
        SELECT *, greatest(0, s - sum(units)
                   OVER (PARTITION BY position_id, scenario ORDER BY date)) AS stock
        FROM terms JOIN demand USING (sku, region)
    )
    SELECT position_id, scenario, sku, region, min(date) FILTER (stock = 0) AS stockout_date,
           min(date) FILTER (a > 0 AND stock / a < 1.5) AS below_safety_date,
           greatest(0, sum(units) - greatest(0, s)) AS unmet_units,
           unmet_units * price_usd AS revenue_at_risk_usd
    FROM run_down GROUP BY position_id, scenario, sku, region, s, price_usd
"""

EXCESS_STOCK = f"""
    WITH {_FORECAST_TOTALS_CTE}
    SELECT position_id, sku, region, category, forecast_total,
           s - forecast_total - 3 * greatest(0, a) AS excess_units,
           excess_units * price_usd * 0.4 AS excess_cost_usd, forecast_total = 0 AS dead_stock
    FROM totals WHERE excess_units >= 1
"""

REGIONAL_TRANSFERS = """
    WITH listed AS (
        SELECT sku, region, floor(current_inventory - 3 * forecast_monthly_avg) AS spare,
               ceil(1.5 * forecast_monthly_avg - current_inventory) AS need
        FROM stock_positions
        WHERE sku IS NOT NULL AND region IS NOT NULL
          AND current_inventory >= 0 AND forecast_monthly_avg >= 0
        QUALIFY row_number() OVER (PARTITION BY sku, region ORDER BY position_id) = 1
    ),
    givers AS (
        SELECT *, sum(spare) OVER (PARTITION BY sku ORDER BY spare DESC, region) AS upto
        FROM listed WHERE spare > 0
    ),
    takers AS (
        SELECT *, sum(need) OVER (PARTITION BY sku ORDER BY need DESC, region) AS upto
        FROM listed WHERE need > 0
    )
    SELECT sku, g.region AS from_region, t.region AS to_region,
           (least(g.upto, t.upto) - greatest(g.upto - g.spare, t.upto - t.need))::BIGINT AS units
    FROM givers g JOIN takers t USING (sku) WHERE units > 0
"""

ROLLING_ORDER_SCHEDULE = f"""
    WITH RECURSIVE {PROJECTED_STOCK_CTE},
    months AS (
        SELECT p.*, w, moq, row_number() OVER (PARTITION BY position_id ORDER BY date) AS step
        FROM projected p JOIN terms USING (position_id) WHERE p.a > 0 AND moq > 0
    ),
    schedule(position_id, step, opening, receipt, closing) AS (
        SELECT position_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, greatest(0, s) FROM terms
        UNION ALL
        SELECT m.position_id, m.step, p.closing,
               CASE WHEN p.closing - demand < 1.5 * a
                    THEN ceil((3 * a - (p.closing - demand)) / moq) * moq ELSE 0 END AS top_up,
               p.closing - demand + top_up
        FROM schedule p JOIN months m ON m.position_id = p.position_id AND m.step = p.step + 1
    )
    SELECT position_id, sku, region, date AS month, opening AS opening_stock, demand,
           receipt::BIGINT AS receipt_units, closing AS closing_stock,
           CASE WHEN receipt > 0 THEN date - 7 * w END AS order_date
    FROM schedule JOIN months USING (position_id, step)
"""

POLICY_SCENARIOS = f"""
    WITH {_FORECAST_TOTALS_CTE},
    mixes AS (
        SELECT mix, (2 + mix // 6)::DOUBLE AS target_cover,
               (1 + mix // 2 % 3 / 2)::DOUBLE AS safety_cover, (mix % 2 * 4)::INT AS delay_weeks
        FROM range(18) numbers(mix)
    ),
    orders AS (
        SELECT mix, price_usd,
               a * target_cover - greatest(0, s - a * ((w + delay_weeks) / 4)) AS short,
               CASE WHEN short > 0 THEN ceil(short / moq) * moq ELSE moq END AS quantity
        FROM (SELECT *, unnest(range(18)) AS mix FROM totals WHERE moq > 0) JOIN mixes USING (mix)
        WHERE c < target_cover OR (a > 0 AND greatest(0, s - forecast_total) / a < safety_cover)
    )
    SELECT target_cover, safety_cover, delay_weeks, count(quantity) AS orders_needed,
           coalesce(sum(quantity), 0)::BIGINT AS total_units,
           coalesce(sum(quantity * price_usd * 0.4), 0) AS total_value_usd
    FROM mixes LEFT JOIN orders USING (mix) GROUP BY ALL
"""

PURCHASE_CALENDAR = f"""
    WITH {PLAN_ROWS_CTE},
    orders AS (
        SELECT *, greatest(order_date, DATE '2024-12-01') AS placed FROM plan WHERE order_needed
    ),
    events AS (
        SELECT region, category, {month_start_sql("placed")} AS month, 1 AS orders, order_qty AS units,
               coalesce(order_value_usd, 0) AS spend, 0 AS arriving
        FROM orders
        UNION ALL
        SELECT region, category, {month_start_sql("placed + 7 * lead_time_weeks")}, 0, 0, 0, order_qty
        FROM orders
    )
    SELECT region, category, month, sum(orders)::BIGINT AS orders_placed,
           sum(units)::BIGINT AS units_placed, {to_money_sql("spend")}::DOUBLE AS spend_usd,
           sum(arriving)::BIGINT AS units_arriving,
           sum({to_money_sql("spend")}) OVER (PARTITION BY region, category ORDER BY month)::DOUBLE
               AS cumulative_spend_usd
    FROM events GROUP BY region, category, month
"""

COMBINED_PURCHASE_ORDERS = f"""
    WITH {PLAN_ROWS_CTE}
    SELECT sku, {month_start_sql("greatest(arrival - 7 * w, DATE '2024-12-01')")} AS month, moq,
           count(*) AS orders, sum(ceil(greatest(short, 0)))::BIGINT AS required_units,
           sum(quantity)::BIGINT AS separate_units,
           greatest((required_units + moq - 1) // moq, 1) * moq AS combined_units,
           separate_units - combined_units AS saved_units
    FROM sized WHERE needed GROUP BY 1, 2, 3
"""

FUNDED_ORDERS = f"""
    WITH {PLAN_ROWS_CTE}
    SELECT position_id, sku, region, urgency, row_number() OVER queue AS priority, order_value_usd,
           ({to_money_sql("order_value_usd")} OVER queue)::DOUBLE AS cumulative_value_usd,
           2 * {to_money_sql("order_value_usd")} OVER queue <= {to_money_sql("order_value_usd")} OVER () AS funded
    FROM plan WHERE order_needed AND order_value_usd > 0
    WINDOW queue AS (ORDER BY {URGENCY_RANK_EXPR}, coverage_months, position_id)
"""

AFFORDABLE_TARGET_COVER = f"""
    WITH {POSITIONS_WITH_TERMS_CTE},
    quantities AS (
        SELECT region, k, price_usd,
               ceil(greatest(0, a * (k / 100) - greatest(0, s - a * (w / 4))) / moq) * moq AS units
        FROM (SELECT *, unnest(range(301)) AS k FROM terms)
        WHERE region IS NOT NULL AND a > 0 AND price_usd > 0 AND moq > 0
    ),
    costs AS (
        SELECT region, k, sum(units * price_usd * 0.4) AS cost_usd,
               sum(units)::BIGINT AS total_units, count(*) FILTER (units > 0) AS orders_placed
        FROM quantities GROUP BY region, k
    ),
    budgets AS (SELECT region, 0.6 * cost_usd AS budget_usd FROM costs WHERE k = 300)
    SELECT region, budget_usd, k / 100 AS target_cover, cost_usd, total_units, orders_placed
    FROM costs JOIN budgets USING (region) WHERE cost_usd <= budget_usd + 0.001
    QUALIFY k = max(k) OVER (PARTITION BY region)
"""
