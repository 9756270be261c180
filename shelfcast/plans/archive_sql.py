"""DuckDB reference queries for the forecast archive jobs."""

from shelfcast.plans.shared_sql import (
    LATEST_REPORTS_CTE,
    MONTHLY_ACTUALS_CTE,
    PRICE_USD_EXPR,
    month_start_sql,
    risk,
    round_scaled_sql,
)

_LATEST_RUNS_CTE = """
    newest AS (
        SELECT * FROM forecast_archive
        QUALIFY run_date = max(run_date) OVER (PARTITION BY sku, region)
    )"""

_FORECAST_ACTUAL_PAIRS_CTE = f"""{MONTHLY_ACTUALS_CTE},
    pairs AS (
        SELECT f.*, actual, forecast_units - actual AS miss
        FROM forecast_archive f JOIN actuals a
          ON a.sku = f.sku AND a.region = f.region AND a.month = {month_start_sql("f.date")}
    )"""

INVENTORY_POSITION = f"""
    WITH {LATEST_REPORTS_CTE}, {_LATEST_RUNS_CTE},
    averages AS (
        SELECT sku, region, sum(forecast_units) / count(*) AS mean FROM newest GROUP BY ALL
    )
    SELECT sku, region, product_name, category, {PRICE_USD_EXPR} AS price_usd, current_inventory,
           mean AS forecast_monthly_avg,
           {round_scaled_sql("current_inventory / nullif(mean, 0)", 1)} AS coverage_months,
           {risk("coverage_months")} AS risk_level
    FROM latest JOIN averages USING (sku, region)
"""

FORECAST_ACCURACY = f"""
    WITH {_FORECAST_ACTUAL_PAIRS_CTE}
    SELECT region, (1 + date_diff('month', run_date, date))::INT AS horizon, count(*) AS pairs,
           sum(actual) AS actual_units, avg(abs(miss)) AS mean_abs_error,
           sum(abs(miss)) / nullif(sum(actual), 0) AS weighted_error,
           sum(miss) / nullif(sum(actual), 0) AS bias,
           avg((actual BETWEEN forecast_low AND forecast_high)::INT) AS interval_hit_rate
    FROM pairs GROUP BY ALL
"""

FORECAST_BIAS_ALERTS = f"""
    WITH {_FORECAST_ACTUAL_PAIRS_CTE},
    standing AS (
        SELECT * FROM pairs WHERE run_date <= date AND day(date) = 1
        QUALIFY run_date = max(run_date) OVER (PARTITION BY sku, region, date)
    )
    SELECT sku, region, count(*) AS months, sum(miss) AS total_error,
           sum(abs(miss)) / count(*) AS mean_abs_error,
           total_error / nullif(mean_abs_error, 0) AS tracking_signal,
           CASE WHEN total_error > 0 THEN 'too high' ELSE 'too low' END AS direction
    FROM standing GROUP BY sku, region HAVING months >= 6 AND abs(tracking_signal) > 4
"""

FORECAST_REVISIONS = """
    SELECT n.sku, n.region, n.date, n.run_date, p.run_date AS previous_run_date,
           p.forecast_units AS previous_units, n.forecast_units,
           n.forecast_units - p.forecast_units AS change_units,
           change_units / nullif(p.forecast_units, 0) * 100 AS change_pct,
           n.forecast_units < p.forecast_low OR n.forecast_units > p.forecast_high AS left_interval
    FROM forecast_archive n ASOF JOIN forecast_archive p
      ON n.sku = p.sku AND n.region = p.region AND n.date = p.date AND n.run_date > p.run_date
"""

_OUTLOOK_AGGREGATES = """month, sum(actual) AS actual_units, sum(forecast)::BIGINT AS forecast_units,
           count(DISTINCT (sku, added.region)) AS series_count"""

DEMAND_OUTLOOK = f"""
    WITH {LATEST_REPORTS_CTE}, {_LATEST_RUNS_CTE},
    added AS (
        SELECT sku, region, l.category, {month_start_sql("h.date")} AS month,
               greatest(h.units_sold, 0) AS actual, 0 AS forecast
        FROM demand_history h JOIN latest l USING (sku, region)
        UNION ALL
        SELECT sku, region, l.category, {month_start_sql("f.date")}, 0, forecast_units
        FROM newest f JOIN latest l USING (sku, region)
        WHERE {month_start_sql("f.date")} > {month_start_sql("l.date")}
    )
    SELECT 'category' AS level, region, category, {_OUTLOOK_AGGREGATES}
    FROM added GROUP BY region, category, month
    UNION ALL SELECT 'region', region, NULL, {_OUTLOOK_AGGREGATES} FROM added GROUP BY region, month
    UNION ALL SELECT 'total', NULL, NULL, {_OUTLOOK_AGGREGATES} FROM added GROUP BY month
"""

SAFETY_STOCK_FROM_ERRORS = f"""
    WITH {_FORECAST_ACTUAL_PAIRS_CTE}, {LATEST_REPORTS_CTE},
    errors AS (
        SELECT sku, region, count(*) AS pairs, sqrt(avg(miss * miss)) AS rms_error,
               1.5 * avg(forecast_units) AS flat_policy_units
        FROM pairs GROUP BY sku, region HAVING count(*) >= 6
    )
    SELECT sku, region, pairs, coalesce(t.lead_time_weeks, 12) AS lead_time_weeks, rms_error,
           1.645 * rms_error * sqrt(greatest(0, coalesce(t.lead_time_weeks, 12)) / 4)
               AS safety_units,
           flat_policy_units
    FROM errors JOIN latest USING (sku, region) LEFT JOIN lead_times t USING (category)
"""
