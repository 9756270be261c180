"""DuckDB SQL equivalents of the forecasting jobs that do not need a fitted model."""

from shelfcast.plans.shared_sql import month_start_sql

ACTUALS = """
    SELECT sku, region, first(product_name) OVER labels AS product_name,
           first(category) OVER labels AS category, date,
           trunc(greatest(units_sold, 0))::BIGINT AS actual_units
    FROM demand_history h
    WINDOW labels AS (
        PARTITION BY sku, region ORDER BY h.product_name NULLS LAST, h.category NULLS LAST
    )
    QUALIFY count(*) OVER (PARTITION BY sku, region) >= 6
"""

FORECAST_STATUS = f"""
    SELECT sku, region, count(*) AS history_rows, count(units_sold) AS known_rows,
           max(date) AS last_date,
           CASE WHEN history_rows < 6 THEN 'too_short' WHEN known_rows < 2 THEN 'failed'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN {month_start_sql("last_date + INTERVAL 1 MONTH")}
           END AS first_forecast_date,
           (first_forecast_date + INTERVAL 5 MONTH)::DATE AS last_forecast_date,
           CASE status WHEN 'too_short' THEN 'fewer than 6 reports'
                       WHEN 'failed' THEN 'fewer than 2 reports with units' END AS reason
    FROM demand_history GROUP BY sku, region
"""

FORECAST_RUN_SUMMARY = f"""
    SELECT 6 * count(*) FILTER (status = 'ok') AS forecast_rows,
           count(DISTINCT sku) FILTER (status = 'ok') AS forecast_skus,
           (SELECT count(*) FROM ({ACTUALS})) AS actuals_rows,
           count(*) FILTER (status = 'too_short') AS short_series,
           count(*) FILTER (status = 'failed') AS failed_series
    FROM ({FORECAST_STATUS})
"""

FORECAST_AVERAGE = """
    SELECT sku, region, sum(forecast_units) / count(*) AS forecast_monthly_avg,
           count(*) AS forecast_rows, count(DISTINCT date) AS forecast_dates,
           min(date) AS first_date, max(date) AS last_date
    FROM planner_forecasts GROUP BY sku, region
"""

EXPORTED_FORECASTS = """
    SELECT 'json' AS file_format, sku, region, product_name, category, date,
           forecast_units, forecast_low, forecast_high
    FROM planner_forecasts
    UNION ALL
    SELECT 'csv', nullif(sku, ''), nullif(region, ''), nullif(product_name, ''),
           nullif(category, ''), date, forecast_units, forecast_low, forecast_high
    FROM planner_forecasts
"""

INTERMITTENT_DEMAND = """
    WITH numbered AS (
        SELECT sku, region, units_sold,
               row_number() OVER (PARTITION BY sku, region ORDER BY date) AS period,
               count(*) OVER (PARTITION BY sku, region) AS periods
        FROM demand_history WHERE units_sold IS NOT NULL
    ),
    sales AS (
        SELECT *, period - lag(period, 1, 0) OVER series AS waited,
               pow(0.9, count(*) OVER (PARTITION BY sku, region) - row_number() OVER series)
                   * CASE WHEN row_number() OVER series = 1 THEN 1 ELSE 0.1 END AS weight
        FROM numbered WHERE units_sold > 0
        WINDOW series AS (PARTITION BY sku, region ORDER BY period)
    )
    SELECT sku, region, periods, count(*) AS sales_periods,
           sum(weight * units_sold) AS demand_size, sum(weight * waited) AS demand_interval,
           demand_size / demand_interval AS forecast_rate
    FROM sales WHERE periods >= 6 GROUP BY sku, region, periods HAVING count(*) <= 0.7 * periods
"""
