"""DuckDB SQL for the expected output of the history streams once all input is processed."""

from shelfcast.plans.shared_sql import (
    HISTORY_METRICS_CTE,
    MONTHLY_ACTUALS_CTE,
    REVENUE_USD_EXPR,
    LATEST_UPDATES_CTE,
    to_money_sql,
    month_start_sql,
)

UPDATE_TOTALS = f"""
    WITH {LATEST_UPDATES_CTE}
    SELECT region, {month_start_sql("date")} AS month, count(*) AS reported_rows,
           coalesce(sum(units_sold), 0) AS total_units,
           coalesce({to_money_sql(REVENUE_USD_EXPR)}, 0)::DOUBLE AS total_revenue_usd
    FROM winners GROUP BY ALL
"""

COVER_ALERTS = f"""
    WITH {HISTORY_METRICS_CTE}
    SELECT sku, region, date, current_inventory, rolling_3m_avg AS avg_monthly_demand,
           cover AS coverage_months, inventory_risk
    FROM metrics QUALIFY date = max(date) OVER (PARTITION BY sku, region) AND cover < 2
"""

FORECAST_EXCEPTIONS = f"""
    WITH {MONTHLY_ACTUALS_CTE}
    SELECT a.sku, a.region, month, run_date, actual AS actual_units,
           forecast_units, forecast_low, forecast_high,
           CASE WHEN actual < forecast_low THEN 'below' ELSE 'above' END AS direction
    FROM actuals a ASOF JOIN forecast_archive f
      ON a.sku = f.sku AND a.region = f.region AND a.month = f.date AND a.month >= f.run_date
    WHERE actual < forecast_low OR actual > forecast_high
"""
