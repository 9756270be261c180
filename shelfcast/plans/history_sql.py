"""DuckDB SQL equivalents of the history jobs."""

from shelfcast.plans.shared_sql import (
    DEMAND_EXPR,
    HISTORY_METRICS_CTE,
    to_money_sql,
    month_start_sql,
)

SERIES_CATALOG = """
    SELECT sku, region, product_name, category, count(*) AS row_count,
           min(date) AS first_date, max(date) AS last_date,
           count(*) OVER (PARTITION BY sku, region) AS label_pairs,
           row_number() OVER (
               PARTITION BY sku, region ORDER BY product_name NULLS LAST, category NULLS LAST
           ) = 1 AS is_chosen
    FROM demand_history GROUP BY sku, region, product_name, category
"""

REPORTING_GAPS = f"""
    WITH reported AS (
        SELECT sku, region, {month_start_sql("date")} AS month, max(date) AS report
        FROM demand_history GROUP BY ALL
    ),
    calendar AS (
        SELECT sku, region, unnest(generate_series(
                   min(month), (SELECT max(month) FROM reported), INTERVAL 1 MONTH))::DATE AS month
        FROM reported GROUP BY sku, region
    ),
    months AS (
        SELECT *, max(report) OVER (PARTITION BY sku, region ORDER BY month) AS last_report
        FROM calendar LEFT JOIN reported USING (sku, region, month)
    )
    SELECT sku, region, min(month) AS gap_start, max(month) AS gap_end,
           count(*)::INT AS missing_months, last_report,
           max(month) = (SELECT max(month) FROM reported) AS still_silent
    FROM months WHERE report IS NULL GROUP BY sku, region, last_report
"""

CALENDAR_MONTH_GROWTH = f"""
    WITH months AS (
        SELECT sku, region, {month_start_sql("date")} AS month, sum(units_sold) AS units
        FROM demand_history GROUP BY ALL
    ),
    pairs AS (
        SELECT m.*, e.units AS earlier_units, date_diff('month', e.month, m.month) AS age
        FROM months m JOIN months e USING (sku, region) WHERE age BETWEEN 0 AND 12
    )
    SELECT sku, region, month, units, max(earlier_units) FILTER (age = 12) AS prior_year_units,
           CASE WHEN prior_year_units > 0 THEN (units / prior_year_units - 1) * 100
           END AS growth_pct,
           sum(earlier_units) FILTER (age < 12) AS trailing_12m_units,
           count(earlier_units) FILTER (age < 12)::INT AS trailing_months
    FROM pairs GROUP BY sku, region, month, units
"""

SKU_REGION_COMPARISON = f"""
    WITH {HISTORY_METRICS_CTE},
    regions AS (
        SELECT sku, year, region, {to_money_sql("revenue_usd")}::DOUBLE AS revenue,
               last(price_usd ORDER BY date) FILTER (price_usd IS NOT NULL) AS price
        FROM metrics WHERE region IN ('Australia', 'Europe', 'USA') GROUP BY sku, year, region
    )
    SELECT sku, year, max(revenue) FILTER (region = 'Australia') AS revenue_australia,
           max(revenue) FILTER (region = 'Europe') AS revenue_europe,
           max(revenue) FILTER (region = 'USA') AS revenue_usa,
           max(price) FILTER (region = 'Australia') AS price_australia,
           max(price) FILTER (region = 'Europe') AS price_europe,
           max(price) FILTER (region = 'USA') AS price_usa,
           CASE WHEN count(*) FILTER (price > 0) > 1
                THEN max(price) / min(price) FILTER (price > 0) END AS price_ratio
    FROM regions GROUP BY sku, year
"""

INVENTORY_TURNOVER = f"""
    WITH {HISTORY_METRICS_CTE},
    series AS (
        SELECT region, category, year, sku, sum({DEMAND_EXPR} * price_usd * 0.4) AS sold,
               avg(greatest(current_inventory, 0) * price_usd * 0.4)
                   * count(DISTINCT month) / 12 AS held,
               list(month) AS months
        FROM metrics
        WHERE price_usd > 0 AND units_sold IS NOT NULL AND current_inventory IS NOT NULL
        GROUP BY region, category, year, sku
    )
    SELECT region, category, year, count(*) AS skus, sum(sold) AS cost_of_sales_usd,
           sum(held) * 12 / list_unique(flatten(list(months))) AS mean_stock_usd,
           sum(sold) / nullif(sum(held), 0) AS turns_per_year
    FROM series GROUP BY region, category, year
"""

RISK_TRANSITIONS = f"""
    WITH {HISTORY_METRICS_CTE},
    moves AS (
        SELECT later.region, later.year, earlier.inventory_risk AS from_risk,
               later.inventory_risk AS to_risk, count(*) AS moves
        FROM metrics later ASOF JOIN metrics earlier
          ON later.sku = earlier.sku AND later.region = earlier.region AND later.date > earlier.date
        GROUP BY ALL
    )
    SELECT *, moves / sum(moves) OVER (PARTITION BY region, year, from_risk) AS share FROM moves
"""

LOW_COVER_SPELLS = f"""
    WITH {HISTORY_METRICS_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY sku, region ORDER BY date DESC) AS age
        FROM metrics
    ),
    low AS (
        SELECT *, age - row_number() OVER (PARTITION BY sku, region ORDER BY date DESC) AS spell
        FROM numbered WHERE cover < 1
    )
    SELECT sku, region, min(date) AS start_date, max(date) AS end_date, count(*) AS reports,
           min(cover) AS lowest_cover, count(*) FILTER (current_inventory <= 0) AS empty_reports,
           min(age) = 1 AS ongoing
    FROM low GROUP BY sku, region, spell
"""

ABC_XYZ_CLASSES = f"""
    WITH {HISTORY_METRICS_CTE},
    series AS (
        SELECT sku, region, greatest({to_money_sql("revenue_usd")}, 0) AS revenue,
               stddev_samp({DEMAND_EXPR}) / nullif(avg({DEMAND_EXPR}), 0) AS variation
        FROM metrics GROUP BY sku, region
    ),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best - revenue AS ahead,
               sum(revenue) OVER (PARTITION BY region) AS total
        FROM series WINDOW best AS (PARTITION BY region ORDER BY revenue DESC, sku)
    )
    SELECT sku, region, revenue::DOUBLE AS revenue_usd, revenue_rank,
           CASE WHEN ahead < 0.8 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B'
                ELSE 'C' END AS abc_class,
           variation,
           CASE WHEN round(variation, 6) <= 0.5 THEN 'X' WHEN round(variation, 6) <= 1 THEN 'Y'
                ELSE 'Z' END AS xyz_class
    FROM ranked
"""

DEMAND_OUTLIERS = """
    WITH centres AS (
        SELECT sku, region, median(units_sold) AS series_median, mad(units_sold) AS median_deviation
        FROM demand_history GROUP BY sku, region HAVING count(units_sold) >= 12
    )
    SELECT sku, region, date, units_sold, series_median, median_deviation,
           (units_sold - series_median) / median_deviation AS score
    FROM demand_history JOIN centres USING (sku, region)
    WHERE median_deviation > 0 AND abs(score) > 5
"""
