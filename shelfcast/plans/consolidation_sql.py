"""DuckDB reference queries for the consolidation jobs."""

from shelfcast.plans.shared_sql import (
    FACT_ROWS_CTE,
    DEDUPLICATED_REPORTS_CTE,
    to_money_sql,
)

CONSOLIDATED_SALES = f"WITH {FACT_ROWS_CTE} SELECT * FROM fact"

LOW_STOCK_REVENUE = f"""
    WITH {FACT_ROWS_CTE},
    low_stock AS (
        SELECT sku, region, true AS is_low FROM fact
        WHERE date = (SELECT max(date) FROM fact) AND inventory_coverage_months < 2
    )
    SELECT region, category, year, count(DISTINCT sku) AS active_skus,
           round({to_money_sql("revenue_usd")})::DOUBLE AS total_revenue_usd,
           count(DISTINCT sku) FILTER (is_low) AS low_stock_skus,
           coalesce({to_money_sql("revenue_usd")} FILTER (is_low), 0)::DOUBLE AS low_stock_revenue_usd
    FROM fact LEFT JOIN low_stock USING (sku, region)
    WHERE year = (SELECT max(year) FROM fact)
    GROUP BY region, category, year
"""

EXTRACT_SIZES = f"""
    WITH {DEDUPLICATED_REPORTS_CTE},
    extracts(extract_name, column_count) AS (
        VALUES ('All Regions', 20), ('Australia', 20), ('Europe', 20), ('USA', 20),
               ('Inventory Risk', 8)
    ),
    members AS (
        SELECT 'All Regions' AS extract_name, sku FROM kept
        UNION ALL SELECT region, sku FROM kept
        UNION ALL SELECT 'Inventory Risk', sku FROM kept WHERE date = (SELECT max(date) FROM kept)
    )
    SELECT extract_name, column_count, count(sku) AS row_count, count(DISTINCT sku) AS distinct_skus
    FROM extracts LEFT JOIN members USING (extract_name) GROUP BY ALL
"""

SIGN_OFF_REPORT = f"""
    WITH {FACT_ROWS_CTE},
    members AS (
        SELECT 'total' AS section, NULL AS label, NULL AS name, fact.*
        FROM (SELECT 1) LEFT JOIN fact ON true
        UNION ALL SELECT 'region', region, NULL, * FROM fact
        UNION ALL SELECT 'category', category, NULL, * FROM fact WHERE category IS NOT NULL
        UNION ALL SELECT 'top_product', sku, product_name, * FROM fact
        UNION ALL SELECT 'risk', inventory_risk, NULL, * FROM fact
                  WHERE date = (SELECT max(date) FROM fact)
    ),
    sections AS (
        SELECT section, label, name, count(sku) AS row_count, count(DISTINCT sku) AS distinct_skus,
               min(date) AS first_date, max(date) AS last_date,
               sum(units_sold)::BIGINT AS total_units, {to_money_sql("revenue_usd")} AS revenue
        FROM members GROUP BY section, label, name
    )
    SELECT section,
           (row_number() OVER (PARTITION BY section ORDER BY
                CASE section WHEN 'risk' THEN row_count WHEN 'top_product' THEN round(revenue) END
                DESC NULLS LAST, label, name NULLS LAST))::INT AS place,
           label, name AS product_name, row_count, distinct_skus, first_date, last_date,
           total_units, revenue::DOUBLE AS total_revenue_usd,
           CASE section WHEN 'risk' THEN
                round_even(row_count / sum(row_count) OVER (PARTITION BY section) * 100, 0)::INT
           END AS share_pct
    FROM sections QUALIFY section <> 'top_product' OR place <= 5
"""
