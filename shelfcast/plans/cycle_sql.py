"""DuckDB reference query for the planning cycle output that does not need a fitted model."""

from shelfcast.plans.shared_sql import DEDUPLICATED_REPORTS_CTE

DROPPED_SERIES = f"""
    WITH {DEDUPLICATED_REPORTS_CTE},
    series AS (
        SELECT sku, region,
               CASE WHEN count(date) = 0 THEN ['consolidate', 'no valid date']
                    WHEN count(date) < 6 THEN ['forecast', 'fewer than 6 reports']
                    WHEN count(units_sold) = 0 THEN ['forecast', 'fewer than 2 reports with units']
                    WHEN count(current_inventory) = 0
                        THEN ['position', 'no stock was ever reported']
                    WHEN min(moq) < 1 THEN ['plan', 'bad_moq'] END AS fate
        FROM (SELECT DISTINCT sku, region FROM standard WHERE sku <> '')
        LEFT JOIN kept USING (sku, region) LEFT JOIN order_minimums USING (sku)
        GROUP BY sku, region
    )
    SELECT sku, region, fate[1] AS stage, fate[2] AS reason FROM series WHERE fate IS NOT NULL
"""
