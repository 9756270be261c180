"""DuckDB reference query for the database load job."""

from shelfcast.plans.shared_sql import DEDUPLICATED_REPORTS_CTE

FACT_PROFILE = f"""
    WITH {DEDUPLICATED_REPORTS_CTE}
    SELECT count(*) AS row_count, count(DISTINCT sku) AS distinct_skus,
           min(date) AS first_date, max(date) AS last_date
    FROM kept
"""
