"""DuckDB reference queries for the feed streams' results after all input has been processed."""

from shelfcast.plans.shared_sql import (
    DEDUPLICATED_REPORTS_CTE,
    STANDARD_COLUMNS,
    is_invalid_category_sql,
)

INGESTED_REPORTS = f"WITH {DEDUPLICATED_REPORTS_CTE} SELECT region, row_id, {STANDARD_COLUMNS} FROM kept"

DELIVERY_QUALITY = f"""
    WITH {DEDUPLICATED_REPORTS_CTE}
    SELECT region, received_at::DATE AS received_day, count(*) AS received_rows,
           count(*) FILTER (rejected) AS rejected_rows,
           count(*) - count(units_sold) AS missing_units,
           count(*) FILTER ({is_invalid_category_sql("category")}) AS bad_categories,
           count(*) FILTER (received_at::DATE > date + 62) AS late_rows, max(date) AS newest_period
    FROM standard GROUP BY ALL
"""
