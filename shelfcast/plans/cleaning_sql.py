"""DuckDB reference queries for the cleaning jobs."""

from shelfcast.plans.shared_sql import (
    FACT_ROWS_CTE,
    HISTORY_METRICS_CTE,
    DEDUPLICATED_REPORTS_CTE,
    REPAIRED_REPORTS_CTE,
    STANDARD_COLUMNS,
    round_exact_sql,
    imputed,
    is_invalid_category_sql,
    number,
    round_scaled_sql,
    strip_text_sql,
)
from shelfcast.schemas import MAPPED_COLUMNS

STANDARDISED_FEEDS = f"""
    WITH {DEDUPLICATED_REPORTS_CTE} SELECT region, row_id, source_file, {STANDARD_COLUMNS} FROM standard
"""

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"""SELECT region, row_id, '{field}' AS field, c.source_file, c.{field} AS raw_value,
               s.{field}::VARCHAR AS parsed, rejected
        FROM cells c JOIN standard s USING (region, row_id)"""
    for field in MAPPED_COLUMNS
)

FEED_DEFECTS = f"""
    WITH {DEDUPLICATED_REPORTS_CTE}, each_cell AS ({_UNPIVOTED_CELLS})
    SELECT region, row_id, field, source_file,
           CASE WHEN coalesce({strip_text_sql("raw_value")}, '') = '' THEN 'missing'
                WHEN field = 'category' AND parsed IN ('TBC', 'UNKNOWN') THEN 'placeholder'
                WHEN parsed IS NULL THEN 'unparseable' END AS defect,
           raw_value, rejected AS row_rejected
    FROM each_cell WHERE defect IS NOT NULL
"""

FIRST_REPORTS = f"WITH {DEDUPLICATED_REPORTS_CTE} SELECT region, row_id, {STANDARD_COLUMNS}, copies FROM kept"

DUPLICATE_CONFLICTS = f"""
    WITH {DEDUPLICATED_REPORTS_CTE}
    SELECT sku, region, date, count(*) AS copies,
           count(DISTINCT [units_sold, local_price, local_revenue, current_inventory]) AS versions,
           min(row_id) AS kept_row_id, first(units_sold ORDER BY row_id) AS kept_units,
           min(units_sold) AS min_units, max(units_sold) AS max_units
    FROM standard WHERE NOT rejected GROUP BY sku, region, date HAVING versions > 1
"""

SKU_SPELLING_VARIANTS = f"""
    WITH {DEDUPLICATED_REPORTS_CTE},
    codes AS (
        SELECT sku, count(*) AS feed_rows, max(received_at) AS last_received
        FROM standard WHERE sku <> '' GROUP BY sku
    ),
    usual AS (
        SELECT first(sku ORDER BY feed_rows DESC, sku) AS usual_sku,
               max(feed_rows) AS usual_feed_rows
        FROM codes GROUP BY lower(sku)
    )
    SELECT * FROM codes JOIN usual ON lower(sku) = lower(usual_sku) AND sku <> usual_sku
"""

SKU_CATEGORY_MAP = f"""
    WITH {REPAIRED_REPORTS_CTE},
    tallies AS (SELECT sku, sum(votes) AS total, count(*) AS candidates FROM votes GROUP BY sku)
    SELECT sku, category, coalesce(votes, 0) AS votes, coalesce(total, 0)::BIGINT AS total_votes,
           coalesce(candidates, 0) AS candidates
    FROM (SELECT DISTINCT sku FROM kept) LEFT JOIN modes USING (sku) LEFT JOIN tallies USING (sku)
"""

CATEGORY_REPAIRS = f"""
    WITH {REPAIRED_REPORTS_CTE}
    SELECT sku, region, date, old_category, category AS new_category,
           CASE WHEN category IS NULL THEN 'unresolved'
                WHEN {is_invalid_category_sql("old_category")} THEN 'filled' ELSE 'recased' END AS action
    FROM repaired WHERE {is_invalid_category_sql("old_category")} OR old_category <> category
"""

IMPUTED_UNITS_AND_STOCK = f"""
    WITH {imputed("demand_history")}
    SELECT sku, region, date, units_sold, units_source, current_inventory, inventory_filled
    FROM imputed
"""

PLANNING_METRICS = f"""
    WITH {HISTORY_METRICS_CTE}
    SELECT sku, region, date, year, month, month_name, fx_rate_to_usd, price_usd, revenue_usd,
           rolling_3m_avg, yoy_growth_pct, inventory_coverage_months, inventory_risk
    FROM metrics
"""

NET_REVENUE_CHECK = f"""
    WITH parsed AS (
        SELECT row_id, {number("quantity")} AS units, {number("list_price_usd")} AS price,
               {number("discount_pct")} AS discount, {number("net_revenue_usd")} AS reported_net
        FROM feed_us
    )
    SELECT row_id,
           {round_scaled_sql(round_exact_sql("units * price", 2) + " * (1 - discount / 100)", 2)} AS net_revenue,
           reported_net, CASE WHEN reported_net IS NULL THEN 'derived' ELSE 'mismatch' END AS status
    FROM parsed
    WHERE net_revenue IS NOT NULL AND coalesce(abs(net_revenue - reported_net) >= 0.015, true)
"""

QUALITY_REPORT = f"""
    WITH {FACT_ROWS_CTE}
    SELECT (SELECT count(*) FROM standard) AS raw_rows,
           (SELECT count(*) FROM standard WHERE rejected) AS rejected_rows,
           coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed, count(*) AS clean_rows,
           count(*) FILTER ({is_invalid_category_sql("old_category")}) AS bad_categories_before,
           count(*) FILTER (category IS NULL) AS bad_categories_after,
           count(*) FILTER (units_source <> 'reported') AS missing_units_before,
           count(*) FILTER (units_sold IS NULL) AS missing_units_after,
           count(DISTINCT currency) AS currencies
    FROM imputed
"""

ROWS_BY_REGION = f"""
    WITH {DEDUPLICATED_REPORTS_CTE},
    counts AS (
        SELECT region, count(*) AS raw_rows, count(DISTINCT source_file) AS source_files,
               count(*) FILTER (rejected) AS rejected_rows,
               count(DISTINCT (sku, date)) FILTER (NOT rejected) AS clean_rows,
               count(DISTINCT sku) FILTER (NOT rejected) AS distinct_skus
        FROM standard GROUP BY region
    )
    SELECT region, raw_rows, source_files, rejected_rows,
           raw_rows - rejected_rows - clean_rows AS duplicates_removed, clean_rows, distinct_skus
    FROM counts
"""
