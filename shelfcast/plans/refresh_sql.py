"""DuckDB SQL equivalents of the refresh jobs."""

from shelfcast.plans.shared_sql import (
    FACT_ROWS_CTE,
    STANDARD_COLUMNS,
    LATEST_UPDATES_CTE,
    month_start_sql,
)

REFRESHED_FACT = f"WITH {FACT_ROWS_CTE} SELECT * FROM fact"

_MERGED_CTE = f"""{LATEST_UPDATES_CTE},
    merged AS (
        SELECT region, {STANDARD_COLUMNS}, 'kept' AS origin, NULL::BIGINT AS update_id
        FROM demand_history ANTI JOIN winners USING (sku, region, date)
        UNION ALL
        SELECT region, {STANDARD_COLUMNS}, 'updated', update_id
        FROM winners SEMI JOIN demand_history USING (sku, region, date)
        UNION ALL
        SELECT region, {STANDARD_COLUMNS}, 'inserted', update_id
        FROM winners ANTI JOIN demand_history USING (sku, region, date)
    )"""

MERGED_HISTORY = f"WITH {_MERGED_CTE} SELECT * FROM merged"

RESTATEMENT_IMPACT = f"""
    WITH {_MERGED_CTE},
    before AS (SELECT *, ({STANDARD_COLUMNS}) AS whole_row FROM demand_history),
    after AS (SELECT *, ({STANDARD_COLUMNS}) AS whole_row FROM merged)
    SELECT region, {month_start_sql("date")} AS month,
           count(*) FILTER (origin = 'inserted') AS inserted_rows,
           count(*) FILTER (origin = 'updated' AND a.whole_row IS DISTINCT FROM b.whole_row)
               AS changed_rows,
           count(*) FILTER (origin = 'updated') - changed_rows AS unchanged_rows,
           coalesce(sum(b.units_sold), 0) AS units_before,
           coalesce(sum(a.units_sold), 0) AS units_after
    FROM after a LEFT JOIN before b USING (sku, region, date)
    GROUP BY 1, 2 HAVING count(update_id) > 0
"""
