"""DuckDB reference query for discount uplift, which has a closed-form solution."""

from shelfcast.plans.shared_sql import day, number, strip_text_sql

DISCOUNT_UPLIFT = f"""
    WITH parsed AS (
        SELECT row_id, {strip_text_sql("product_id")} AS sku, {day("period")} AS date,
               lower({strip_text_sql("product_category")}) AS category,
               {number("quantity")} AS units, {number("discount_pct")} AS discount
        FROM feed_us
    ),
    kept AS (
        SELECT * FROM parsed WHERE sku <> '' AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sku, date ORDER BY row_id) = 1
    ),
    centred AS (
        SELECT category, sku, discount - avg(discount) OVER product AS x,
               ln(units) - avg(ln(units)) OVER product AS y,
               discount > min(discount) OVER product AS differs
        FROM kept
        WHERE units > 0 AND discount BETWEEN 0 AND 100 AND category NOT IN ('', 'tbc', 'unknown')
        WINDOW product AS (PARTITION BY category, sku)
    )
    SELECT category, count(*) AS observations, count(DISTINCT sku) AS skus,
           CASE WHEN bool_or(differs) THEN sum(x * y) / sum(x * x) END AS slope,
           (exp(10 * slope) - 1) * 100 AS uplift_pct_at_10
    FROM centred GROUP BY category
"""
