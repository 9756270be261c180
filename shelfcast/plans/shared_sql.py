"""DuckDB fragments shared by the SQL restatements of the jobs.

The restatements favour the plainest wording over speed, so that they check the jobs by another
route. Upper-case names here are lists of common table expressions.
"""


def round_scaled_sql(value: str, digits: int) -> str:
    """Rounding after scaling in doubles, as `round_scaled`."""
    return f"(round_even(({value}) * {10**digits}, 0) / {10**digits} + 0)"


def round_exact_sql(value: str, digits: int) -> str:
    """Rounding of the exact binary value, as `round_exact`."""
    return f"(printf('%.{digits}f', {value})::DOUBLE + 0)"


def strip_text_sql(cell: str) -> str:
    """A cell without its padding, as `strip_text`."""
    space = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({cell}, '^{space}|{space}$', '', 'g')"


def number(cell: str) -> str:
    """A cell as a finite decimal or null, as `to_number`."""
    decimal = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    text = strip_text_sql(cell)
    return f"""CASE WHEN regexp_full_match({text}, '{decimal}')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def day(cell: str, day_first: bool = False) -> str:
    """A cell as a real day or null, as `parse_date`."""
    shape = r"\d\d?/\d\d?/\d{4}" if day_first else r"\d{4}-\d\d-\d\d"
    form = "%d/%m/%Y" if day_first else "%Y-%m-%d"
    text = strip_text_sql(cell)
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND NOT contains({text}, '0000')
        THEN try_strptime({text}, '{form}')::DATE END"""


def is_invalid_category_sql(category: str) -> str:
    """Whether a category is blank or a placeholder."""
    return f"coalesce({category} IN ('', 'TBC', 'UNKNOWN'), true)"


def risk(cover: str) -> str:
    """The risk label of a cover."""
    return f"""CASE WHEN {cover} IS NULL THEN 'Unknown'
        WHEN {cover} < 1 THEN 'Critical - Stockout Risk' WHEN {cover} < 2 THEN 'High - Low Stock'
        WHEN {cover} < 3 THEN 'Medium - Monitor' ELSE 'Healthy' END"""


def to_money_sql(dollars: str) -> str:
    """Dollars as a decimal, for exact sums."""
    return f"sum(({dollars})::DECIMAL(28, 2))"


def month_start_sql(date: str) -> str:
    """The first day of a date's month."""
    return f"date_trunc('month', {date})::DATE"


USD_RATE_EXPR = "(CASE currency WHEN 'AUD' THEN 0.645 WHEN 'EUR' THEN 1.09 WHEN 'USD' THEN 1 END)::DOUBLE"
REVENUE_USD_EXPR = round_scaled_sql(f"local_revenue * {USD_RATE_EXPR}", 2)
PRICE_USD_EXPR = round_scaled_sql(f"local_price * {USD_RATE_EXPR}", 2)
DEMAND_EXPR = "(CASE WHEN units_sold < 0 THEN 0 ELSE units_sold END)"
STANDARD_COLUMNS = """sku, product_name, category, date,
    units_sold, local_price, local_revenue, current_inventory, currency"""


def build_metrics_cte(reports: str) -> str:
    """Defines `metrics`: the given reports with every planning metric."""
    return f"""
    windowed AS (
        SELECT *, {round_scaled_sql("avg(units_sold) OVER (series ROWS 2 PRECEDING)", 1)} AS rolling_3m_avg,
               lag(units_sold, 12) OVER series AS year_ago
        FROM {reports} WINDOW series AS (PARTITION BY sku, region ORDER BY date)
    ),
    covered AS (
        SELECT *, {round_scaled_sql("current_inventory / nullif(rolling_3m_avg, 0)", 1)} AS cover
        FROM windowed
    ),
    metrics AS (
        SELECT *, year(date)::INT AS year, month(date)::INT AS month,
               strftime(date, '%b') AS month_name, {USD_RATE_EXPR} AS fx_rate_to_usd,
               {PRICE_USD_EXPR} AS price_usd, {REVENUE_USD_EXPR} AS revenue_usd,
               CASE WHEN year_ago <> 0 THEN {round_scaled_sql("(units_sold / year_ago - 1) * 100", 1)}
                    WHEN year_ago = 0 AND units_sold > 0 THEN 'inf'::DOUBLE
                    WHEN year_ago = 0 AND units_sold < 0 THEN '-inf'::DOUBLE
               END AS yoy_growth_pct,
               cover AS inventory_coverage_months, {risk("cover")} AS inventory_risk
        FROM covered
    )"""


HISTORY_METRICS_CTE = build_metrics_cte("demand_history")

DEDUPLICATED_REPORTS_CTE = f"""
    cells AS (
        SELECT 'Australia' AS region, 'AUD' AS currency, row_id, source_file, received_at,
               sku_code AS sku, product AS product_name, category, month AS date, units_sold,
               rrp AS local_price, revenue_aud AS local_revenue, stock_on_hand AS current_inventory
        FROM feed_au
        UNION ALL
        SELECT 'Europe', 'EUR', row_id, source_file, received_at, item_number, item_description,
               product_group, reporting_period, qty_sold, price_eur, net_sales_eur, inventory_units
        FROM feed_eu
        UNION ALL
        SELECT 'USA', 'USD', row_id, source_file, received_at, product_id, product_description,
               product_category, period, quantity, list_price_usd, net_revenue_usd, on_hand_units
        FROM feed_us
    ),
    typed AS (
        SELECT region, currency, row_id, source_file, received_at, {strip_text_sql("sku")} AS sku,
               {strip_text_sql("product_name")} AS product_name, {strip_text_sql("category")} AS category,
               CASE WHEN region = 'Europe' THEN {day("date", day_first=True)}
                    ELSE {day("date")} END AS date,
               {number("units_sold")} AS units_sold, {number("local_price")} AS local_price,
               {number("local_revenue")} AS local_revenue,
               {number("current_inventory")} AS current_inventory
        FROM cells
    ),
    standard AS (SELECT *, coalesce(sku, '') = '' OR date IS NULL AS rejected FROM typed),
    kept AS (
        SELECT *, count(*) OVER (PARTITION BY sku, region, date) AS copies
        FROM standard WHERE NOT rejected
        QUALIFY row_number() OVER (PARTITION BY sku, region, date ORDER BY row_id) = 1
    )"""

REPAIRED_REPORTS_CTE = rf"""{DEDUPLICATED_REPORTS_CTE},
    votes AS (
        SELECT sku, category, count(*) AS votes FROM kept
        WHERE NOT {is_invalid_category_sql("category")} GROUP BY sku, category
    ),
    modes AS (
        SELECT * FROM votes
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY votes DESC, category) = 1
    ),
    voted AS (
        SELECT k.* EXCLUDE (category), k.category AS old_category,
               CASE WHEN {is_invalid_category_sql("k.category")} THEN m.category ELSE k.category END AS spelling
        FROM kept k LEFT JOIN modes m USING (sku)
    ),
    repaired AS (
        SELECT *, array_to_string(list_transform(
                   regexp_extract_all(spelling, '\pL+|\PL+'),
                   lambda run: upper(run[1]) || lower(run[2:])), '') AS category
        FROM voted
    )"""


def imputed(reports: str) -> str:
    """Defines `imputed`: the given reports with units and stock filled."""
    return f"""
    seasonal AS (
        SELECT *, coalesce(units_sold,
                   median(units_sold) OVER (PARTITION BY sku, region, month(date))) AS by_season
        FROM {reports}
    ),
    filled AS (
        SELECT *, coalesce(by_season, median(by_season) OVER series) AS by_series,
               coalesce(current_inventory, median(current_inventory) OVER series) AS stock
        FROM seasonal WINDOW series AS (PARTITION BY sku, region)
    ),
    imputed AS (
        SELECT * REPLACE (round_even(by_series, 0)::BIGINT AS units_sold,
                          stock AS current_inventory),
               CASE WHEN filled.units_sold IS NOT NULL THEN 'reported'
                    WHEN by_season IS NOT NULL THEN 'season'
                    WHEN by_series IS NOT NULL THEN 'series' ELSE 'none' END AS units_source,
               filled.current_inventory IS NULL AND stock IS NOT NULL AS inventory_filled
        FROM filled
    )"""


FACT_ROWS_CTE = f"""{REPAIRED_REPORTS_CTE}, {imputed("repaired")}, {build_metrics_cte("imputed")},
    fact AS (
        SELECT region, category, sku, product_name, date, year, month, month_name, units_sold,
               rolling_3m_avg, yoy_growth_pct, local_price, currency, fx_rate_to_usd, price_usd,
               local_revenue, revenue_usd, current_inventory, inventory_coverage_months,
               inventory_risk
        FROM metrics
    )"""

LATEST_REPORTS_CTE = """
    latest AS (
        SELECT * FROM demand_history
        QUALIFY row_number() OVER (PARTITION BY sku, region ORDER BY date DESC) = 1
    )"""

MONTHLY_ACTUALS_CTE = f"""
    actuals AS (
        SELECT sku, region, {month_start_sql("date")} AS month, sum({DEMAND_EXPR}) AS actual
        FROM demand_history WHERE units_sold IS NOT NULL GROUP BY ALL
    )"""

LATEST_UPDATES_CTE = """
    winners AS (
        SELECT * FROM history_updates WHERE sku IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sku, region, date ORDER BY received_at DESC, update_id DESC) = 1
    )"""

POSITIONS_WITH_TERMS_CTE = """
    terms AS (
        SELECT p.*, current_inventory AS s, forecast_monthly_avg AS a,
               coalesce(coverage_months, 0) AS c, coalesce(lead_time_weeks, 12) AS w,
               coalesce(m.moq, 50) AS moq
        FROM stock_positions p
        LEFT JOIN lead_times l ON l.category = p.category
        LEFT JOIN order_minimums m ON m.sku = p.sku
        WHERE current_inventory IS NOT NULL AND forecast_monthly_avg IS NOT NULL
    )"""

PROJECTED_STOCK_CTE = f"""{POSITIONS_WITH_TERMS_CTE},
    dated AS (
        SELECT sku, region, date, sum(forecast_units)::BIGINT AS demand
        FROM planner_forecasts GROUP BY ALL
    ),
    projected AS (
        SELECT position_id, sku, region, s, a, date, demand,
               greatest(0, s - sum(demand) OVER (PARTITION BY position_id ORDER BY date)) AS stock
        FROM terms JOIN dated USING (sku, region)
    )"""

PLAN_ROWS_CTE = f"""{PROJECTED_STOCK_CTE},
    breaches AS (
        SELECT position_id, min(date) FILTER (stock = 0) AS stockout,
               min(date) FILTER (a > 0 AND stock / a < 1.5) AS breach
        FROM projected GROUP BY position_id
    ),
    decided AS (
        SELECT *, c < 3 OR breach IS NOT NULL AS needed,
               a * 3 - greatest(0, s - a * (w / 4)) AS short
        FROM terms JOIN breaches USING (position_id) WHERE moq > 0
    ),
    sized AS (
        SELECT *, CASE WHEN needed THEN coalesce(breach, DATE '2024-12-01')
                       ELSE DATE '2024-12-01' + trunc((c - 1.5) * 30)::INT END AS arrival,
               (CASE WHEN short > 0 THEN ceil(short / moq) * moq
                     WHEN needed THEN moq ELSE 0 END)::BIGINT AS quantity
        FROM decided
    ),
    plan AS (
        SELECT position_id, sku, product_name, region, category, trunc(s)::BIGINT AS current_stock,
               {round_exact_sql("a", 1)} AS monthly_demand, {round_exact_sql("c", 1)} AS coverage_months, risk_level,
               w AS lead_time_weeks, moq, 1.5::DOUBLE AS safety_stock_months,
               3::DOUBLE AS target_cover_months, needed AS order_needed,
               CASE WHEN NOT needed THEN 'Planned'
                    WHEN arrival - 7 * w < DATE '2024-12-01' THEN 'OVERDUE'
                    WHEN arrival - 7 * w <= DATE '2024-12-08' THEN 'This Week'
                    WHEN arrival - 7 * w <= DATE '2024-12-31' THEN 'This Month'
                    ELSE 'Upcoming' END AS urgency,
               arrival - 7 * w AS order_date, arrival AS arrival_date, quantity AS order_qty,
               {round_exact_sql("quantity * price_usd * 0.4", 2)} AS order_value_usd,
               coalesce(stockout::VARCHAR, 'No stockout') AS projected_stockout,
               coalesce(breach::VARCHAR, 'Never') AS below_safety_date
        FROM sized
    )"""

URGENCY_RANK_EXPR = """(list_position(
    ['OVERDUE', 'This Week', 'This Month', 'Upcoming', 'Planned'], urgency) - 1)"""
