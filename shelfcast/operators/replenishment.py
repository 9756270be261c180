"""Build the replenishment plan: order date, quantity and cost for each position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    nullif,
    when,
)

from shelfcast.functions.dates import format_date, shift_days
from shelfcast.functions.money import money_sum_or_zero
from shelfcast.functions.numbers import round_exact, sum_or_zero, to_whole
from shelfcast.functions.stock import (
    is_below_safety_stock,
    net_requirement,
    order_quantity,
    order_urgency,
    remaining_stock,
    urgency_rank,
)
from shelfcast.operators.positions import (
    attach_forecast,
    attach_forecast_total,
    build_blocking_checks,
    filter_known_stock_and_demand,
)
from shelfcast.operators.projection import first_breach_dates
from shelfcast.operators.scaling import add_global_row_number
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import URGENCY_LEVELS, Policy

DAYS_PER_MONTH = 30

PLAN_COLUMNS = (
    "sku",
    "product_name",
    "region",
    "category",
    "current_stock",
    "monthly_demand",
    "coverage_months",
    "risk_level",
    "lead_time_weeks",
    "moq",
    "safety_stock_months",
    "target_cover_months",
    "order_needed",
    "urgency",
    "order_date",
    "arrival_date",
    "order_qty",
    "order_value_usd",
    "projected_stockout",
    "below_safety_date",
)


def replenishment_plan(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Return one recommendation per plannable position. Positions must include supplier terms."""
    return select_plan_columns(
        decide_orders(assess_positions(positions, forecasts, policy), policy)
    )


def select_plan_columns(order_decisions: DataFrame) -> DataFrame:
    """Select the published plan columns from the output of `decide_orders`."""
    return order_decisions.select("position_id", *PLAN_COLUMNS)


def assess_positions(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Add each position's breach dates and, if it cannot be planned, the `reason`."""
    return assess_positions_with_paths(
        attach_forecast(positions, forecasts, how="left"), policy
    )


def assess_positions_with_paths(
    positions: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Like `assess_positions`, but for positions that already have a forecast `path` column."""
    blocking_checks = build_blocking_checks(has_forecast=isnotnull("path"))
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in blocking_checks.items())
    )
    reason = nullif(failed_checks, lit(""))
    return positions.withColumns({**first_breach_dates(policy), "reason": reason}).drop(
        "path"
    )


def unplanned_positions(assessed_positions: DataFrame) -> DataFrame:
    """Return the assessed positions that are excluded from the plan, with the `reason`."""
    return assessed_positions.filter("reason IS NOT NULL").drop(
        "stockout_date", "below_safety_date"
    )


def decide_orders(
    assessed_positions: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Filter the assessed positions to those that can be planned and add the plan columns.

    Dates are not clamped, so an overdue order is dated in the past. A position that needs no order
    yet still gets a quantity if demand during the lead time would take it below the target.
    """
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    breach_date = col("below_safety_date")
    order_needed = col("order_needed")
    lead_weeks = col("lead_time_weeks")
    today = lit(policy.as_of)
    requirement = net_requirement(stock, avg_demand, lead_weeks, policy.target_cover)
    return (
        assessed_positions.filter("reason IS NULL")
        .withColumn(
            "order_needed",
            reorder_decision(breach_date.isNotNull(), policy.target_cover),
        )
        .withColumns(
            {
                "arrival_date": arrival_date(order_needed, breach_date, policy),
                "order_qty": order_quantity(requirement, col("moq"), order_needed),
            }
        )
        .withColumn("order_date", shift_days(col("arrival_date"), lead_weeks * -7))
        .withColumns(
            {
                "urgency": order_urgency(order_needed, datediff("order_date", today)),
                "order_value_usd": round_exact(order_cost(col("order_qty"), policy), 2),
                "current_stock": to_whole(stock, *SERIES_KEY),
                "monthly_demand": round_exact(avg_demand, 1),
                "coverage_months": round_exact(current_cover(), 1),
                "safety_stock_months": lit(float(policy.safety_cover)),
                "target_cover_months": lit(float(policy.target_cover)),
                "projected_stockout": format_date(col("stockout_date"), "No stockout"),
                "below_safety_date": format_date(breach_date, "Never"),
            }
        )
    )


def compute_order_values(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Compute order decisions, quantities and values without dates, so no `path` is required.

    Projected stock never increases, so it breaches safety stock if and only if it is below that
    level on the last forecast date.
    """
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    ending_stock = remaining_stock(stock, col("forecast_total"))
    breaches_safety = is_below_safety_stock(
        ending_stock, avg_demand, policy.safety_cover
    )
    requirement = net_requirement(
        stock, avg_demand, col("lead_time_weeks"), policy.target_cover
    )
    return (
        attach_forecast_total(
            filter_known_stock_and_demand(positions).filter("moq > 0"), forecasts
        )
        .withColumn(
            "order_needed", reorder_decision(breaches_safety, policy.target_cover)
        )
        .withColumn(
            "order_qty", order_quantity(requirement, col("moq"), col("order_needed"))
        )
        .withColumn(
            "order_value_usd", round_exact(order_cost(col("order_qty"), policy), 2)
        )
    )


def current_cover() -> Column:
    """Return coverage in months. Null coverage is treated as zero, which triggers an order."""
    return coalesce("coverage_months", lit(0.0))


def reorder_decision(breaches_safety: Column, target_cover: Column | float) -> Column:
    """Return true if coverage is below the target or the forecast breaches safety stock."""
    return (current_cover() < target_cover) | breaches_safety


def arrival_date(order_needed: Column, breach_date: Column, policy: Policy) -> Column:
    """Return the date by which an order should arrive.

    For a needed order, this is the safety stock breach date, or today if there is none. Otherwise
    it is the date on which coverage falls to the safety level.
    """
    today = lit(policy.as_of)
    days_until_safety = (current_cover() - policy.safety_cover) * DAYS_PER_MONTH
    return when(order_needed, coalesce(breach_date, today)).otherwise(
        shift_days(today, days_until_safety)
    )


def order_cost(quantity: Column, policy: Policy) -> Column:
    """Return the unrounded purchase cost of `quantity` units of a position's product."""
    return quantity * col("price_usd") * policy.cost_ratio


def priority_sort_order(tiebreakers: Sequence[str] = ("position_id",)) -> list[Column]:
    """Return sort keys: most urgent, lowest coverage, then `tiebreakers` (stock list order)."""
    return [
        urgency_rank(col("urgency")).asc(),
        asc("coverage_months"),
        *map(asc, tiebreakers),
    ]


def prioritise_plan(
    plan: DataFrame, tiebreakers: Sequence[str] = ("position_id",)
) -> DataFrame:
    """Sort the plan by purchasing priority."""
    return plan.orderBy(*priority_sort_order(tiebreakers))


def planner_list(
    plan: DataFrame, tiebreakers: Sequence[str] = ("position_id",)
) -> DataFrame:
    """Return the plan sorted and numbered by priority across regions, without policy columns."""
    work_list = plan.drop("safety_stock_months", "target_cover_months", "order_needed")
    return add_global_row_number(
        work_list, priority_sort_order(tiebreakers), "priority"
    )


def urgency_summary(plan: DataFrame) -> DataFrame:
    """Total positions, units and cost by urgency, most urgent first. Includes `Planned` rows."""
    return (
        plan.groupBy("urgency", urgency_rank(col("urgency")).alias("urgency_rank"))
        .agg(
            count("*").alias("skus"),
            F.sum("order_qty").alias("total_units"),
            money_sum_or_zero(col("order_value_usd")).alias("total_value"),
        )
        .orderBy("urgency_rank")
    )


def order_totals(plan: DataFrame) -> DataFrame:
    """Return a single row with the count, total units and total cost of the needed orders."""
    return plan.filter("order_needed").agg(
        count("*").alias("orders_needed"),
        sum_or_zero("order_qty").alias("total_units"),
        money_sum_or_zero(col("order_value_usd")).alias("total_value_usd"),
    )


def plan_totals(plan: DataFrame) -> DataFrame:
    """Total positions, units and cost by `item`: each urgency level (even if empty) and `needed`."""
    items = array_compact(array("urgency", when(col("order_needed"), "needed")))
    item_rows = plan.select(
        explode(items).alias("item"), "order_qty", "order_value_usd"
    )
    all_items = plan.sparkSession.tvf.explode(lit([*URGENCY_LEVELS, "needed"])).toDF(
        "item"
    )
    return (
        item_rows.unionByName(all_items, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            count("order_qty").alias("positions"),
            sum_or_zero("order_qty").alias("total_units"),
            money_sum_or_zero(col("order_value_usd")).alias("total_value_usd"),
        )
    )
