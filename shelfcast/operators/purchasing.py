"""Purchasing spend for the replenishment plan, and what-if analysis of policies and budgets."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.money import to_cents, to_dollars
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.stock import (
    is_below_safety_stock,
    net_requirement,
    order_quantity,
    remaining_stock,
    round_up_to_moq,
)
from shelfcast.operators.positions import (
    attach_forecast_total,
    filter_known_stock_and_demand,
)
from shelfcast.operators.replenishment import (
    order_cost,
    priority_sort_order,
    reorder_decision,
)
from shelfcast.operators.scaling import (
    look_up_low_cardinality,
    add_rank_and_running_total,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import Policy

# Amount in USD by which a cost may exceed its budget, to allow for floating-point error in sums.
_BUDGET_TOLERANCE = 0.001


def purchase_calendar(plan: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Aggregate spend and arrivals by region, category and month, placing overdue orders today."""
    placement_date = greatest("order_date", lit(policy.as_of))
    arrival_date = date_add(placement_date, col("lead_time_weeks") * 7)
    events = plan.filter("order_needed").select(
        "*",
        posexplode(array(month_start(placement_date), month_start(arrival_date))).alias(
            "leg", "month"
        ),
    )
    is_placement = col("leg") == 0
    units = col("order_qty")
    monthly_totals = events.groupBy("region", "category", "month").agg(
        count_if(is_placement).alias("orders_placed"),
        sum_or_zero(when(is_placement, units)).alias("units_placed"),
        sum_or_zero(when(is_placement, to_cents(col("order_value_usd")))).alias(
            "spend_usd"
        ),
        sum_or_zero(when(~is_placement, units)).alias("units_arriving"),
    )
    spend_cents = col("spend_usd")
    cumulative_window = Window.partitionBy("region", "category").orderBy("month")
    return monthly_totals.withColumns(
        {
            "spend_usd": to_dollars(spend_cents),
            "cumulative_spend_usd": to_dollars(
                F.sum(spend_cents).over(cumulative_window)
            ),
        }
    )


def fund_by_priority(plan: DataFrame, budget_share: float = 0.5) -> DataFrame:
    """Fund needed orders by priority, with a budget of `budget_share` of their total value.

    Orders are never partially funded. Funding stops at the first order that exceeds the remaining
    budget, even if a later, cheaper order would fit.
    """
    orders = plan.filter("order_needed AND order_value_usd > 0").select(
        "position_id", *SERIES_KEY, "urgency", "coverage_months", "order_value_usd"
    )
    ranked_orders = add_rank_and_running_total(
        orders,
        priority_sort_order(),
        groups=[],
        amount=to_cents(col("order_value_usd")),
    )
    cumulative_cents = col("running_amount")
    budget_cents = col("total_amount") * lit(budget_share).cast("decimal(9,6)")
    return ranked_orders.select(
        "position_id",
        *SERIES_KEY,
        "urgency",
        col("rank").alias("priority"),
        "order_value_usd",
        to_dollars(cumulative_cents).alias("cumulative_value_usd"),
        (cumulative_cents <= floor(budget_cents)).alias("funded"),
    )


def consolidate_orders(
    order_decisions: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Consolidate the needed regional orders into one supplier order per SKU and month.

    Separate regional orders each round up to an MOQ multiple. Summing their requirements first, in
    whole units, rounds to the MOQ only once; `saved_units` is the resulting reduction in quantity.
    """
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    requirement = net_requirement(
        stock, avg_demand, col("lead_time_weeks"), policy.target_cover
    )
    month = month_start(greatest("order_date", lit(policy.as_of)))
    combined_units = order_quantity(col("required_units"), col("moq"), lit(True))
    return (
        order_decisions.filter("order_needed")
        .groupBy("sku", month.alias("month"), "moq")
        .agg(
            count("*").alias("orders"),
            F.sum(ceil(requirement)).alias("required_units"),
            F.sum("order_qty").alias("separate_units"),
        )
        .withColumn("combined_units", combined_units)
        .withColumn("saved_units", col("separate_units") - col("combined_units"))
    )


def policy_scenarios(
    positions: DataFrame,
    forecasts: DataFrame,
    target_covers: Sequence[float] = (2, 3, 4),
    safety_covers: Sequence[float] = (1, 1.5, 2),
    delay_weeks: Sequence[int] = (0, 4),
    policy: Policy = Policy(),
) -> DataFrame:
    """Total the needed orders for each combination of target cover, safety cover and delay.

    Positions must include supplier terms. Projected stock never increases, so the forecast total
    alone determines whether it breaches safety stock.
    """
    scenario_columns = ("target_cover", "safety_cover", "delay_weeks")
    scenario_structs = ", ".join(
        f"struct({float(target)}D, {float(safety)}D, {int(delay)})"
        for target, safety, delay in dict.fromkeys(
            itertools.product(target_covers, safety_covers, delay_weeks)
        )
    )
    scenarios_expr = (
        f"inline(array({scenario_structs})) AS ({', '.join(scenario_columns)})"
    )
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    target = col("target_cover")
    ending_stock = remaining_stock(stock, col("forecast_total"))
    order_needed = reorder_decision(
        is_below_safety_stock(ending_stock, avg_demand, col("safety_cover")), target
    )
    lead_weeks = col("lead_time_weeks") + col("delay_weeks")
    requirement = net_requirement(stock, avg_demand, lead_weeks, target)
    orders = (
        attach_forecast_total(
            filter_known_stock_and_demand(positions).filter("moq > 0"), forecasts
        )
        .selectExpr("*", scenarios_expr)
        .filter(order_needed)
        .withColumn("units", order_quantity(requirement, col("moq"), lit(True)))
        .select(
            *scenario_columns, "units", order_cost(col("units"), policy).alias("cost")
        )
    )
    all_scenarios = positions.sparkSession.range(1).selectExpr(scenarios_expr)
    return (
        orders.unionByName(all_scenarios, allowMissingColumns=True)
        .groupBy(*scenario_columns)
        .agg(
            count("units").alias("orders_needed"),
            sum_or_zero("units").alias("total_units"),
            sum_or_zero("cost").alias("total_value_usd"),
        )
    )


def affordable_target_cover(
    positions: DataFrame, budget_share: float = 0.6, policy: Policy = Policy()
) -> DataFrame:
    """Find each region's highest target cover within a reduced budget, in steps of 0.01 months.

    The budget is `budget_share` of the cost at the policy's target. Cost is non-decreasing in the
    target, so a coarse grid search brackets the result and a fine search scans only that interval.
    """
    max_step = round(policy.target_cover * 100)
    stride = math.isqrt(max_step) + 1
    orderable_positions = positions.filter(
        "region IS NOT NULL AND current_inventory IS NOT NULL"
        " AND forecast_monthly_avg > 0 AND price_usd > 0 AND moq > 0"
    )
    step, lower_bound = col("step"), col("floor")
    is_affordable = col("cost_usd") <= col("budget_usd") + _BUDGET_TOLERANCE

    coarse_totals = _total_orders_by_step(
        orderable_positions,
        lit([*range(0, max_step, stride), max_step]),
        ["region"],
        policy,
    )
    full_cost = max_by("cost_usd", step).over(Window.partitionBy("region"))
    search_bounds = (
        coarse_totals.withColumn("budget_usd", full_cost * budget_share)
        .filter(is_affordable)
        .groupBy("region")
        .agg(F.max("budget_usd").alias("budget_usd"), F.max(step).alias("floor"))
    )
    fine_steps = sequence(lower_bound, least(lower_bound + stride - 1, lit(max_step)))
    fine_totals = _total_orders_by_step(
        look_up_low_cardinality(orderable_positions, search_bounds, ["region"]),
        fine_steps,
        search_bounds.columns,
        policy,
    )
    target = (step / 100).alias("target_cover")
    candidate = struct(target, "cost_usd", "total_units", "orders_placed")
    return (
        fine_totals.filter(is_affordable | (step == lower_bound))
        .groupBy("region", "budget_usd")
        .agg(F.max(candidate).alias("best"))
        .select("region", "budget_usd", "best.*")
    )


def _total_orders_by_step(
    positions: DataFrame, steps: Column, group_columns: Sequence[str], policy: Policy
) -> DataFrame:
    """Total orders by group and target `step`. Exploded rows are pre-aggregated map-side."""
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    lead_weeks = col("lead_time_weeks")
    requirement = net_requirement(stock, avg_demand, lead_weeks, col("step") / 100)
    units = col("units")
    return (
        positions.withColumn("step", explode_outer(steps))
        .withColumn("units", round_up_to_moq(requirement, col("moq")))
        .groupBy(*group_columns, "step")
        .agg(
            F.sum(order_cost(units, policy)).alias("cost_usd"),
            F.sum(units).alias("total_units"),
            count_if(units > 0).alias("orders_placed"),
        )
    )
