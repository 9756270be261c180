"""Jobs for costing the replenishment plan and running demand, policy and budget scenarios."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import policy_replay, projection, purchasing, transfers
from shelfcast.operators.replenishment import assess_positions, decide_orders
from shelfcast.plans.replenishment import read_plan, join_order_terms
from shelfcast.settings import Policy
from shelfcast.sources.planner_files import read_forecasts, read_positions
from shelfcast.sources.tables import read_history


def stockout_scenarios(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Project each stock position under the low, point and high forecasts.

    Returns three rows per position, each with the safety stock breach date, stockout date, unmet
    demand and revenue at risk.
    """
    positions_df = read_positions(spark, data_dir)
    forecasts_df = read_forecasts(spark, data_dir)
    return projection.stockout_scenarios(positions_df, forecasts_df, policy)


def replay_reorder_policy(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Backtest the reorder policy against the historical demand of each series.

    Starting from the earliest known inventory, each simulated month receives due orders, fulfils
    demand from available stock and applies the plan's reorder rule, using the three-month mean
    demand as the forecast. Returns one row per series with lost sales, orders placed and mean
    inventory.
    """
    calendars_df = policy_replay.build_demand_calendars(read_history(spark, data_dir))
    orderable_df = join_order_terms(calendars_df, data_dir, policy).filter("moq > 0")
    return policy_replay.replay_policy(orderable_df, policy)


def excess_stock(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return the positions that remain overstocked after all forecast demand is met.

    Includes the units above target coverage and their cost. `dead_stock` flags positions with zero
    forecast demand.
    """
    positions_df = read_positions(spark, data_dir)
    forecasts_df = read_forecasts(spark, data_dir)
    return projection.find_excess_stock(positions_df, forecasts_df, policy)


def regional_transfers(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Plan stock transfers from regions with a surplus of a product to regions with a shortage.

    Surplus is stock above target coverage, and shortage is the gap to safety stock. The largest
    quantities are matched first. Returns one row per SKU, source region and destination region.
    """
    return transfers.plan_regional_transfers(read_positions(spark, data_dir), policy)


def rolling_order_schedule(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Schedule the receipts that keep each position above safety stock over the forecast horizon.

    Unlike the replenishment plan, which contains only the next order, this returns one row per
    position and month with opening stock, demand, receipts, closing stock and order date.
    """
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    return projection.rolling_order_schedule(
        positions_df, read_forecasts(spark, data_dir), policy
    )


def policy_scenarios(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute the plan's cost over a grid of target coverage, safety stock and supplier delay.

    Returns one row per combination with the resulting order count, units and cost.
    """
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    return purchasing.policy_scenarios(
        positions_df, read_forecasts(spark, data_dir), policy=policy
    )


def purchase_calendar(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Aggregate the required orders by order month and delivery month.

    Returns one row per region, category and month, with cumulative spend for cash flow planning.
    Overdue orders are treated as placed on `policy.as_of`.
    """
    return purchasing.purchase_calendar(read_plan(spark, data_dir, policy), policy)


def combined_purchase_orders(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Consolidate regional orders by SKU and month so the minimum order quantity applies once.

    Returns one row per SKU and month. `saved_units` is the reduction in units compared with
    ordering separately.
    """
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    assessed_df = assess_positions(
        positions_df, read_forecasts(spark, data_dir), policy
    )
    return purchasing.consolidate_orders(decide_orders(assessed_df, policy), policy)


def fund_orders_by_priority(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    budget_share: float = 0.5,
) -> DataFrame:
    """Mark orders as funded in priority order until the budget is exhausted.

    Returns one row per required order with a positive cost, including its priority and the
    cumulative cost. The budget is `budget_share` of the total cost of those orders.
    """
    return purchasing.fund_by_priority(read_plan(spark, data_dir, policy), budget_share)


def affordable_target_cover(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    budget_share: float = 0.6,
) -> DataFrame:
    """Find the highest uniform target coverage whose orders fit each region's budget.

    Returns one row per region with the target, to 0.01 months, and the resulting order totals.
    The budget is `budget_share` of the cost at `policy.target_cover`.
    """
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    return purchasing.affordable_target_cover(positions_df, budget_share, policy)
