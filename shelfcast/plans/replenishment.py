"""Jobs that plan replenishment orders from the stock list, forecasts and supplier terms."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.operators import projection, replenishment
from shelfcast.operators.feeds import union_sources
from shelfcast.operators.positions import (
    attach_supplier_terms,
    find_discrepancies,
    find_input_problems,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import Policy
from shelfcast.sources.planner_files import read_forecasts, read_positions
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_feeds, read_table

logger = logging.getLogger(__name__)


def plan_replenishment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = Policy(),
    positions_csv: str | None = None,
    forecasts_csv: str | None = None,
    single_line_csv: bool = False,
) -> DataFrame:
    """Recommend an order date, quantity and cost for each position in the stock list.

    An order is needed if cover is below the target, or if projected stock falls below the safety
    level. It is timed to arrive at that breach and sized, in whole lots, to restore the target.

    Writes the plan as CSV, most urgent first, along with its totals and `unplanned_positions`.
    Positions and forecasts come from the input tables unless CSV paths are given. Names may contain
    line breaks, so each CSV file is read by a single task unless `single_line_csv` is set.
    """
    store = Store.for_job(spark, "plan_replenishment", output_dir)
    positions_df = read_positions(spark, data_dir, positions_csv, single_line_csv)
    positions_df = join_order_terms(positions_df, data_dir, policy)
    forecasts_df = read_forecasts(spark, data_dir, forecasts_csv, single_line_csv)
    assessed_df = checkpoint_dataframe(
        replenishment.assess_positions(positions_df, forecasts_df, policy)
    )
    plan_df = replenishment.select_plan_columns(
        replenishment.decide_orders(assessed_df, policy)
    )
    store.replace_all(
        {
            "replenishment_plan_csv": (replenishment.prioritise_plan(plan_df), "csv"),
            "unplanned_positions": (
                replenishment.unplanned_positions(assessed_df),
                "parquet",
            ),
            "urgency_summary": (replenishment.urgency_summary(plan_df), "json"),
            "order_totals": (replenishment.order_totals(plan_df), "json"),
        }
    )
    store.commit()
    logger.info("Needed orders: %s", store.read("order_totals").first().asDict())
    return plan_df


def export_planner_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = Policy(),
    plan_dir: str | None = None,
) -> DataFrame:
    """Export the full plan as a prioritised list for buyers.

    `priority` starts at 1 and ranks rows across all regions by urgency, then by ascending cover.
    The list is written in that order to the CSV table `planner_list`.
    """
    store = Store.for_job(spark, "export_planner_list", output_dir)
    plan_df = read_plan(spark, data_dir, policy, plan_dir)
    planner_list_df = replenishment.planner_list(
        plan_df, SERIES_KEY if plan_dir else ["position_id"]
    )
    store.replace("planner_list", planner_list_df, "csv")
    store.commit()
    return planner_list_df


def urgency_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    plan_dir: str | None = None,
) -> DataFrame:
    """Aggregate the plan's line count, units and cost by urgency level.

    `Planned` lines are included, so the totals can exceed those of `order_totals`.
    """
    return replenishment.urgency_summary(read_plan(spark, data_dir, policy, plan_dir))


def order_totals(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = Policy(),
    plan_dir: str | None = None,
) -> DataFrame:
    """Return one row with the count, total units and total cost of the needed orders."""
    if plan_dir:
        return replenishment.order_totals(read_plan(spark, data_dir, policy, plan_dir))
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    orders_df = replenishment.compute_order_values(
        positions_df, read_forecasts(spark, data_dir), policy
    )
    return replenishment.order_totals(orders_df)


def planner_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stock list against the forecasts and supplier terms before planning.

    Returns one row per position and problem. A `blocking` problem excludes the position from the
    plan. Other problems mean that it is planned using a default value or duplicated input.
    """
    return find_input_problems(
        read_positions(spark, data_dir),
        read_forecasts(spark, data_dir),
        read_table(spark, data_dir, "lead_times"),
        read_table(spark, data_dir, "order_minimums"),
    )


def reconcile_stock_list(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.1,
    policy: Policy = Policy(),
) -> DataFrame:
    """Find discrepancies between the stock list and the other input tables.

    The plan uses the listed stock, demand and cover without verifying them. Returns one row per
    position and metric, comparing the `listed` value with the value `expected` from the feeds'
    latest stock count, the forecast file, or the position's own stock and demand. Sort by
    `gap_cost_usd` to find the most significant discrepancies.
    """
    feeds_df = union_sources(read_feeds(spark, data_dir))
    positions_df = read_positions(spark, data_dir)
    forecasts_df = read_forecasts(spark, data_dir)
    return find_discrepancies(positions_df, feeds_df, forecasts_df, tolerance, policy)


def project_inventory(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Project each position's stock and cover after every forecast month, assuming no orders.

    The plan derives its stockout and safety dates from these projections.
    """
    positions_df = read_positions(spark, data_dir)
    forecasts_df = read_forecasts(spark, data_dir)
    return projection.project_inventory(positions_df, forecasts_df, policy)


def read_plan(
    spark: SparkSession, data_dir: str, policy: Policy, plan_dir: str | None = None
) -> DataFrame:
    """Read the planning cycle's plan from `plan_dir` if given, or compute one from the input tables."""
    if plan_dir:
        return Store(spark, plan_dir).read("plan").select(*replenishment.PLAN_COLUMNS)
    positions_df = join_order_terms(read_positions(spark, data_dir), data_dir, policy)
    return replenishment.replenishment_plan(
        positions_df, read_forecasts(spark, data_dir), policy
    )


def join_order_terms(
    positions_df: DataFrame, data_dir: str, policy: Policy
) -> DataFrame:
    """Join each position with its lead time and minimum order quantity from the input tables."""
    lead_times_df = read_table(positions_df.sparkSession, data_dir, "lead_times")
    order_minimums_df = read_table(
        positions_df.sparkSession, data_dir, "order_minimums"
    )
    return attach_supplier_terms(positions_df, lead_times_df, order_minimums_df, policy)
