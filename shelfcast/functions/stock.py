"""Stock cover, risk bands and order sizing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, ceil, greatest, lit, try_divide, when

from shelfcast.functions.numbers import round_scaled
from shelfcast.settings import RISK_BOUNDS, RISK_LABELS, UNKNOWN_RISK, URGENCY_LEVELS

WEEKS_PER_MONTH = 4


def coverage_months(stock: Column, monthly_demand: Column) -> Column:
    """Compute months of stock cover to one decimal; null if demand is zero or null."""
    return round_scaled(try_divide(stock, monthly_demand), 1)


def risk_band(
    cover: Column,
    labels: Sequence[str] = RISK_LABELS,
    bounds: Sequence[float] = RISK_BOUNDS,
) -> Column:
    """Return the label of the first bound greater than `cover`, defaulting to the last label."""
    band = when(cover.isNull(), UNKNOWN_RISK)
    for bound, label in zip(bounds, labels[:-1], strict=True):
        band = band.when(cover < bound, label)
    return band.otherwise(labels[-1])


def remaining_stock(stock: Column, demand: Column) -> Column:
    """Compute the stock left after demand. Unmet demand counts as lost sales, not backorders."""
    return greatest(stock - demand, lit(0.0))


def is_below_safety_stock(
    stock: Column, monthly_demand: Column, safety_cover: Column | float
) -> Column:
    """Check whether the unrounded cover is below `safety_cover`. False if there is no demand."""
    return when(monthly_demand > 0, stock / monthly_demand < safety_cover).otherwise(
        False
    )


def net_requirement(
    stock: Column,
    monthly_demand: Column,
    lead_weeks: Column,
    target_cover: Column | float,
) -> Column:
    """Compute the shortfall in units against the target cover at the end of the lead time."""
    stock_at_arrival = remaining_stock(
        stock, monthly_demand * (lead_weeks / WEEKS_PER_MONTH)
    )
    return greatest(monthly_demand * target_cover - stock_at_arrival, lit(0.0))


def round_up_to_moq(units: Column, moq: Column) -> Column:
    """Round units up to a multiple of the minimum order quantity (MOQ); null if the MOQ is 0."""
    return ceil(try_divide(units, moq)) * moq


def order_quantity(requirement: Column, moq: Column, needs_order: Column) -> Column:
    """Round the requirement up to a multiple of the MOQ, with at least one MOQ if `needs_order`."""
    return (
        when(requirement > 0, round_up_to_moq(requirement, moq))
        .when(needs_order, moq)
        .otherwise(0)
    )


def order_urgency(needs_order: Column, days_until_order: Column) -> Column:
    """Classify an order's urgency by the number of days until it must be placed."""
    overdue, this_week, this_month, upcoming, planned = URGENCY_LEVELS
    return (
        when(~needs_order, planned)
        .when(days_until_order < 0, overdue)
        .when(days_until_order <= 7, this_week)
        .when(days_until_order <= 30, this_month)
        .otherwise(upcoming)
    )


def urgency_rank(urgency: Column) -> Column:
    """Return the sort rank of an urgency level, where 0 is the most urgent."""
    return (array_position(lit(list(URGENCY_LEVELS)), urgency) - 1).cast("int")
