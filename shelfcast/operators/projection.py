"""Project each position's inventory over its forecast horizon."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    concat,
    element_at,
    get,
    inline,
    inline_outer,
    lit,
    rint,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions.dates import shift_days
from shelfcast.functions.numbers import clip_at_zero, round_exact
from shelfcast.functions.stock import (
    is_below_safety_stock,
    remaining_stock,
    round_up_to_moq,
)
from shelfcast.operators.positions import (
    attach_forecast,
    attach_forecast_total,
    filter_known_stock_and_demand,
)
from shelfcast.schemas import FORECAST_MEASURE_COLUMNS, SERIES_KEY
from shelfcast.settings import Policy

# Sentinel coverage value for positions with no forecast demand.
UNLIMITED_COVER_MONTHS = 99.0

DEMAND_SCENARIOS = {
    "low": "forecast_low",
    "point": "forecast_units",
    "high": "forecast_high",
}

_DATES_PER_CHUNK = 64


def first_breach_dates(
    policy: Policy, measure: str = "forecast_units"
) -> dict[str, Column]:
    """Return columns for the first stockout and safety stock breach dates in `path`, or null."""

    def find_first_date(is_breach: Callable[[Column], Column]) -> Column:
        breaches = F.filter(
            "path",
            lambda entry: is_breach(
                remaining_stock(col("current_inventory"), entry["to_date"][measure])
            ),
        )
        return get(breaches, 0)["date"]

    avg_demand = col("forecast_monthly_avg")
    return {
        "stockout_date": find_first_date(lambda stock: stock == 0),
        "below_safety_date": find_first_date(
            lambda stock: is_below_safety_stock(stock, avg_demand, policy.safety_cover)
        ),
    }


def project_inventory(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Project each position's stock and coverage after each forecast date, assuming no receipts."""
    position_months = attach_forecast(
        filter_known_stock_and_demand(positions), forecasts
    ).select("*", inline("path"))
    closing_stock = remaining_stock(
        col("current_inventory"), col("to_date.forecast_units")
    )
    stock = col("stock")
    coverage = col("cover")
    avg_demand = col("forecast_monthly_avg")
    return (
        position_months.withColumn("stock", closing_stock)
        .withColumn(
            "cover",
            when(avg_demand > 0, stock / avg_demand).otherwise(UNLIMITED_COVER_MONTHS),
        )
        .select(
            "position_id",
            *SERIES_KEY,
            col("date").alias("month"),
            col("forecast_units").cast("double").alias("demand"),
            rint(stock).alias("stock_end"),
            round_exact(coverage, 1).alias("coverage_months"),
            (stock == 0).alias("out_of_stock"),
            is_below_safety_stock(stock, avg_demand, policy.safety_cover).alias(
                "below_safety"
            ),
        )
    )


def stockout_scenarios(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Return each position's breach dates and lost sales under low, point and high demand."""

    def build_outcome(scenario: str, measure: str) -> Column:
        total_demand = element_at("path", -1)["to_date"][measure]
        unmet_units = clip_at_zero(
            total_demand - clip_at_zero(col("current_inventory"))
        )
        breach_dates = (
            date.alias(name)
            for name, date in first_breach_dates(policy, measure).items()
        )
        return struct(
            lit(scenario).alias("scenario"),
            *breach_dates,
            unmet_units.alias("unmet_units"),
        )

    outcomes = array(
        *(build_outcome(*scenario) for scenario in DEMAND_SCENARIOS.items())
    )
    return (
        attach_forecast(
            filter_known_stock_and_demand(positions),
            forecasts,
            FORECAST_MEASURE_COLUMNS,
        )
        .select("position_id", *SERIES_KEY, "price_usd", inline_outer(outcomes))
        .selectExpr(
            "position_id",
            "scenario",
            *SERIES_KEY,
            "stockout_date",
            "below_safety_date",
            "unmet_units",
            "unmet_units * price_usd AS revenue_at_risk_usd",
        )
    )


def find_excess_stock(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Return positions that end the forecast horizon at least one unit above target stock."""
    total_demand = col("forecast_total")
    excess_units = col("excess_units")
    target_stock = policy.target_cover * clip_at_zero(col("forecast_monthly_avg"))
    return (
        attach_forecast_total(filter_known_stock_and_demand(positions), forecasts)
        .withColumn(
            "excess_units", col("current_inventory") - total_demand - target_stock
        )
        .filter(excess_units >= 1)
        .select(
            "position_id",
            *SERIES_KEY,
            "category",
            total_demand,
            excess_units,
            (excess_units * col("price_usd") * policy.cost_ratio).alias(
                "excess_cost_usd"
            ),
            (total_demand == 0).alias("dead_stock"),
        )
    )


def rolling_order_schedule(
    positions: DataFrame, forecasts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Schedule the receipts that keep positions at or above safety stock. Requires supplier terms.

    A month that would close below safety stock is replenished to the target in MOQ multiples, and
    its closing stock opens the next month. Window functions cannot express this recurrence, so it
    is a scan over the `path` array. The scan copies its accumulator array at every step, so long
    paths are chunked: one scan computes each chunk's opening stock, and a second computes the
    opening stocks within a chunk.
    """
    avg_demand = col("forecast_monthly_avg")
    moq = col("moq")

    def compute_receipt(net_stock: Column) -> Column:
        order_qty = round_up_to_moq(policy.target_cover * avg_demand - net_stock, moq)
        return when(net_stock < policy.safety_cover * avg_demand, order_qty).otherwise(
            0
        )

    def advance_month(stock: Column, demand: Column) -> Column:
        return stock - demand + compute_receipt(stock - demand)

    def advance_chunk(stock: Column, chunk: Column) -> Column:
        return aggregate(chunk["forecast_units"], stock, advance_month)

    orderable_positions = filter_known_stock_and_demand(positions).filter(
        (avg_demand > 0) & (moq > 0)
    )
    chunk_starts = sequence(lit(1), size("path"), lit(_DATES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("path", start, _DATES_PER_CHUNK)
    )
    chunk_opening_stocks = _exclusive_scan(
        chunks, clip_at_zero(col("current_inventory")), advance_chunk
    )
    demands = col("leg.forecast_units")
    schedule = arrays_zip(
        col("leg.date").alias("month"),
        _exclusive_scan(demands, col("on_hand"), advance_month).alias("opening_stock"),
        demands.alias("demand"),
    )
    net_stock = col("opening_stock") - col("demand")
    receipt_units = col("receipt_units")
    order_date = shift_days(col("month"), col("lead_time_weeks") * -7)
    return (
        attach_forecast(orderable_positions, forecasts)
        .select(
            "*",
            inline_outer(
                arrays_zip(chunks.alias("leg"), chunk_opening_stocks.alias("on_hand"))
            ),
        )
        .select("*", inline_outer(schedule))
        .withColumn("receipt_units", compute_receipt(net_stock))
        .select(
            "position_id",
            *SERIES_KEY,
            "month",
            "opening_stock",
            "demand",
            receipt_units,
            (net_stock + receipt_units).alias("closing_stock"),
            when(receipt_units > 0, order_date).alias("order_date"),
        )
    )


def _exclusive_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator value before each element of the non-empty array `values`."""
    return aggregate(
        F.slice(values, 1, size(values) - 1),
        array(initial),
        lambda acc, x: concat(acc, array(merge(element_at(acc, -1), x))),
    )
