"""Simulation of a reorder policy against each series' historical demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.dates import month_index
from shelfcast.functions.numbers import clip_at_zero, to_whole
from shelfcast.functions.stock import WEEKS_PER_MONTH
from shelfcast.operators.metrics import ROLLING_WINDOW_SIZE
from shelfcast.operators.series import demand
from shelfcast.schemas import REPORT_KEY, SERIES_KEY
from shelfcast.settings import Policy

_COUNTER_FIELDS = (
    "months",
    "demand_units",
    "lost_units",
    "short_months",
    "orders_placed",
    "units_ordered",
)


def build_demand_calendars(history: DataFrame) -> DataFrame:
    """Return `category`, `opening_stock` and monthly `demands` for each series with stock data.

    Months run from the first non-null stock value through the last report, with gaps zero-filled.
    """
    stock = to_whole(clip_at_zero(col("current_inventory")), *REPORT_KEY)
    month = month_index("date").alias("month")
    monthly = history.repartition(*SERIES_KEY).groupBy(*SERIES_KEY, month)
    monthly = monthly.agg(
        F.sum(to_whole(demand(), *REPORT_KEY)).alias("units"),
        F.min(when(stock.isNotNull(), struct("date", stock.alias("stock")))).alias(
            "first"
        ),
        F.max(struct("date", "category")).alias("last"),
    )
    series = monthly.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(struct("month", "units"))).alias("units"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    month_range = sequence(month_index("first.date"), month_index("last.date"))
    demands = transform(
        month_range, lambda m: coalesce(try_element_at("units", m), lit(0))
    )
    return series.filter("first IS NOT NULL").select(
        *SERIES_KEY,
        "last.category",
        col("first.stock").alias("opening_stock"),
        demands.alias("demands"),
    )


def replay_policy(calendars: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Simulate the policy month by month, as a fold over each series' demand calendar.

    `calendars` must include the supplier terms `lead_time_weeks` and `moq`.
    """
    zero = lit(0).cast("long")
    lead_weeks = greatest("lead_time_weeks", lit(1))
    moq = col("moq").cast("long")
    initial_state = _to_struct(
        stock=col("opening_stock"),
        due=array_repeat(zero, ceil(lead_weeks / WEEKS_PER_MONTH).cast("int")),
        recent=array().cast("array<long>"),
        stock_sum=zero,
        **dict.fromkeys(_COUNTER_FIELDS, zero),
    )

    def array_sum(values: Column) -> Column:
        return aggregate(values, zero, lambda acc, x: acc + x)

    def simulate_month(state: Column, demand_units: Column) -> Column:
        on_hand = state["stock"] + state["due"][0]
        stock = greatest(on_hand - demand_units, zero)
        lost_units = greatest(demand_units - on_hand, zero)
        open_orders = F.slice(state["due"], 2, size(state["due"]))
        recent_demand = F.slice(
            array_prepend(state["recent"], demand_units), 1, ROLLING_WINDOW_SIZE
        )
        # Scale quantities so that mean weekly demand is an integer, avoiding rounding errors.
        scale = WEEKS_PER_MONTH * size(recent_demand)
        weekly_demand = array_sum(recent_demand)
        projected_stock = greatest(
            scale * (stock + array_sum(open_orders)) - weekly_demand * lead_weeks, zero
        )
        shortfall = (
            policy.target_cover * WEEKS_PER_MONTH * weekly_demand - projected_stock
        )
        is_below_safety = (
            projected_stock < policy.safety_cover * WEEKS_PER_MONTH * weekly_demand
        )
        order_qty = when(
            is_below_safety & (shortfall > 0), ceil(shortfall / (scale * moq)) * moq
        ).otherwise(zero)
        increments = (
            1,
            demand_units,
            lost_units,
            (lost_units > 0).cast("long"),
            (order_qty > 0).cast("long"),
            order_qty,
        )
        return _to_struct(
            stock=stock,
            due=array_append(open_orders, order_qty),
            recent=recent_demand,
            stock_sum=state["stock_sum"] + stock,
            **{
                name: state[name] + increment
                for name, increment in zip(_COUNTER_FIELDS, increments, strict=True)
            },
        )

    simulated_df = calendars.select(
        *SERIES_KEY, aggregate("demands", initial_state, simulate_month).alias("end")
    )
    return simulated_df.select(
        *SERIES_KEY,
        *(
            col("end")[name].cast("long" if "units" in name else "int").alias(name)
            for name in _COUNTER_FIELDS
        ),
        (col("end.stock_sum") / col("end.months")).alias("mean_stock"),
    )


def _to_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
