"""Build inventory positions, join them to supplier terms and forecasts, and validate them.

Series keys are not unique in either positions or forecasts. Forecasts are therefore aggregated
to one row per series before joining, so the join never duplicates positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from shelfcast.cluster import broadcast_if_small
from shelfcast.functions.stock import coverage_months, risk_band
from shelfcast.operators.duplicates import first_reports
from shelfcast.operators.scaling import look_up
from shelfcast.operators.series import ordered_series_window, get_latest_reports
from shelfcast.schemas import LABEL_COLUMNS, REPORT_KEY, SERIES_KEY
from shelfcast.settings import Policy

# Columns that a position takes from the latest report of its series.
STOCK_REPORT_COLUMNS = (*LABEL_COLUMNS, "price_usd", "current_inventory")


def inventory_position(fact: DataFrame, averages: DataFrame) -> DataFrame:
    """Join each series' latest report to its `forecast_monthly_avg` and add coverage and risk.

    Unlike the risk snapshot, this keeps series that have stopped reporting, so they get a plan.
    """
    return position_from_latest(
        get_latest_reports(fact, STOCK_REPORT_COLUMNS), averages
    )


def position_from_latest(latest_reports: DataFrame, averages: DataFrame) -> DataFrame:
    """Like `inventory_position`, but from one row per series with the `STOCK_REPORT_COLUMNS`."""
    coverage = coverage_months(col("current_inventory"), col("forecast_monthly_avg"))
    positions = latest_reports.join(averages, list(SERIES_KEY)).withColumn(
        "coverage_months", coverage
    )
    return positions.withColumn("risk_level", risk_band(col("coverage_months")))


def attach_lead_time(
    df: DataFrame, lead_times: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Add `lead_time_weeks` by exact category match, falling back to the policy default."""
    return _join_lead_times(df, lead_times).fillna(
        {"lead_time_weeks": policy.default_lead_weeks}
    )


def attach_moq(df: DataFrame, moqs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add the minimum order quantity `moq` by SKU, falling back to the policy default."""
    return df.join(moqs, "sku", "left").fillna({"moq": policy.default_moq})


def attach_supplier_terms(
    positions: DataFrame,
    lead_times: DataFrame,
    moqs: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Add lead time and MOQ. Each lookup table is broadcast only if it is small enough."""
    return attach_moq(attach_lead_time(positions, lead_times, policy), moqs, policy)


def attach_forecast(
    positions: DataFrame,
    forecasts: DataFrame,
    measures: Sequence[str] = ("forecast_units",),
    how: str = "inner",
) -> DataFrame:
    """Add `path`, a date-sorted array of the series' `measures` and running totals (`to_date`).

    Forecast rows with the same series and date are summed.
    """
    return look_up(
        positions, build_forecast_paths(forecasts, measures), SERIES_KEY, how
    )


def build_forecast_paths(
    forecasts: DataFrame, measures: Sequence[str] = ("forecast_units",)
) -> DataFrame:
    """Return one row per series with the `path` array described in `attach_forecast`."""
    date_totals = (
        _drop_null_keys(forecasts)
        .groupBy(*REPORT_KEY)
        .agg(*(F.sum(m).alias(m) for m in measures))
    )
    cumulative_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    to_date = struct(
        *(F.sum(measure).over(cumulative_window).alias(measure) for measure in measures)
    )
    running_totals = date_totals.withColumn("to_date", to_date)
    path = sort_array(collect_list(struct("date", *measures, "to_date")))
    return running_totals.groupBy(*SERIES_KEY).agg(path.alias("path"))


def attach_forecast_total(positions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add `forecast_total`, the demand over the horizon. Drop positions without a forecast."""
    totals = (
        _drop_null_keys(forecasts)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("forecast_units").alias("forecast_total"))
    )
    return look_up(positions, totals, SERIES_KEY)


def filter_known_stock_and_demand(positions: DataFrame) -> DataFrame:
    """Return the positions with non-null stock and forecast demand."""
    return positions.filter(
        "current_inventory IS NOT NULL AND forecast_monthly_avg IS NOT NULL"
    )


def build_blocking_checks(has_forecast: Column) -> dict[str, Column]:
    """Return the named conditions that exclude a position from the plan. Requires `moq`."""
    return {
        "missing_key": isnull("sku") | isnull("region"),
        "missing_stock": isnull("current_inventory"),
        "missing_demand": isnull("forecast_monthly_avg"),
        "no_forecast": ~has_forecast,
        "bad_moq": col("moq") < 1,
    }


def find_input_problems(
    positions: DataFrame, forecasts: DataFrame, lead_times: DataFrame, moqs: DataFrame
) -> DataFrame:
    """Return one row per position and failed check; `blocking` separates errors from warnings."""
    date_counts = (
        forecasts.groupBy(*REPORT_KEY).agg(count("*").alias("date_rows")).drop("date")
    )
    position_keys = positions.select(*SERIES_KEY, lit(1).alias("listings"))
    series_counts = (
        _drop_null_keys(
            date_counts.unionByName(position_keys, allowMissingColumns=True)
        )
        .groupBy(*SERIES_KEY)
        .agg(F.max("date_rows").alias("date_rows"), F.sum("listings").alias("listings"))
    )
    with_terms = _join_lead_times(positions, lead_times).join(moqs, "sku", "left")
    blocking_checks = build_blocking_checks(has_forecast=isnotnull("date_rows"))
    warning_checks = {
        "repeated_position": col("listings") > 1,
        "repeated_forecast_date": col("date_rows") > 1,
        "missing_price": isnull("price_usd"),
        "missing_cover": isnull("coverage_months"),
        "default_moq": isnull("moq"),
        "default_lead_time": isnull("lead_time_weeks"),
    }
    failed_checks = array(
        *(
            when(condition, name)
            for name, condition in (blocking_checks | warning_checks).items()
        )
    )
    return (
        look_up(with_terms, series_counts, SERIES_KEY, "left")
        .select("position_id", explode(failed_checks).alias("problem"), *SERIES_KEY)
        .filter("problem IS NOT NULL")
        .withColumn("blocking", col("problem").isin(*blocking_checks))
    )


def find_discrepancies(
    positions: DataFrame,
    feed_rows: DataFrame,
    forecasts: DataFrame,
    tolerance: float = 0.1,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return one row per position and measure (`figure`) outside the relative `tolerance`.

    Stock is compared with the latest count in the feeds, demand with the forecast file's mean, and
    coverage with the position's own stock and demand. Measures null on either side are skipped.
    `gap` is the listed value minus the expected value, and `gap_cost_usd` is the purchase cost of
    the equivalent units.
    """
    stock = col("current_inventory")
    measure = col("figure")
    stock_counts = first_reports(feed_rows, values=["current_inventory"]).filter(
        stock.isNotNull()
    )
    latest_counts = stock_counts.groupBy(*SERIES_KEY).agg(
        max_by(stock, "date").alias("counted")
    )
    forecast_means = forecasts.groupBy(*SERIES_KEY).agg(
        avg("forecast_units").alias("mean_forecast")
    )
    reference_values = _drop_null_keys(latest_counts).join(
        _drop_null_keys(forecast_means), list(SERIES_KEY), "full"
    )
    expected_values = {
        "current_inventory": col("counted"),
        "forecast_monthly_avg": col("mean_forecast"),
        "coverage_months": coverage_months(stock, col("forecast_monthly_avg")),
    }
    comparisons = [
        struct(
            lit(name).alias("figure"),
            col(name).alias("listed"),
            value.alias("expected"),
        )
        for name, value in expected_values.items()
    ]
    gap = col("listed") - col("expected")
    gap_units = when(
        measure == "coverage_months", gap * col("forecast_monthly_avg")
    ).otherwise(gap)
    gap_cost = (F.abs(gap_units) * col("price_usd") * policy.cost_ratio).alias(
        "gap_cost_usd"
    )
    return (
        look_up(positions, reference_values, SERIES_KEY, "left")
        .select("*", inline(array(*comparisons)))
        .filter(F.abs(gap) > tolerance * F.abs("expected"))
        .select(
            "position_id",
            *SERIES_KEY,
            measure,
            "listed",
            "expected",
            gap.alias("gap"),
            gap_cost
        )
    )


def _join_lead_times(df: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Left-join lead times, broadcast if small, to avoid a shuffle on low-cardinality category."""
    return df.join(broadcast_if_small(lead_times), "category", "left")


def _drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null SKU or region, which belong to no series and must not match a join."""
    return df.filter("sku IS NOT NULL AND region IS NOT NULL")
