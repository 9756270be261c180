"""Forecasts for series too sparse for the seasonal model: intermittent demand and new products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    month,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.functions.dates import next_month_starts
from shelfcast.operators.forecasting import collect_sorted_reports
from shelfcast.operators.scaling import look_up_low_cardinality
from shelfcast.operators.seasonality import (
    GROUP,
    build_month_array,
    aggregate_by_month_of_year,
    sum_over_months,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ForecastSettings

# Monthly demand at which a series gets half weight when pooled. Below it, Poisson noise dominates.
_HALF_WEIGHT_LEVEL = 25
# Weight, in pseudo-observations, of the parent group's seasonality in a child group's estimate.
_PARENT_GROUP_WEIGHT = 0.5
_MIN_SEASONAL_FACTOR = 0.05


def estimate_intermittent_demand(
    history_df: DataFrame,
    smoothing: float = 0.1,
    min_periods: int = 6,
    max_sales_percent: int = 70,
) -> DataFrame:
    """Estimate intermittent demand with Croston's method: smoothed size / smoothed interval."""
    series_df = (
        history_df.filter("units_sold IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("periods"),
            count_if(col("units_sold") > 0).alias("sales_periods"),
            collect_sorted_reports().alias("reports"),
        )
    )
    periods = col("periods")
    sales_periods = col("sales_periods")
    is_intermittent = (
        (periods >= min_periods)
        & (sales_periods > 0)
        & (sales_periods * 100 <= periods * max_sales_percent)
    )

    def build_state(size: Column, interval: Column, elapsed: Column) -> Column:
        return struct(
            size.alias("size"), interval.alias("interval"), elapsed.alias("waited")
        )

    def smooth(previous: Column, value: Column) -> Column:
        return coalesce(previous + (value - previous) * smoothing, value)

    def update_state(acc: Column, units: Column) -> Column:
        size = acc["size"]
        interval = acc["interval"]
        elapsed = acc["waited"] + 1
        state_after_sale = build_state(
            smooth(size, units), smooth(interval, elapsed), lit(0)
        )
        return when(units > 0, state_after_sale).otherwise(
            build_state(size, interval, elapsed)
        )

    null_double = lit(None).cast("double")
    final_state = aggregate(
        "reports.units", build_state(null_double, null_double, lit(0)), update_state
    )
    return (
        series_df.filter(is_intermittent)
        .withColumn("final", final_state)
        .selectExpr(
            *SERIES_KEY,
            "periods",
            "sales_periods",
            "final.size AS demand_size",
            "final.interval AS demand_interval",
            "final.size / final.interval AS forecast_rate",
        )
    )


def forecast_new_products(
    history_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast series too short to fit seasonality, using their level and their group's factors."""
    series_df = checkpoint_dataframe(aggregate_by_month_of_year(history_df))
    is_new = (col("history_rows") < settings.min_rows) & (array_max("reports") > 0)
    level = sum_over_months("units[{m}]") / sum_over_months(
        "reports[{m}] * season[{m}]"
    )
    horizon_df = look_up_low_cardinality(
        series_df.filter(is_new),
        _estimate_group_seasonality(series_df, settings),
        GROUP,
    ).select(
        "*",
        level.alias("level"),
        explode(next_month_starts("last_date", settings.horizon)).alias("date"),
    )
    forecast = col("level") * element_at("season", month("date"))
    return horizon_df.select(
        *SERIES_KEY,
        "date",
        "category",
        "history_rows",
        forecast.alias("forecast_units"),
    )


def _estimate_group_seasonality(
    series_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Estimate the `season` factors of each region and category from series with enough history.

    Series are weighted by sales volume and by how many months of the year they cover. Shrinkage is
    hierarchical: a group with little data is shrunk toward its region, a region toward the global
    estimate, and the global estimate toward no seasonality.
    """
    months_observed = sum_over_months("sign(reports[{m}])")
    level = try_divide(
        sum_over_months("units[{m}] / greatest(reports[{m}], 1)"), months_observed
    )
    is_eligible = (col("history_rows") >= settings.min_rows) & (col("level") > 0)
    weight = (
        (months_observed / 12) ** 4 * col("level") / (col("level") + _HALF_WEIGHT_LEVEL)
    )
    groups_df = (
        series_df.withColumn("level", level)
        .withColumn("weight", when(is_eligible, weight).otherwise(0.0))
        .groupBy(*GROUP)
        .agg(
            build_month_array(
                "struct({m}, sum(weight * reports[{m}]),"
                " sum(IF(weight > 0, weight * units[{m}] / level, 0)))"
            ).alias("months")
        )
        .select(*GROUP, inline("months").alias("month", "weight", "weighted"))
    )
    factor = lit(1.0)
    for group_cols in ((), ("region",), GROUP):
        group_window = Window.partitionBy("month", *group_cols)
        weighted_sum = (
            F.sum("weighted").over(group_window) + factor * _PARENT_GROUP_WEIGHT
        )
        factor = weighted_sum / (
            F.sum("weight").over(group_window) + _PARENT_GROUP_WEIGHT
        )
    factor = greatest(factor, lit(_MIN_SEASONAL_FACTOR))
    monthly_df = groups_df.repartition("month").withColumn("factor", factor)
    season = sort_array(collect_list(struct("month", "factor")))["factor"]
    return monthly_df.groupBy(*GROUP).agg(season.alias("season"))
