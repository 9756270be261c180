"""Analyses of the stored history: gaps, growth, price spreads, inventory risk and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    asc,
    avg,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    median,
    size,
    stddev_samp,
    try_divide,
    when,
    year,
)

from shelfcast.functions.dates import month_index, month_start
from shelfcast.functions.money import convert_to_usd, money_sum, to_cents, to_dollars
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.operators.metrics import stock_cover
from shelfcast.operators.scaling import add_rank_and_running_total
from shelfcast.operators.series import (
    demand,
    ordered_series_window,
    latest_date,
    series_window,
)
from shelfcast.schemas import REPORT_KEY, SERIES_KEY
from shelfcast.settings import FEEDS, Policy

FEED_REGIONS = tuple(layout.region for layout in FEEDS)

# Upper bounds: cumulative revenue percentage for A and B, coefficient of variation for X and Y.
ABC_PERCENT_THRESHOLDS = (80, 95)
XYZ_VARIATION_THRESHOLDS = (0.5, 1.0)


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Find each range of consecutive months without a report, up to the table's latest month.

    Gaps are derived from the date of each series' next report, so no date spine is needed.
    """
    with_next_date_df = history.select(
        *REPORT_KEY, lead("date").over(ordered_series_window()).alias("next")
    )
    resume_date = coalesce("next", add_months(latest_date(history), 1))
    return (
        with_next_date_df.withColumn("resumes", month_start(resume_date))
        .select(
            *SERIES_KEY,
            add_months(month_start("date"), 1).alias("gap_start"),
            add_months("resumes", -1).alias("gap_end"),
            (month_index("resumes") - month_index("date") - 1).alias("missing_months"),
            col("date").alias("last_report"),
            isnull("next").alias("still_silent"),
        )
        .filter("missing_months > 0")
    )


def calendar_month_growth(history: DataFrame) -> DataFrame:
    """Compute YoY growth and trailing totals by calendar month, so gaps do not shift windows."""
    monthly_df = (
        history.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, month_start("date").alias("month"))
        .agg(F.sum("units_sold").alias("units"))
    )
    month_window = series_window().orderBy("number")
    windowed_df = monthly_df.withColumn("number", month_index("month")).select(
        "*",
        F.sum("units")
        .over(month_window.rangeBetween(-12, -12))
        .alias("prior_year_units"),
        F.sum("units")
        .over(month_window.rangeBetween(-11, 0))
        .alias("trailing_12m_units"),
        count("units")
        .over(month_window.rangeBetween(-11, 0))
        .cast("int")
        .alias("trailing_months"),
    )
    units = col("units")
    prior_year_units = col("prior_year_units")
    growth = when(prior_year_units > 0, (units / prior_year_units - 1) * 100).alias(
        "growth_pct"
    )
    return windowed_df.select(
        *SERIES_KEY,
        "month",
        units,
        prior_year_units,
        growth,
        "trailing_12m_units",
        "trailing_months",
    )


def sku_region_comparison(
    history: DataFrame, regions: Sequence[str] = FEED_REGIONS
) -> DataFrame:
    """Return USD revenue and the latest non-null price per SKU and year, pivoted by region."""
    usd_df = history.filter(col("region").isin(*regions)).withColumns(
        {
            "revenue": convert_to_usd("local_revenue"),
            "price": convert_to_usd("local_price"),
        }
    )
    revenue_aggs, price_aggs = {}, {}
    for region in regions:
        in_region = col("region") == region
        price_date = when(in_region & isnotnull("price"), col("date"))
        revenue_aggs[f"revenue_{region.lower()}"] = money_sum(
            when(in_region, col("revenue"))
        )
        price_aggs[f"price_{region.lower()}"] = max_by("price", price_date)
    yearly_df = usd_df.groupBy("sku", year("date").alias("year")).agg(
        *(value.alias(name) for name, value in (revenue_aggs | price_aggs).items())
    )
    positive_prices = F.filter(array(*price_aggs), lambda price: price > 0)
    ratio = when(
        size(positive_prices) > 1,
        array_max(positive_prices) / array_min(positive_prices),
    )
    return yearly_df.withColumn("price_ratio", ratio)


def inventory_turnover(history: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Compute turnover (cost of sales over inventory cost) per region, category and year.

    Each series' mean stock is weighted by the number of months in which it reports, so partial
    years and four-weekly reports do not distort `turns_per_year`. `mean_stock_usd` averages over
    the months in which the group reports. Only reports with units, inventory and a positive unit
    cost are included.
    """
    unit_cost = convert_to_usd("local_price") * policy.cost_ratio
    group_columns = ("region", "category", "year")
    series = (
        history.withColumns({"unit_cost": unit_cost, "year": year("date")})
        .filter(
            "unit_cost > 0 AND units_sold IS NOT NULL AND current_inventory IS NOT NULL"
        )
        .groupBy(*group_columns, "sku")
        .agg(
            F.sum(demand() * col("unit_cost")).alias("sold"),
            avg(clip_at_zero(col("current_inventory")) * col("unit_cost")).alias(
                "held"
            ),
            expr("bit_or(shiftleft(1, month(date)))").alias("month_bits"),
        )
    )
    stock_months = F.sum(col("held") * bit_count("month_bits"))
    return series.groupBy(*group_columns).agg(
        count("*").alias("skus"),
        F.sum("sold").alias("cost_of_sales_usd"),
        (stock_months / bit_count(bit_or("month_bits"))).alias("mean_stock_usd"),
        try_divide(F.sum("sold"), stock_months / 12).alias("turns_per_year"),
    )


def risk_transitions(history: DataFrame) -> DataFrame:
    """Count risk band transitions between a series' consecutive reports, by region and year."""
    transitions = stock_cover(history).select(
        "region",
        year("date").alias("year"),
        lag("inventory_risk").over(ordered_series_window()).alias("from_risk"),
        col("inventory_risk").alias("to_risk"),
    )
    group_columns = ("region", "year", "from_risk")
    counts = (
        transitions.filter("from_risk IS NOT NULL")
        .groupBy(*group_columns, "to_risk")
        .agg(count("*").alias("moves"))
    )
    total_transitions = F.sum("moves").over(Window.partitionBy(*group_columns))
    return counts.withColumn("share", col("moves") / total_transitions)


def find_low_cover_periods(history: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Find runs of consecutive low-cover reports. Null cover ends a run; a date gap does not."""
    cover = col("inventory_coverage_months")
    is_low = (cover < threshold).eqNullSafe(True)
    with_run_id_df = stock_cover(history).withColumns(
        {
            "spell": count_if(~is_low).over(ordered_series_window()),
            "is_last": lead("date").over(ordered_series_window()).isNull(),
        }
    )
    return (
        with_run_id_df.filter(is_low)
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("reports"),
            F.min(cover).alias("lowest_cover"),
            count_if(col("current_inventory") <= 0).alias("empty_reports"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("spell")
    )


def abc_xyz_classes(history: DataFrame) -> DataFrame:
    """Classify series by cumulative share of regional revenue (ABC) and demand variation (XYZ)."""
    series = history.groupBy(*SERIES_KEY).agg(
        greatest(F.sum(to_cents(convert_to_usd("local_revenue"))), lit(0)).alias(
            "cents"
        ),
        try_divide(stddev_samp(demand()), avg(demand())).alias("variation"),
    )
    cents = col("cents")
    ranked_df = add_rank_and_running_total(
        series, [cents.desc(), asc("sku")], ["region"], cents
    )
    preceding_cents = col("running_amount") - cents
    total_cents = col("total_amount")
    is_a, is_b = (
        preceding_cents * 100 < total_cents * percent
        for percent in ABC_PERCENT_THRESHOLDS
    )
    is_x, is_y = (
        F.round("variation", 6) <= bound for bound in XYZ_VARIATION_THRESHOLDS
    )
    return ranked_df.select(
        *SERIES_KEY,
        to_dollars(cents).alias("revenue_usd"),
        col("rank").alias("revenue_rank"),
        when(is_a, "A").when(is_b, "B").otherwise("C").alias("abc_class"),
        "variation",
        when(is_x, "X").when(is_y, "Y").otherwise("Z").alias("xyz_class"),
    )


def find_demand_outliers(
    history: DataFrame, min_values: int = 12, threshold: float = 5.0
) -> DataFrame:
    """Find reports more than `threshold` median absolute deviations from their series' median."""
    units = col("units_sold")
    window = series_window()
    deviation = units - col("series_median")
    return (
        history.filter(units.isNotNull())
        .select(
            *REPORT_KEY,
            units,
            median(units).over(window).alias("series_median"),
            count("*").over(window).alias("values"),
        )
        .filter(col("values") >= min_values)
        .withColumn("median_deviation", median(F.abs(deviation)).over(window))
        .withColumn("score", try_divide(deviation, "median_deviation"))
        .filter(F.abs("score") > threshold)
        .drop("values")
    )
