"""Planning metrics for each report: USD values, rolling demand, growth, stock cover and risk.

Windows are row-based rather than calendar-based, so gaps and four-weekly reports shift them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    lag,
    lit,
    signum,
    struct,
    when,
)

from shelfcast.cluster import broadcast_if_small
from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.money import usd_rate
from shelfcast.functions.numbers import round_scaled
from shelfcast.functions.stock import coverage_months, risk_band
from shelfcast.operators.series import ordered_series_window
from shelfcast.schemas import LABEL_COLUMNS, REPORT_KEY, SERIES_KEY
from shelfcast.settings import RISK_LABELS, USD_RATES

ROLLING_WINDOW_SIZE = 3


def add_planning_metrics(
    reports: DataFrame,
    rates: Mapping[str, float] = USD_RATES,
    risk_labels: Sequence[str] = RISK_LABELS,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add all planning metrics, computing row-level ones last to keep them out of the shuffle.

    The output is sorted as required by the `series` window, `ordered_series_window` by default.
    """
    windowed_df = reports.withColumns(
        {
            "rolling_3m_avg": rolling_mean(series=series),
            "_year_ago": units_before(12, series),
        }
    )
    growth = yoy_growth(col("units_sold"), col("_year_ago"))
    enriched_df = windowed_df.withColumns(
        {"yoy_growth_pct": growth, **calendar_parts(col("date"))}
    )
    return add_cover_and_risk(
        convert_currency(enriched_df.drop("_year_ago"), rates), risk_labels
    )


def convert_currency(
    reports: DataFrame, rates: Mapping[str, float] = USD_RATES
) -> DataFrame:
    """Add the exchange rate and USD price and revenue. All are null if the currency has no rate."""
    rate = col("fx_rate_to_usd")
    return reports.withColumn(
        "fx_rate_to_usd", usd_rate(col("currency"), rates)
    ).withColumns(
        {
            "price_usd": round_scaled(col("local_price") * rate, 2),
            "revenue_usd": round_scaled(col("local_revenue") * rate, 2),
        }
    )


def rolling_mean(
    window_size: int = ROLLING_WINDOW_SIZE, series: WindowSpec | None = None
) -> Column:
    """Return the mean of non-null units over the last `window_size` reports, to one decimal."""
    rolling_window = (series or ordered_series_window()).rowsBetween(1 - window_size, 0)
    return round_scaled(avg("units_sold").over(rolling_window), 1)


def units_before(offset: int, series: WindowSpec | None = None) -> Column:
    """Return `units_sold` lagged by `offset` reports within the series."""
    return lag("units_sold", offset).over(series or ordered_series_window())


def yoy_growth(units: Column, prior_year_units: Column) -> Column:
    """Return percent growth to one decimal: infinite from a zero base, or null if both are zero."""
    growth_pct = round_scaled((units / prior_year_units - 1) * 100, 1)
    is_infinite = (prior_year_units == 0) & (units != 0)
    return when(prior_year_units != 0, growth_pct).when(
        is_infinite, signum(units) * float("inf")
    )


def add_cover_and_risk(
    reports: DataFrame, risk_labels: Sequence[str] = RISK_LABELS
) -> DataFrame:
    """Add stock cover from the rounded `rolling_3m_avg`, and a risk band from the rounded cover."""
    cover = coverage_months(col("current_inventory"), col("rolling_3m_avg"))
    return reports.withColumn("inventory_coverage_months", cover).withColumn(
        "inventory_risk", risk_band(col("inventory_coverage_months"), risk_labels)
    )


def stock_cover(history: DataFrame) -> DataFrame:
    """Add rolling demand, cover and risk to every report."""
    return add_cover_and_risk(history.withColumn("rolling_3m_avg", rolling_mean()))


def latest_stock_cover(history: DataFrame) -> DataFrame:
    """Return the `stock_cover` rows for the table's latest date.

    Only the last few months are shuffled, plus older rows for series with too few recent reports to
    fill the rolling window. Earlier rows only contribute units, so their labels are dropped.
    """
    (max_date,) = history.agg(F.max("date").cast("string")).first()
    date = col("date")
    max_date = lit(max_date).cast("date")
    is_recent = date >= add_months(max_date, -ROLLING_WINDOW_SIZE)
    latest_attributes = when(
        date == max_date, struct(*LABEL_COLUMNS, "current_inventory")
    ).alias("shown")
    recent_df = history.filter(is_recent).select(
        *REPORT_KEY, "units_sold", latest_attributes
    )
    is_short = (count("*") < ROLLING_WINDOW_SIZE) & (F.max("date") == max_date)
    short_series = (
        recent_df.groupBy(*SERIES_KEY)
        .agg(is_short.alias("is_short"))
        .filter("is_short")
    )
    older_df = history.filter(~is_recent).select(*REPORT_KEY, "units_sold")
    older_df = older_df.join(
        broadcast_if_small(short_series), list(SERIES_KEY), "left_semi"
    )
    unioned_df = recent_df.unionByName(older_df, allowMissingColumns=True)
    latest_df = unioned_df.withColumn("rolling_3m_avg", rolling_mean()).filter(
        "shown IS NOT NULL"
    )
    return add_cover_and_risk(
        latest_df.select(*REPORT_KEY, "shown.*", "rolling_3m_avg")
    )
