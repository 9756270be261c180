"""Jobs that analyse the stored history for issues that could distort a plan."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import history, series
from shelfcast.settings import Policy
from shelfcast.sources.tables import read_demand, read_history


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product names and categories reported for each series.

    Returns one row per series and label pair, with its row count and date range. `is_chosen` flags
    the pair that sorts first, which is the one used in forecasts and actuals.
    """
    return series.build_series_catalog(read_demand(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series' monthly reporting for follow-up.

    Returns one row per run of consecutive months without a report, between the series' first month
    and the last month of the history. `still_silent` flags gaps that extend to that last month.
    """
    return history.find_reporting_gaps(read_demand(spark, data_dir))


def calendar_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each series by calendar month.

    The fact table's growth uses a lag of twelve reports, which is not one year after a gap or in a
    four-weekly series. Returns one row per series and reported month, with its trailing
    twelve-month total.
    """
    return history.calendar_month_growth(read_demand(spark, data_dir))


def sku_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's yearly USD revenue and latest price by region.

    `price_ratio` is the highest price divided by the lowest, and highlights inconsistent pricing.
    """
    return history.sku_region_comparison(read_history(spark, data_dir))


def inventory_turnover(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute annual inventory turnover for each region and category.

    Returns one row per region, category and year, with sales and mean stock both valued at cost.
    """
    return history.inventory_turnover(read_history(spark, data_dir), policy)


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between risk bands across consecutive reports of each series.

    Returns one row per region, year and pair of bands, with the pair's `share` of all transitions
    from its source band. This shows whether low stock tends to recover or persist.
    """
    return history.risk_transitions(read_history(spark, data_dir))


def low_cover_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a series stayed below one month of cover.

    Returns one row per run of consecutive low-cover reports, with its minimum cover, the number of
    out-of-stock reports and whether it is `ongoing`.
    """
    return history.find_low_cover_periods(read_history(spark, data_dir))


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series by revenue contribution (A, B, C) and demand variability (X, Y, Z).

    Class A covers the top 80% of a region's cumulative revenue and class C the bottom 5%. X, Y and
    Z are based on the coefficient of variation of units sold.
    """
    return history.abc_xyz_classes(read_history(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose units sold are outliers within their series.

    `score` is the distance from the series median in median absolute deviations (MAD), which is
    robust to the outliers themselves. A report is flagged if its absolute score exceeds five and
    its series has at least twelve non-null values.
    """
    return history.find_demand_outliers(read_demand(spark, data_dir))
