"""Standard reporting jobs that read the demand history or the fact table in `fact_dir`."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audit, metrics, reports
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_history


def monthly_summary(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Aggregate the history to one row per product, region and calendar month.

    Returns total units and USD revenue, mean rolling demand and coverage, maximum inventory and a
    risk label. Also registers the result as the temp view `monthly_summary`.
    """
    summary_df = reports.monthly_summary(_read_with_metrics(spark, data_dir, fact_dir))
    summary_df.createOrReplaceTempView("monthly_summary")
    return summary_df


def inventory_risk_snapshot(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Return inventory coverage per series on the latest date in the history, lowest first.

    Coverage is inventory divided by the mean units sold in the last three reports. Series with no
    report on that date are excluded. Also registers the result as the temp view
    `inventory_risk_snapshot`.
    """
    snapshot_df = reports.inventory_risk_snapshot(
        _read_latest_cover(spark, data_dir, fact_dir)
    )
    snapshot_df.createOrReplaceTempView("inventory_risk_snapshot")
    return snapshot_df


def regional_performance(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Aggregate units, whole-dollar revenue and distinct SKU count by region, category and year.

    Also registers the result as the temp view `regional_performance`.
    """
    performance_df = reports.regional_performance(
        _read_with_metrics(spark, data_dir, fact_dir)
    )
    performance_df.createOrReplaceTempView("regional_performance")
    return performance_df


def risk_distribution(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Count series per risk band in the latest inventory snapshot, largest band first.

    Shares are rounded independently to whole percentages, so they may not sum to 100.
    """
    return reports.compute_risk_distribution(
        _read_latest_cover(spark, data_dir, fact_dir)
    )


def lowest_cover(
    spark: SparkSession, data_dir: str, places: int = 10, fact_dir: str | None = None
) -> DataFrame:
    """Return the `places` series with the lowest coverage in the latest inventory snapshot.

    Ties are broken by region, then SKU.
    """
    return reports.lowest_cover(_read_latest_cover(spark, data_dir, fact_dir), places)


def top_skus_by_revenue(
    spark: SparkSession, data_dir: str, places: int = 5, fact_dir: str | None = None
) -> DataFrame:
    """Return the top `places` products by whole-dollar revenue over the entire history.

    Revenue is grouped by SKU and product name, so a renamed product is ranked once per name.
    """
    return reports.get_top_skus(_read_with_metrics(spark, data_dir, fact_dir), places)


def audit_totals(
    spark: SparkSession, data_dir: str, fact_dir: str | None = None
) -> DataFrame:
    """Return one row of control totals for reconciling the history with accounting records.

    Includes row and distinct SKU counts, the regions and categories, the date range, total units
    and exact USD revenue.
    """
    return audit.audit_totals(_read_with_metrics(spark, data_dir, fact_dir))


def _read_with_metrics(
    spark: SparkSession, data_dir: str, fact_dir: str | None
) -> DataFrame:
    """Read the fact table if `fact_dir` is set, otherwise the history with planning metrics added.

    Spark prunes the metric columns a report does not use, along with their shuffle.
    """
    if fact_dir:
        return Store(spark, fact_dir).read(reports.FACT_TABLE)
    return metrics.add_planning_metrics(read_history(spark, data_dir))


def _read_latest_cover(
    spark: SparkSession, data_dir: str, fact_dir: str | None
) -> DataFrame:
    if fact_dir:
        return reports.get_latest_snapshot(
            Store(spark, fact_dir).read(reports.FACT_TABLE)
        )
    return metrics.latest_stock_cover(read_history(spark, data_dir))
