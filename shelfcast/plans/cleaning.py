"""Standalone jobs for each consolidation step, and data quality checks for feed providers."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    audit,
    categories,
    duplicates,
    feeds,
    imputation,
    metrics,
    pricing,
)
from shelfcast.schemas import MAPPED_COLUMNS, REPORT_KEY, SERIES_KEY
from shelfcast.settings import US
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_feed, read_feeds, read_history


def standardise_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all regional feeds to a common typed schema, with one output row per input row.

    Values are trimmed, and unparseable dates and numbers become null. No rows are dropped,
    repaired or merged, so `region` and `row_id` trace each row back to its raw record.
    """
    standardised = _read_standardised_rows(spark, data_dir)
    return standardised.select(
        "region", "row_id", "source_file", *MAPPED_COLUMNS, "currency"
    )


def feed_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each invalid feed value so that the provider can fix it at the source.

    Returns one row per feed row and field that is `missing`, a `placeholder` or `unparseable`, with
    the raw value. Rows without a valid SKU or date are also written in full to `quarantine`.
    """
    store = Store.for_job(spark, "feed_defects", output_dir)
    standardised = _read_standardised_rows(spark, data_dir)
    store.replace("quarantine", feeds.rejected_rows(standardised))
    store.commit()
    return feeds.find_cell_defects(standardised)


def dedup_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feeds to one report per SKU, region and date.

    Keeps the entire row with the lowest `row_id`, even if a later duplicate is more complete.
    `copies` holds the original row count per key. Rows without a SKU or a valid date are dropped.
    """
    deduplicated = duplicates.first_reports(_read_standardised_rows(spark, data_dir))
    return deduplicated.select(
        "region", "row_id", *MAPPED_COLUMNS, "currency", "copies"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports with conflicting values, which deduplication would otherwise hide.

    Returns one row per SKU, region and date whose reports differ in units, price, revenue or
    inventory, with the retained units and the minimum and maximum reported.
    """
    return duplicates.find_conflicting_reports(_read_standardised_rows(spark, data_dir))


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that differ only by case, which splits one product into two.

    Returns one row per variant, with the most frequent spelling as `usual_sku` and the time the
    variant was last received.
    """
    return duplicates.find_case_variants(_read_standardised_rows(spark, data_dir))


def sku_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent category for each SKU, with the supporting counts.

    Each deduplicated report counts once, across all regions. Blanks and placeholders are ignored,
    and ties are broken by ascending sort order.
    """
    deduplicated = duplicates.first_reports(
        _read_standardised_rows(spark, data_dir), values=["category"]
    )
    return categories.category_mode(deduplicated)


def repair_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the categories of the deduplicated reports and return a change log.

    Blanks and placeholders are `filled` with the SKU's most frequent category, or stay `unresolved`
    if it has none. Other categories only have their case normalised (`recased`). The full repaired
    dataset is written to `repaired_reports`.
    """
    store = Store.for_job(spark, "repair_categories", output_dir)
    deduplicated = duplicates.first_reports(_read_standardised_rows(spark, data_dir))
    store.replace(
        "repaired_reports", categories.repair_category(deduplicated.drop("copies"))
    )
    store.commit()
    return categories.category_changes(store.read("repaired_reports"))


def impute_units_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing units and inventory in the history with per-series medians.

    Units use the median of the same month in other years, falling back to the series median.
    `units_source` and `inventory_filled` distinguish imputed values from reported ones.
    """
    imputed = imputation.impute(read_history(spark, data_dir).repartition(*SERIES_KEY))
    return imputed.fillna({"units_source": "none"}).select(
        *REPORT_KEY,
        "units_sold",
        "units_source",
        "current_inventory",
        "inventory_filled",
    )


def derive_planning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table metrics for each row of the stored history, without imputation.

    The metrics are USD price and revenue, calendar fields, a three-report rolling average, growth
    over twelve reports, inventory coverage in months and the risk level.
    """
    return metrics.add_planning_metrics(read_history(spark, data_dir)).select(
        *REPORT_KEY,
        "year",
        "month",
        "month_name",
        "fx_rate_to_usd",
        "price_usd",
        "revenue_usd",
        "rolling_3m_avg",
        "yoy_growth_pct",
        "inventory_coverage_months",
        "inventory_risk",
    )


def net_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the US feed's net revenue from units, list price and discount.

    Returns the rows where the recomputed value fills in a missing one (`derived`) or differs from
    the reported value by more than a cent (`mismatch`).
    """
    us_feed = feeds.standardise_feed(
        read_feed(spark, data_dir, US), US, [pricing.DISCOUNT_COLUMN]
    )
    return pricing.find_net_revenue_mismatches(us_feed)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the feeds.

    The rejected, duplicate and clean row counts sum to the raw row count. Invalid categories and
    missing units are counted over the clean rows, before and after repair.
    """
    return audit.quality_report(_read_standardised_rows(spark, data_dir))


def rows_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's raw row count into rejected, duplicate and clean rows.

    Returns one row per region with data, including its distinct source file and SKU counts.
    """
    return audit.rows_by_region(_read_standardised_rows(spark, data_dir))


def _read_standardised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.union_sources(read_feeds(spark, data_dir))
