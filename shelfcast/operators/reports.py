"""Standard reports over the fact table or any history DataFrame with the planning metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    rint,
    struct,
    when,
)

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.functions.money import money_sum, to_cents, to_dollars
from shelfcast.functions.numbers import mean_of_tenths, sum_or_zero
from shelfcast.operators.series import latest_date
from shelfcast.schemas import LABEL_COLUMNS, SERIES_KEY

FACT_TABLE = "sales_planning"
MASTER_SORT_COLUMNS = ("region", "sku", "date")
RISK_LIST_COLUMNS = (
    "region",
    "category",
    "sku",
    "product_name",
    "current_inventory",
    "rolling_3m_avg",
    "inventory_coverage_months",
    "inventory_risk",
)

_SNAPSHOT_COLUMN_ALIASES = {
    "rolling_3m_avg": "avg_monthly_demand",
    "inventory_coverage_months": "coverage_months",
}

_SIGN_OFF_GROUPING_EXPR = """stack(5,
    'total', NULL, NULL,
    'region', region, NULL,
    'category', category, NULL,
    'risk', risk, NULL,
    'top_product', sku, product_name
) AS (section, label, name)"""


def register_views(fact: DataFrame) -> None:
    """Register the fact table and its three planning reports as temporary views."""
    fact.createOrReplaceTempView(FACT_TABLE)
    monthly_summary(fact).createOrReplaceTempView("monthly_summary")
    snapshot = inventory_risk_snapshot(get_latest_snapshot(fact))
    snapshot.createOrReplaceTempView("inventory_risk_snapshot")
    regional_performance(fact).createOrReplaceTempView("regional_performance")


def sort_master(fact: DataFrame) -> DataFrame:
    """Sort the fact table by region, SKU and date for planners."""
    return fact.orderBy(*MASTER_SORT_COLUMNS)


def get_latest_snapshot(fact: DataFrame) -> DataFrame:
    """Return the rows at the table's latest date. Series that ended earlier are excluded."""
    return fact.filter(col("date") == latest_date(fact))


def monthly_summary(fact: DataFrame, rounded: bool = True) -> DataFrame:
    """Aggregate totals and means by product, region and calendar month.

    If a month has several reports, `inventory_risk` is the alphabetically last label, not the
    most severe: a Critical and a Healthy report give Healthy.
    """
    mean_fn, sum_fn = (mean_of_tenths, money_sum) if rounded else (avg, F.sum)
    measures = {
        "total_units": F.sum("units_sold"),
        "total_revenue_usd": sum_fn(col("revenue_usd")),
        "avg_3m_demand": mean_fn(col("rolling_3m_avg")),
        "avg_coverage_months": mean_fn(col("inventory_coverage_months")),
        "inventory_risk": F.max("inventory_risk"),
        "current_inventory": F.max("current_inventory"),
    }
    calendar_columns = ("year", "month", "month_name")
    # Fact rows are ordered by series and date, so grouping in that key order minimises sorting.
    summary = fact.groupBy(*SERIES_KEY, *calendar_columns, *LABEL_COLUMNS).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return summary.select(
        "region", "category", "sku", "product_name", *calendar_columns, *measures
    )


def regional_performance(fact: DataFrame) -> DataFrame:
    """Aggregate units, whole-dollar revenue and distinct SKUs by region, category and year."""
    group_columns = ("region", "category", "year")
    return (
        fact.groupBy(*group_columns)
        .agg(
            F.sum("units_sold").alias("total_units"),
            money_sum(col("revenue_usd"), digits=0).alias("total_revenue_usd"),
            count_distinct("sku").alias("active_skus"),
        )
        .orderBy(*map(asc_nulls_last, group_columns))
    )


def build_risk_list(snapshot: DataFrame) -> DataFrame:
    """Select a snapshot's inventory columns, sorted by ascending coverage with nulls last."""
    return snapshot.select(*RISK_LIST_COLUMNS).orderBy(*_coverage_sort_order())


def inventory_risk_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return the output of `build_risk_list` with analyst-facing column names."""
    return build_risk_list(snapshot).withColumnsRenamed(_SNAPSHOT_COLUMN_ALIASES)


def lowest_cover(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` series in a snapshot with the lowest coverage."""
    lowest_coverage = _get_top_n(
        snapshot.select(*RISK_LIST_COLUMNS), _coverage_sort_order(), n
    )
    return lowest_coverage.withColumnsRenamed(_SNAPSHOT_COLUMN_ALIASES)


def compute_risk_distribution(snapshot: DataFrame) -> DataFrame:
    """Return the count and rounded percentage of each risk band in a snapshot, largest first."""
    band_counts = snapshot.groupBy("inventory_risk").agg(
        count("*").alias("sku_regions")
    )
    with_total = band_counts.agg(
        collect_list(struct("*")).alias("bands"), F.sum("sku_regions").alias("total")
    ).select(inline("bands"), "total")
    share_pct = rint(col("sku_regions") / col("total") * 100).cast("int")
    return with_total.select(
        "inventory_risk", "sku_regions", share_pct.alias("share_pct")
    ).orderBy(desc("sku_regions"), "inventory_risk")


def get_top_skus(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by whole-dollar revenue. Each name of a SKU ranks separately."""
    totals = fact.groupBy("sku", "product_name").agg(
        money_sum(col("revenue_usd"), digits=0).alias("total_revenue_usd")
    )
    sort_order = [
        desc_nulls_last("total_revenue_usd"),
        asc("sku"),
        asc_nulls_last("product_name"),
    ]
    return _get_top_n(totals, sort_order, n)


def sign_off(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Compute control totals by `section`: overall, region, category, risk and top products.

    The table is scanned once and reduced to about one row per series. A single shuffle by SKU then
    gives per-SKU subtotals for every group, so counting a group's subtotals counts its distinct
    SKUs.
    """
    latest_risk = when(col("date") == latest_date(fact), col("inventory_risk"))
    with_risk = fact.withColumn("risk", latest_risk)
    series_totals = with_risk.groupBy(*SERIES_KEY, *LABEL_COLUMNS, "risk").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("units_sold").alias("total_units"),
        F.sum(to_cents(col("revenue_usd"))).alias("cents"),
    )
    measures = {
        "row_count": sum_or_zero("row_count"),
        "distinct_skus": count("sku"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
        "total_units": F.sum("total_units"),
    }
    agg_exprs = [
        expr.alias(name)
        for name, expr in (measures | {"cents": F.sum("cents")}).items()
    ]
    sku_subtotals = checkpoint_dataframe(
        series_totals.repartition("sku")
        .selectExpr("*", _SIGN_OFF_GROUPING_EXPR)
        .filter("label IS NOT NULL OR section IN ('total', 'top_product')")
        .groupBy("sku", "section", "label", col("name").alias("product_name"))
        .agg(*agg_exprs)
        .withColumn("distinct_skus", isnotnull("sku").cast("long"))
    )

    def filter_sections(*sections: str) -> DataFrame:
        return sku_subtotals.filter(col("section").isin(*sections))

    grand_total = filter_sections("total").agg(
        lit("total").alias("section"), lit(1).alias("place"), *agg_exprs
    )
    groups = filter_sections("region", "category", "risk").groupBy("section", "label")
    section_window = Window.partitionBy("section")
    risk_row_count = when(col("section") == "risk", col("row_count"))
    groups = groups.agg(*agg_exprs).withColumns(
        {
            "place": F.row_number().over(
                section_window.orderBy(risk_row_count.desc(), "label")
            ),
            "share_pct": rint(
                risk_row_count / F.sum("row_count").over(section_window) * 100
            ).cast("int"),
        }
    )
    rounded_revenue = to_dollars(col("cents"), digits=0)
    sort_order = [
        rounded_revenue.desc_nulls_last(),
        asc("label"),
        asc_nulls_last("product_name"),
    ]
    top_products = _get_top_n(filter_sections("top_product"), sort_order, top_n)

    revenue = to_dollars(col("cents")).alias("total_revenue_usd")
    return (
        grand_total.unionByName(groups, allowMissingColumns=True)
        .unionByName(top_products, allowMissingColumns=True)
        .select(
            "section", "place", "label", "product_name", *measures, revenue, "share_pct"
        )
    )


def _coverage_sort_order() -> list[Column]:
    """Return coverage sort keys. Region and SKU break ties, which also avoids partition skew."""
    return [asc_nulls_last("inventory_coverage_months"), asc("region"), asc("sku")]


def _get_top_n(df: DataFrame, sort_order: list[Column], n: int) -> DataFrame:
    """Return the top `n` rows, numbered. The limit is applied before the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(n).select(row_number.alias("place"), "*")
