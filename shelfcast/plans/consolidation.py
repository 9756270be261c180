"""Jobs that build the fact table from the regional feeds and publish it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.cluster import checkpoint_dataframe, side_by_side, small_tasks
from shelfcast.operators import audit, reports
from shelfcast.operators.consolidation import clean_products, clean_reports
from shelfcast.operators.duplicates import first_reports
from shelfcast.operators.feeds import union_sources
from shelfcast.operators.reports import FACT_TABLE
from shelfcast.schemas import FACT_SCHEMA
from shelfcast.settings import FEEDS, RISK_LABELS
from shelfcast.sources.catalog import commit_fact
from shelfcast.sources.intake import Intake, read_intake
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_feeds

SIGN_OFF_TABLE = "sign_off"

REVENUE_AT_RISK_BY_CATEGORY = """
    WITH this_year AS (SELECT max(year) AS year FROM sales_planning),
    low_stock AS (
        SELECT m.region, m.category,
               count(DISTINCT m.sku) AS low_stock_skus,
               sum(CAST(m.total_revenue_usd AS DECIMAL(38, 2))) AS revenue
        FROM monthly_summary m
        JOIN inventory_risk_snapshot s ON s.sku = m.sku AND s.region = m.region
        WHERE s.coverage_months < 2 AND m.year = (SELECT year FROM this_year)
        GROUP BY m.region, m.category
    )
    SELECT p.region, p.category, p.year, p.active_skus, p.total_revenue_usd,
           coalesce(l.low_stock_skus, 0) AS low_stock_skus,
           CAST(coalesce(l.revenue, 0) AS DOUBLE) AS low_stock_revenue_usd
    FROM regional_performance p
    LEFT JOIN low_stock l ON l.region = p.region AND l.category IS NOT DISTINCT FROM p.category
    WHERE p.year = (SELECT year FROM this_year)
"""


def consolidate_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_database: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Build `sales_planning`, the cleaned fact table that all planning is based on.

    Reads the feed tables, or the XLSX files under `workbook_dir`, and keeps the first report per
    SKU, region and date. Repairs categories, imputes missing units and inventory, and adds USD
    values, rolling demand, growth, coverage and risk level.

    The table is read back and validated, then published with a `quarantine` table of rows missing a
    SKU or date and an `audit` table of cleaning metrics. The fact table and planning views are
    registered in this session and, if `catalog_database` is set, in the shared catalog. They are
    refreshed whenever a later job updates the table in the same `output_dir`.
    """
    store = Store.for_job(spark, "consolidate_sales", output_dir)
    write_fact_table(store, read_intake(spark, data_dir, workbook_dir))
    commit_fact(store, catalog_database)
    fact = store.read(FACT_TABLE)
    reports.register_views(fact)
    return fact


def sign_off_consolidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fact_dir: str | None = None,
) -> DataFrame:
    """Compute the control totals that stakeholders use to sign off the fact table.

    Writes `sign_off`, with one row for the whole table, each region, each category, each risk level
    at the latest date and each of the top five products by revenue. Uses the fact table in
    `fact_dir` if given, and otherwise consolidates the feeds first.
    """
    output_root = Store.for_job(spark, "sign_off_consolidation", output_dir).root
    if fact_dir is None:
        consolidate_sales(spark, data_dir, output_root)
    store = Store(spark, output_root)
    report = reports.sign_off(Store(spark, fact_dir or output_root).read(FACT_TABLE))
    store.replace(SIGN_OFF_TABLE, report, "json")
    store.commit()
    return store.read(SIGN_OFF_TABLE)


def query_planning_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = REVENUE_AT_RISK_BY_CATEGORY,
) -> DataFrame:
    """Run an ad hoc SQL query against `sales_planning` and its three views.

    Reuses the fact table in `output_dir` without refreshing it, and builds it only if it is
    missing. The default query shows how much of the latest year's revenue comes from low-stock
    SKUs.
    """
    store = Store.for_job(spark, "query_planning_views", output_dir)
    if FACT_TABLE in store:
        reports.register_views(store.read(FACT_TABLE))
    else:
        consolidate_sales(spark, data_dir, store.root)
    return spark.sql(sql)


def export_master_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    fact_dir: str | None = None,
) -> DataFrame:
    """Export fact table extracts for planners, then read them back and return their sizes.

    `master` holds all rows, sorted and partitioned by region so that each partition can be shared
    on its own. `inventory_risk` holds the latest snapshot, sorted by ascending coverage. Uses the
    fact table in `fact_dir` if given, and otherwise builds the rows directly from the feeds.
    """
    store = Store.for_job(spark, "export_master_extracts", output_dir)
    fact = _build_range_partitioned_fact(spark, data_dir, fact_dir).withColumn(
        "extract", col("region")
    )
    sorted_fact = fact.sortWithinPartitions("extract", "sku", "date")
    store.replace("master", sorted_fact, file_format, partition_by=["extract"])
    master = store.read("master")
    store.replace(
        "inventory_risk",
        reports.build_risk_list(reports.get_latest_snapshot(master)),
        file_format,
    )

    region_filters = {layout.region: col("region") == layout.region for layout in FEEDS}
    sizes = audit.extract_sizes(
        master.drop("extract"), {"All Regions": lit(True), **region_filters}
    )
    risk_sizes = audit.extract_sizes(
        store.read("inventory_risk"), {"Inventory Risk": lit(True)}
    )
    sizes = checkpoint_dataframe(sizes.unionByName(risk_sizes))
    store.commit()
    return sizes


def write_fact_table(
    store: Store, intake: Intake, risk_labels: Sequence[str] = RISK_LABELS
) -> None:
    """Write and validate the fact table, and write its audit and reject tables.

    The caller is responsible for committing.
    """
    cleaned = clean_reports(intake.reports, risk_labels=risk_labels)
    observed, observation = audit.observe_cleaning(cleaned)
    # Rebalance to avoid writing a small file of rejected rows for every input split.
    reject_tables = {
        name: (df.hint("rebalance"), "parquet") for name, df in intake.set_aside.items()
    }
    with small_tasks(store.spark, "8m"):
        side_by_side(
            store.spark,
            lambda: store.replace(
                FACT_TABLE, observed.select(FACT_SCHEMA.names), partition_by=["region"]
            ),
            lambda: store.replace_all(reject_tables),
        )
    write_metrics = observation.get
    cleaning_audit = audit.cleaning_audit(write_metrics, store.read("quarantine"))
    side_by_side(
        store.spark,
        lambda: audit.verify_profile(
            audit.table_profile(store.read(FACT_TABLE)), write_metrics, FACT_TABLE
        ),
        lambda: store.replace("audit", cleaning_audit, "json"),
    )


def _build_range_partitioned_fact(
    spark: SparkSession, data_dir: str, fact_dir: str | None
) -> DataFrame:
    if fact_dir:
        return Store(spark, fact_dir).read(FACT_TABLE).repartitionByRange("sku")
    # Cleaning already requires a shuffle by SKU. Range partitioning also orders the output files.
    partitioned_reports = first_reports(
        union_sources(read_feeds(spark, data_dir))
    ).repartitionByRange("sku")
    return clean_products(partitioned_reports).select(FACT_SCHEMA.names)
