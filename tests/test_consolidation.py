"""Tests for the cleaning rules, using hand-computed cases, and the consolidation job outputs."""

from pathlib import Path

import pytest

from shelfcast.operators import duplicates, reports
from shelfcast.operators.duplicates import first_reports
from shelfcast.operators.feeds import standardise_feed, union_sources
from shelfcast.operators.forecasting import forecast_demand
from shelfcast.operators.metrics import add_planning_metrics
from shelfcast.plans import cleaning, consolidation
from shelfcast.plans.consolidation_sql import EXTRACT_SIZES
from shelfcast.schemas import FACT_SCHEMA, MissingColumnsError
from shelfcast.settings import AU, EU, US
from shelfcast.sources.store import Store
from tests.support import (
    assert_same_rows,
    csv_lines,
    day,
    make_feed_row,
    make_df,
    to_records,
    make_history_row,
    series,
    values,
    write_tables,
)

VIEWS = ("monthly_summary", "inventory_risk_snapshot", "regional_performance")


@pytest.fixture
def history(spark):
    return lambda rows: make_df(spark, "demand_history", rows)


@pytest.fixture
def feeds(tmp_path):
    return write_tables(
        tmp_path / "data",
        feed_au=[
            make_feed_row(AU, 1),
            make_feed_row(AU, 2, units_sold="99"),
            make_feed_row(AU, 3, date="2023-02-01", units_sold="n/a", category="TBC"),
            make_feed_row(AU, 4, sku=" ", region="north"),
        ],
        feed_eu=[
            make_feed_row(EU, 1, sku="B", date="1/2/2023", current_inventory=None),
            make_feed_row(EU, 2, sku="C", date="1/2/2023", current_inventory="3"),
            make_feed_row(EU, 3, date="2023-02-01"),
        ],
        feed_us=[],
    )


def test_error_lists_all_missing_feed_columns(spark):
    raw_df = make_df(spark, "feed_eu", []).drop("qty_sold", "price_eur")
    with pytest.raises(
        MissingColumnsError, match="feed_eu lacks the columns: qty_sold, price_eur"
    ):
        standardise_feed(raw_df, EU)


def test_deduplication_keeps_first_report_even_if_incomplete(spark):
    raw_rows = [
        make_feed_row(EU, 9, date="01/03/2023"),
        make_feed_row(EU, 2, date="1/3/2023", units_sold=None),
    ]
    deduped_df = first_reports(
        standardise_feed(make_df(spark, "feed_eu", raw_rows), EU)
    )
    assert values(deduped_df, "row_id", "units_sold", "copies") == [(2, None, 2)]
    assert_same_rows(
        first_reports(deduped_df).drop("copies"), deduped_df.drop("copies")
    )


@pytest.mark.parametrize("crowded_rows, crowded", [(0, 80), (5, 1), (1000, 0)])
def test_deduplication_is_independent_of_skew_threshold(
    spark, monkeypatch, crowded_rows, crowded
):
    # The malformed values are synthetic.
    edge_cases = [
        {"sku": None},
        {"sku": " "},
        {"date": "soon"},
        {"sku": "B", "date": None},
    ]
    edge_cases += [
        {"product_name": None, "units_sold": None},
        {"sku": " A"},
        {"sku": "B", "category": ""},
    ]
    raw_rows = [
        make_feed_row(US, n, **overrides) for n, overrides in enumerate(edge_cases)
    ] * 2
    raw_rows += [
        make_feed_row(US, 100 + n, sku=f"P{n % 190}", units_sold=str(n))
        for n in range(200)
    ]
    df = union_sources(
        {US: make_df(spark, "feed_us", raw_rows), EU: make_df(spark, "feed_eu", [])}
    )
    monkeypatch.setattr(duplicates, "CROWDED_ROWS", crowded_rows)
    assert (
        len(duplicates.find_skewed_products(duplicates.compute_product_sizes(df)))
        == crowded
    )
    assert_same_rows(duplicates.deduplicate_reports_by_product(df), first_reports(df))
    assert duplicates.deduplicate_reports_by_product(
        df.filter("region = 'Europe'")
    ).isEmpty()


def test_sign_off_counts_distinct_skus_per_group_regardless_of_product_name(spark):
    fact_df = spark.sql("""
        SELECT *, date '2023-01-01' AS date, 1L AS units_sold, 1D AS revenue_usd FROM VALUES
            ('A', 'USA', 'Tarp', 'Tarps', 'Healthy'), ('A', 'USA', 'Tarp', 'Tarps', 'Healthy'),
            ('A', 'USA', NULL, NULL, 'Healthy'), (NULL, NULL, NULL, 'Tarps', NULL)
        AS fact(sku, region, product_name, category, inventory_risk)""")
    columns = ("section", "label", "product_name", "row_count", "distinct_skus")
    assert values(reports.sign_off(fact_df), *columns, by=["section", "place"]) == [
        ("category", "Tarps", None, 3, 1),
        ("region", "USA", None, 3, 1),
        ("risk", "Healthy", None, 3, 1),
        ("top_product", "A", "Tarp", 2, 1),
        ("top_product", None, None, 1, 0),
        ("top_product", "A", None, 1, 1),
        ("total", None, None, 4, 1),
    ]
    assert values(reports.sign_off(fact_df.limit(0)), *columns, by=[]) == [
        ("total", None, None, 0, 0)
    ]


def test_inventory_risk_uses_rounded_coverage(history):
    metrics_df = add_planning_metrics(history(series([0, 10, 20, 45, 100])))
    assert values(
        metrics_df, "rolling_3m_avg", "inventory_coverage_months", "inventory_risk"
    ) == [
        (0, None, "Unknown"),
        (5, 4.8, "Healthy"),
        (10, 2.4, "Medium - Monitor"),
        (25, 1.0, "High - Low Stock"),
        (55, 0.4, "Critical - Stockout Risk"),
    ]


def test_yoy_growth_from_zero_is_infinite(history):
    metrics_df = add_planning_metrics(
        history(series([10, 0, 0, 0] + [1] * 8 + [15, 5, 0, -2]))
    )
    expected = [None] * 12 + [50.0, float("inf"), None, float("-inf")]
    assert values(metrics_df, "yoy_growth_pct") == expected


def test_monthly_summary_uses_alphabetically_last_risk(history):
    rows = [
        make_history_row(day("2023-01-01"), 1),
        make_history_row(day("2023-01-29"), 199),
    ]
    (summary,) = to_records(
        reports.monthly_summary(add_planning_metrics(history(rows)))
    )
    assert (summary["inventory_risk"], summary["avg_coverage_months"]) == (
        "Healthy",
        12.1,
    )


def test_latest_snapshot_excludes_inactive_series(history):
    history_df = history(series([1], sku="stopped") + series([1, 1], sku="live"))
    assert values(reports.get_latest_snapshot(history_df), "sku") == ["live"]


def test_consolidation_writes_quarantine_and_audit_tables(spark, feeds, output):
    consolidation.consolidate_sales(spark, feeds, output)
    store = Store(spark, output)
    au_row, eu_row = sorted(
        to_records(store.read("quarantine")), key=lambda row: row["region"]
    )
    assert (au_row["reason"], dict(au_row["raw_cells"])["region"]) == (
        "no sku",
        "north",
    )
    assert (eu_row["row_id"], eu_row["reason"]) == (3, "no valid date")
    assert to_records(store.read("audit")) == [
        {
            "row_count": 4,
            "distinct_skus": 3,
            "first_date": day("2023-01-01"),
            "last_date": day("2023-02-01"),
            "duplicates_removed": 1,
            "categories_repaired": 1,
            "categories_unresolved": 0,
            "units_filled": 1,
            "units_unresolved": 0,
            "inventory_filled": 0,
            "rejected_rows": 2,
        }
    ]


def test_mistyped_year_is_loaded_and_visible_in_audit(spark, feeds, output):
    write_tables(feeds, feed_us=[make_feed_row(US, 1, date="0223-01-01")])
    assert consolidation.consolidate_sales(spark, feeds, output).count() == 5
    assert Store(spark, output).read("audit").first().first_date == day("0223-01-01")


def test_rerun_replaces_table_and_catalog_views(spark, feeds, output):
    consolidation.consolidate_sales(spark, feeds, output, catalog_database="planning")
    write_tables(feeds, feed_us=[make_feed_row(US, 1, local_revenue="-2.5")])
    fact_df = consolidation.consolidate_sales(
        spark, feeds, output, catalog_database="planning"
    )
    assert fact_df.count() == 5
    other_session = spark.newSession()
    for name in ("sales_planning", *VIEWS):
        assert_same_rows(other_session.table(f"planning.{name}"), spark.table(name))


def test_planning_views_are_queryable_without_source_feeds(spark, feeds, output):
    consolidation.consolidate_sales(spark, feeds, output)
    sql = "SELECT sku FROM inventory_risk_snapshot"
    result_df = consolidation.query_planning_views(
        spark.newSession(), "/no/feeds/here", output, sql
    )
    assert [row.sku for row in result_df.collect()] == ["C", "A", "B"]


def test_extracts_are_sorted_and_partitioned_by_region(spark, sample_data, output):
    sizes_df = consolidation.export_master_extracts(
        spark, sample_data, output, file_format="csv"
    )
    row_counts = dict(sizes_df.select("extract_name", "row_count").collect())
    store = Store(spark, output)
    for region in ("Australia", "Europe", "USA"):
        rows = csv_lines(Path(store.folders("master")[0]) / f"extract={region}")
        keys = [(row["sku"], row["date"]) for row in rows]
        assert (list(rows[0]), len(rows), keys) == (
            FACT_SCHEMA.names,
            row_counts[region],
            sorted(keys),
        )
        assert {row["region"] for row in rows} == {region}
    risk_rows = csv_lines(store.folders("inventory_risk")[0])
    coverages = [float(row["inventory_coverage_months"] or "inf") for row in risk_rows]
    assert coverages == sorted(coverages) and coverages[-1] == float("inf")


def test_empty_region_still_has_an_extract(spark, feeds):
    sizes_df = consolidation.export_master_extracts(spark, feeds)
    assert ("USA", 20, 0, 0) in sizes_df.collect()


def test_cleaning_jobs_write_auxiliary_tables(spark, feeds, output):
    cleaning.feed_defects(spark, feeds, output)
    cleaning.repair_categories(spark, feeds, output)
    store = Store(spark, output)
    assert store.read("quarantine").count() == 2
    assert values(store.read("repaired_reports"), "category") == ["Tarps"] * 4
