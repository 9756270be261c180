"""Test that incremental jobs match full runs regardless of batching, failures and reruns."""

from unittest import mock

import pytest

from shelfcast import cluster
from shelfcast.operators.feeds import rejected_rows, union_sources
from shelfcast.operators.forecasting import forecast_demand
from shelfcast.plans import forecasting, refresh, refresh_sql
from shelfcast.plans.consolidation import consolidate_sales
from shelfcast.settings import AU, EU, US, ForecastSettings
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_feeds
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_lines,
    get_current_folder,
    day,
    make_feed_row,
    make_df,
    month,
    to_records,
    rewrite_table,
    run_sql,
    series,
    read_table_rows,
    update,
    values,
    write_tables,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def feeds(tmp_path):
    return write_tables(
        tmp_path / "data",
        feed_au=[
            make_feed_row(AU, 5, "2024-10-31 23:59:59", category="TBC"),
            make_feed_row(
                AU, 6, "2024-10-02", date="2023-02-01", units_sold=None, category=None
            ),
            make_feed_row(AU, 1, "2024-11-01", units_sold="40", category=""),
            make_feed_row(AU, 9, "2024-12-01", units_sold="999"),
        ],
        feed_eu=[
            make_feed_row(EU, 1, "2024-12-03", category="tents"),
            make_feed_row(EU, 2, "2024-12-03", sku=""),
        ],
        feed_us=[make_feed_row(US, 1, "2024-01-01", sku="untouched")],
    )


def test_late_arriving_rows_update_only_their_product(spark, feeds, output):
    fact_df = refresh.refresh_fact_incrementally(spark, feeds, output)
    australia_df = fact_df.filter("region = 'Australia'")
    assert values(australia_df, "units_sold", "category") == [
        (40, "Tents"),
        (40, "Tents"),
    ]
    store = Store(spark, output)
    row_counts = {
        name: metadata["rows"] for name, metadata in store.marks["deliveries"].items()
    }
    assert row_counts == {"before 2024-11": 3, "2024-11": 1, "2024-12": 3}
    assert set(
        values(spark.read.parquet(store.folders("sales_planning")[-1]), "sku")
    ) == {"A"}


def test_small_delivery_writes_only_changed_rows(spark, tmp_path, output):
    initial_rows = [make_feed_row(US, n, date=str(month(n))) for n in range(22)]
    new_row = make_feed_row(US, 99, "2024-12-02", date=str(month(22)))
    data_dir = write_tables(
        tmp_path / "data", feed_au=[], feed_eu=[], feed_us=[*initial_rows, new_row]
    )
    assert refresh.refresh_fact_incrementally(spark, data_dir, output).count() == 23
    written_df = spark.read.parquet(f"{output}/sales_planning/00000002-*")
    assert values(written_df, "date") == [month(22)]


@pytest.mark.parametrize("reporting", [10, 38])
def test_large_delivery_does_not_shuffle_history_or_fact_rows(
    spark, tmp_path, output, monkeypatch, plan_of, reporting
):
    initial_rows = [
        make_feed_row(US, n, sku=f"P{n % 40}", date=str(month(n // 40)))
        for n in range(160)
    ]
    late_rows = [
        make_feed_row(US, -n, "2024-12-02", sku=f"P{n}", units_sold="7")
        for n in range(1, reporting + 1)
    ]
    data_dir = write_tables(
        tmp_path / "data", feed_au=[], feed_eu=[], feed_us=initial_rows + late_rows
    )
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 800)
    with (
        mock.patch.object(
            Store, "_write", autospec=True, side_effect=Store._write
        ) as write_spy,
        mock.patch.object(
            refresh.updates, "differences", side_effect=AssertionError("compared")
        ),
    ):
        fact_df = refresh.refresh_fact_incrementally(spark, data_dir, output)
    assert_same_rows(fact_df, run_sql(data_dir, refresh_sql.REFRESHED_FACT))
    plans = [
        plan_of(call.args[2])
        for call in write_spy.call_args_list
        if call.args[1] == "sales_planning"
    ]
    assert len(plans) == 2 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


def test_monthly_merges_do_not_rescan_feeds(spark, feeds, output):
    with (
        mock.patch.object(
            Store, "_write", autospec=True, side_effect=Store._write
        ) as write_spy,
        mock.patch.object(
            refresh, "first_reports", wraps=refresh.first_reports
        ) as dedup_spy,
    ):
        refresh.refresh_fact_incrementally(spark, feeds, output)
    dfs = [call.args[2] for call in write_spy.call_args_list] + [
        call.args[0] for call in dedup_spy.call_args_list
    ]
    assert sum(any(feeds in path for path in df.inputFiles()) for df in dfs) == 2
    store = Store(spark, output)
    assert "staged_deliveries" not in store
    assert (
        sum("/staged_deliveries/" in folder for folder in store.superseded_folders())
        == 1
    )


@pytest.mark.parametrize(
    "products, is_much", [(0, False), (1, False), (2, True), (20, True)]
)
def test_rewrite_threshold_check_does_not_call_count(
    spark, monkeypatch, products, is_much
):
    reports = [row for n in range(20) for row in series([1, 2], sku=f"P{n}")]
    delivered_df = make_df(spark, "demand_history", reports)
    affected_skus_df = spark.range(products).selectExpr("concat('P', id) AS sku")
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    with mock.patch.object(
        type(delivered_df), "count", side_effect=AssertionError("counted")
    ):
        assert (
            refresh._exceeds_rewrite_threshold(delivered_df, affected_skus_df)
            == is_much
        )


def test_missing_key_rows_and_their_duplicates_are_quarantined_across_deliveries(
    spark, tmp_path, output
):
    # The invalid values are synthetic test data.
    rows = [
        make_feed_row(US, 1, sku=None),
        make_feed_row(US, 2, product_name=None, units_sold=None),
        make_feed_row(US, 3, "2024-11-02", sku=" ", date="soon"),
        make_feed_row(US, 4, "2024-12-02", date=None),
        make_feed_row(US, 5, "2024-12-02", sku="B", category=""),
    ]
    data_dir = write_tables(tmp_path / "data", feed_au=[], feed_eu=[], feed_us=rows * 2)
    fact_df = refresh.refresh_fact_incrementally(spark, data_dir, output)
    assert_same_rows(fact_df, run_sql(data_dir, refresh_sql.REFRESHED_FACT))
    quarantined_rows = to_records(Store(spark, output).read("quarantine"))
    assert values(quarantined_rows, "row_id", by=["row_id"]) == [1, 1, 3, 3, 4, 4]
    assert_same_rows(
        quarantined_rows, rejected_rows(union_sources(read_feeds(spark, data_dir)))
    )


def test_large_deliveries_handle_edge_cases_and_deleted_rows(
    spark, tmp_path, monkeypatch
):
    data_dir = write_edge_case_tables(tmp_path / "data", seed=3)
    output = str(tmp_path / "buyer's copy")
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    for feed_rows in (
        read_table_rows(data_dir, "feed_us"),
        read_table_rows(data_dir, "feed_us")[1:],
    ):
        rewrite_table(data_dir, "feed_us", feed_rows)
        fact_df = refresh.refresh_fact_incrementally(spark, data_dir, output)
        assert_same_rows(fact_df, run_sql(data_dir, refresh_sql.REFRESHED_FACT))


def test_bucket_count_increases_as_feeds_grow(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(refresh, "_ROWS_PER_BUCKET", 1)
    data_dir = write_tables(
        tmp_path / "data", feed_au=[], feed_eu=[], feed_us=[make_feed_row(US, -1)]
    )
    refresh.refresh_fact_incrementally(spark, data_dir, output)
    num_buckets = refresh._get_stored_bucket_count(Store(spark, output))
    write_tables(
        data_dir,
        feed_us=[make_feed_row(US, n, sku=f"P{n}") for n in range(4 * num_buckets)],
    )
    assert (
        refresh.refresh_fact_incrementally(spark, data_dir, output).count()
        == 4 * num_buckets + 1
    )
    assert refresh._get_stored_bucket_count(Store(spark, output)) == 5 * num_buckets


def test_source_corrections_and_deletes_propagate_to_fact_table(spark, feeds, output):
    refresh.refresh_fact_incrementally(spark, feeds, output)
    corrected_rows = [
        make_feed_row(EU, n, "2024-12-03", sku=f"B{n}", units_sold="7777")
        for n in (1, 2)
    ]
    rewrite_table(feeds, "feed_eu", corrected_rows)
    fact_df = refresh.refresh_fact_incrementally(spark, feeds, output)
    europe_rows = values(
        fact_df.filter("region = 'Europe'"), "sku", "units_sold", by=["sku"]
    )
    assert europe_rows == [("B1", 7777), ("B2", 7777)]
    assert_same_rows(fact_df, run_sql(feeds, refresh_sql.REFRESHED_FACT))
    assert Store(spark, output).read("quarantine").isEmpty()

    rewrite_table(feeds, "feed_au", [])
    fact_df = refresh.refresh_fact_incrementally(spark, feeds, output)
    assert values(fact_df, "sku", by=["sku"]) == ["B1", "B2", "untouched"]


def test_rebuilds_table_written_by_another_job_and_updates_catalog(
    spark, feeds, tmp_path
):
    output = str(tmp_path / "output")
    other_dir = write_tables(
        tmp_path / "other", feed_au=[], feed_eu=[], feed_us=[make_feed_row(US, 1)]
    )
    consolidate_sales(spark, other_dir, output, catalog_database="refreshed")
    (stale_folder,) = Store(spark, output).folders("sales_planning")
    expected = run_sql(feeds, refresh_sql.REFRESHED_FACT)
    assert_same_rows(refresh.refresh_fact_incrementally(spark, feeds, output), expected)
    catalog_df = spark.newSession().table("refreshed.sales_planning")
    assert_same_rows(catalog_df, expected)
    superseded = Store(spark, output).superseded_folders()
    assert stale_folder in superseded
    assert not any(
        folder in path for folder in superseded for path in catalog_df.inputFiles()
    )


def test_interrupted_merge_is_not_committed_and_resumes(
    spark, feeds, output, monkeypatch
):
    original_merge = refresh.merge_delivery

    def merge_and_fail_in_december(store, *args):
        original_merge(store, *args)
        if "2024-11" in store.marks.get("deliveries", {}):
            raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(refresh, "merge_delivery", merge_and_fail_in_december)
        refresh.refresh_fact_incrementally(spark, feeds, output)
    interrupted_store = Store(spark, output)
    assert (
        interrupted_store.read("sales_planning").filter("region = 'Europe'").isEmpty()
    )
    assert interrupted_store.read("quarantine").isEmpty()

    resumed_df = refresh.refresh_fact_incrementally(spark, feeds, output)
    assert_same_rows(resumed_df, run_sql(feeds, refresh_sql.REFRESHED_FACT))
    assert Store(spark, output).version == interrupted_store.version + 1


def test_merge_is_idempotent_and_picks_up_new_rows_in_merged_month(
    spark, feeds, output
):
    rows_before = to_records(refresh.refresh_fact_incrementally(spark, feeds, output))
    store = Store(spark, output)
    feeds_df = union_sources(read_feeds(spark, feeds))
    *_, december_delivery = refresh.list_deliveries(feeds_df, day("2024-11-01"))
    refresh.merge_delivery(store, feeds_df, december_delivery)
    assert_same_rows(store.read("sales_planning"), rows_before)
    assert store.read("quarantine").count() == 1

    write_tables(feeds, feed_us=[make_feed_row(US, 2, "2024-12-30")])
    refreshed_df = refresh.refresh_fact_incrementally(spark, feeds, output)
    assert_same_rows(refreshed_df, run_sql(feeds, refresh_sql.REFRESHED_FACT))


def test_history_merge_handles_out_of_order_and_overlapping_batches(
    spark, tmp_path, output
):
    full_dir = write_edge_case_tables(tmp_path / "whole", seed=7)
    history = read_table_rows(full_dir, "demand_history")
    updates = read_table_rows(full_dir, "history_updates")
    for n, batch in enumerate([updates[200:], updates[:200], updates[100:300]]):
        batch_dir = write_tables(
            tmp_path / str(n), demand_history=history, history_updates=batch
        )
        merged_df = refresh.merge_history_updates(spark, batch_dir, output)
    assert_same_rows(merged_df, run_sql(full_dir, refresh_sql.MERGED_HISTORY))
    null_key_ids = {
        row["update_id"] for row in updates if None in (row["sku"], row["date"])
    }
    quarantined_df = Store(spark, output).read("quarantined_updates")
    assert values(quarantined_df, "update_id", by=["update_id"]) == sorted(null_key_ids)


def test_history_merge_picks_up_new_updates_and_new_history(spark, tmp_path, output):
    def write_and_merge(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return values(
            refresh.merge_history_updates(spark, data_dir, output),
            "units_sold",
            "origin",
        )

    first = update(1, "2024-12-02", month(1), 8)
    second = update(2, "2024-12-09", month(0), 9)
    assert write_and_merge(demand_history=series([5]), history_updates=[first])[1] == (
        8,
        "inserted",
    )
    rewrite_table(tmp_path / "data", "history_updates", [second])
    assert write_and_merge() == [(9, "updated"), (8, "inserted")]
    merged_rows = write_and_merge(demand_history=series([6, 7], "2023-02-01"))
    assert merged_rows == [(9, "updated"), (8, "updated"), (7, "kept")]


def test_second_batch_retains_earlier_updates_and_refits_only_changed_series(
    spark, tmp_path, output
):
    updates = [update(n, "2024-12-02", month(n), 50) for n in range(6)]
    updates.append(update(6, "2024-12-02", month(0), 5, sku="B"))
    history = [*series([5] * 6), *series([5] * 6, sku="B")]
    data_dir = write_tables(
        tmp_path / "data", demand_history=history, history_updates=updates
    )
    refresh.refresh_changed_forecasts(spark, data_dir, output)

    rewrite_table(
        data_dir,
        "history_updates",
        [updates[-1], update(7, "2024-12-09", month(6), 50)],
    )
    with mock.patch.object(refresh, "fit_series", wraps=refresh.fit_series) as fit_spy:
        refreshed_df = refresh.refresh_changed_forecasts(spark, data_dir, output)
    assert [set(values(call.args[0], "sku")) for call in fit_spy.call_args_list] == [
        {"A"}
    ]
    assert values(refreshed_df.filter("sku = 'A'"), "forecast_units") == [50] * 6
    csv_rows = csv_lines(get_current_folder(output, "forecasts_csv"))
    published_rows = [row for row in csv_rows if row["sku"] == "A"]
    expected = [(str(month(n)), "Tarp", "50") for n in range(7, 13)]
    assert values(published_rows, "date", "product_name", "forecast_units") == expected


def test_refresh_applies_same_tuning_as_full_run(spark, tmp_path, output):
    v_shaped_history = series([100 + 40 * abs(n - 20) for n in range(48)])
    noop_update = update(1, "2024-12-02", month(0), 900)
    data_dir = write_tables(
        tmp_path / "data",
        demand_history=v_shaped_history,
        history_updates=[noop_update],
    )
    untuned = values(
        refresh.refresh_changed_forecasts(spark, data_dir, output), "forecast_units"
    )
    forecasting.tune_forecast_settings(spark, data_dir, output)
    full, refreshed = (
        values(
            job(spark, data_dir, output, ForecastSettings(use_tuning=True)),
            "forecast_units",
        )
        for job in (forecasting.forecast_demand, refresh.refresh_changed_forecasts)
    )
    assert refreshed == full != untuned


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_refreshed_forecasts_match_full_run(spark, sample_data, tmp_path, tables):
    data_dir = (
        sample_data if tables == "sample" else write_edge_case_tables(tmp_path, seed=8)
    )
    refreshed_df = refresh.refresh_changed_forecasts(spark, data_dir)
    full_df = forecast_demand(refresh.merge_history_updates(spark, data_dir))
    updates = read_table_rows(data_dir, "history_updates")
    updated_keys = {(row["sku"], row["region"]) for row in updates if row["date"]}
    expected = [
        row | {"refitted": (row["sku"], row["region"]) in updated_keys}
        for row in to_records(full_df.drop("product_name", "category"))
    ]
    assert_same_rows(refreshed_df, expected)


def test_refit_shifts_adds_and_removes_series_forecasts(spark, tmp_path, output):
    history = [
        *series([5] * 6, sku="calm"),
        *series([5] * 6, sku="extended"),
        *series([5] * 5, sku="grown"),
        *series([5, 5, None, None, None, None], sku="withdrawn"),
    ]
    updates = [
        update(1, "2024-12-02", month(6), 5, sku="extended"),
        update(2, "2024-12-02", month(5), 5, sku="grown"),
        update(3, "2024-12-02", month(0), None, sku="withdrawn"),
    ]
    data_dir = write_tables(
        tmp_path / "data", demand_history=history, history_updates=updates
    )
    for _ in range(2):
        refreshed_df = refresh.refresh_changed_forecasts(spark, data_dir, output)
    summary_df = refreshed_df.groupBy("sku", "refitted").agg(
        {"date": "min", "*": "count"}
    )
    assert values(
        summary_df, "sku", "refitted", "min(date)", "count(1)", by=["sku"]
    ) == [
        ("calm", False, day("2023-07-01"), 6),
        ("extended", True, day("2023-08-01"), 6),
        ("grown", True, day("2023-07-01"), 6),
    ]
    assert Store(spark, output).version == 2
