"""Test that query plans scale: few shuffles, skew handling and no single-task bottlenecks."""

import random
import re
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from shelfcast import cluster
from shelfcast.operators import duplicates
from shelfcast.operators.feeds import union_sources
from shelfcast.operators.forecasting import forecast_demand
from shelfcast.operators.positions import attach_supplier_terms
from shelfcast.operators.replenishment import replenishment_plan
from shelfcast.operators.reports import sign_off
from shelfcast.operators.scaling import (
    semi_join_batch,
    add_global_row_number,
    add_rank_and_running_total,
)
from shelfcast.plans import cleaning, forecasting, history, refresh, reports
from shelfcast.plans.consolidation import consolidate_sales
from shelfcast.settings import US
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_demand
from tests.support import (
    assert_same_rows,
    make_feed_row,
    make_df,
    to_records,
    series,
    session_settings,
)


def test_fact_write_uses_one_shuffle_and_no_extra_region_sort(
    spark, small_data, plan_of
):
    with mock.patch.object(
        Store, "_write", autospec=True, side_effect=Store._write
    ) as write_spy:
        consolidate_sales(spark, small_data)
    (fact_df,) = (
        call.args[2]
        for call in write_spy.call_args_list
        if call.args[1] == "sales_planning"
    )
    plan = plan_of(fact_df.sortWithinPartitions("region"))
    assert (
        plan.count("Exchange") == 1
        and plan.count("FileScan") == plan.count("Sort [") == 3
    )


def test_only_skewed_skus_are_deduplicated_before_product_shuffle(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(duplicates, "CROWDED_ROWS", 20)
    raw_rows = [
        make_feed_row(US, n, sku=[" MISC", None, "", f"P{n}"][n % 4])
        for n in range(200)
    ]
    feed_df = union_sources({US: make_df(spark, "feed_us", raw_rows)})
    assert duplicates.find_skewed_products(
        duplicates.compute_product_sizes(feed_df)
    ) == ["MISC"]
    plan = re.sub(
        r"#\d+", "", plan_of(duplicates.deduplicate_reports_by_product(feed_df))
    )
    product_keys, period_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plan
    )
    assert product_keys == "sku" and "date" in period_keys and "Union" in plan
    assert plan.rindex("partial_min_by") > plan.rindex("Exchange")


def test_duplicate_heavy_feed_is_partially_aggregated_before_any_shuffle(
    spark, plan_of
):
    raw_rows = [make_feed_row(US, n, sku=f"P{n % 50}") for n in range(100)]
    feed_df = union_sources({US: make_df(spark, "feed_us", raw_rows)})
    plan = plan_of(duplicates.deduplicate_reports_by_product(feed_df))
    assert plan.index("partial_min_by") > plan.rindex("Exchange")


def test_small_tasks_respects_and_restores_session_config(spark):
    with pytest.raises(InterruptedError), cluster.small_tasks(spark, "2m"):
        assert spark.conf.get(cluster.ADVISORY_PARTITION_SIZE_KEY) == "2m"
        raise InterruptedError
    assert spark.conf.get(cluster.ADVISORY_PARTITION_SIZE_KEY, None) is None
    with session_settings(spark, {cluster.ADVISORY_PARTITION_SIZE_KEY: "5m"}):
        with cluster.small_tasks(spark, "2m"):
            assert spark.conf.get(cluster.ADVISORY_PARTITION_SIZE_KEY) == "5m"
        assert spark.conf.get(cluster.ADVISORY_PARTITION_SIZE_KEY) == "5m"


def test_forecasting_shuffles_once_and_fits_once(spark, small_data, plan_of):
    plan = plan_of(forecast_demand(read_demand(spark, small_data)))
    assert (
        plan.count("Exchange")
        == plan.count("ArrowEvalPython")
        == plan.count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.impute_units_and_stock,
        cleaning.derive_planning_metrics,
        reports.monthly_summary,
        history.calendar_month_growth,
        history.low_cover_spells,
        history.demand_outliers,
    ],
)
def test_per_series_jobs_use_one_shuffle(spark, small_data, plan_of, job):
    assert plan_of(job(spark, small_data)).count("Exchange") == 1


def test_scans_prune_columns_and_push_down_filters(spark, small_data, plan_of):
    plan = plan_of(history.demand_outliers(spark, small_data))
    assert (
        "ReadSchema: struct<sku:string,region:string,date:date,units_sold:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(units_sold)]" in plan


def test_semi_join_batch_pushes_down_date_lower_bound(spark, small_data, plan_of):
    batch_df = make_df(spark, "demand_history", series([1, 2], "2024-10-01"))
    plan = plan_of(semi_join_batch(read_demand(spark, small_data), batch_df, ["date"]))
    assert "GreaterThanOrEqual(date,2024-10-01)" in plan and "BroadcastHashJoin" in plan


def test_snapshot_shuffles_only_recent_months(spark, small_data, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(reports.lowest_cover(spark, small_data))
    assert (
        "GreaterThanOrEqual(date,2024-08-" in plan and "LessThan(date,2024-08-" in plan
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


@pytest.mark.parametrize(
    "job", [reports.regional_performance, reports.top_skus_by_revenue]
)
def test_revenue_reports_skip_per_series_windows(spark, small_data, plan_of, job):
    assert "units_sold#" not in "".join(
        re.findall("Window.*", plan_of(job(spark, small_data)))
    )


def test_new_product_forecast_broadcasts_group_aggregates(spark, small_data, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(forecasting.forecast_new_products(spark, small_data))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_all_replenishment_joins_split_skewed_partitions(spark, plan_of, monkeypatch):
    positions_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS position_id",
        "IF(id % 3 = 0, '0', string(id)) AS sku",
        "IF(id % 3 = 0, '0', string(id % 500)) AS category",
        "IF(id >= 0, 'USA', 'Europe') AS region",
        "sha1(string(id)) AS product_name",
        "'Green' AS risk_level",
        *(
            f"1D AS {name}"
            for name in ("price_usd", "current_inventory", "forecast_monthly_avg")
        ),
        "1D AS coverage_months",
    )
    products_df = spark.range(1000).selectExpr("string(id) AS sku", "1 AS moq")
    forecasts_df = products_df.selectExpr(
        "sku", "'USA' AS region", "date '2024-12-01' AS date", "5L AS forecast_units"
    )
    lead_times_df = make_df(
        spark, "lead_times", [{"category": "0", "lead_time_weeks": 4}]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, skew_join_conf):
        result_df = replenishment_plan(
            attach_supplier_terms(positions_df, lead_times_df, products_df),
            forecasts_df,
        )
        assert len(result_df.collect()) == 20_000 + 666
        joins = re.findall(r"\w+Join\S*", plan_of(result_df))
    assert joins == ["SortMergeJoin(skew=true)"] * 3


def test_ranks_and_running_totals_span_partition_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randrange(5))
        for n in range(3000)
    ]
    df = spark.createDataFrame(rows, "group string, n int, amount long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = add_rank_and_running_total(
            df, [desc("amount"), asc("n")], ["group"], col("amount")
        )
        actual = to_records(result_df.withColumn("task", spark_partition_id()))
    assert len({row["task"] for row in actual if row["group"] == "hot"}) > 2
    for group in ("hot", "cold", None):
        expected = sorted((-amount, n) for name, n, amount in rows if name == group)
        amounts = [-amount for amount, _ in expected]
        group_rows = sorted(
            (row for row in actual if row["group"] == group),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in group_rows] == list(range(1, len(expected) + 1))
        assert [row["n"] for row in group_rows] == [n for _, n in expected]
        assert [row["running_amount"] for row in group_rows] == list(
            accumulate(amounts)
        )
        assert {row["total_amount"] for row in group_rows} == {sum(amounts)}


def test_global_row_number_preserves_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=3).selectExpr("id", "id % 3 = 0 AS hot")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = add_global_row_number(df, [desc("hot"), desc("id")], "place")
        actual = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in actual if row.hot}) > 1
    assert [row.place for row in actual] == list(range(1, 5001))
    assert [row.id for row in actual] == sorted(
        range(5000), key=lambda n: (n % 3 > 0, -n)
    )


@pytest.mark.parametrize(
    "job", [refresh.restatement_impact, refresh.merge_history_updates]
)
def test_results_match_when_updates_exceed_broadcast_limit(
    spark, small_data, monkeypatch, job
):
    broadcast_result = to_records(job(spark, small_data))
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(
        F, "broadcast", lambda _: pytest.fail("broadcast beyond the limit")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, small_data), broadcast_result)


def test_shared_dir_is_read_from_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: f"{tmp_path}/")
    assert cluster.new_run_dir(spark, "job").startswith(f"{tmp_path}/shelfcast/job-")


def test_shared_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(spark)
