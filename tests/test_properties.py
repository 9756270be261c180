"""Property-based tests that check invariants on edge-case tables generated from random seeds."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from shelfcast.operators.duplicates import first_reports
from shelfcast.plans import cleaning, replenishment, scenarios
from shelfcast.schemas import REPORT_KEY
from shelfcast.settings import Policy
from tests.awkward_data import write_edge_case_tables
from tests.support import assert_same_rows, to_records, read_table_rows, values

hypothesis_settings = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)
seeds = st.integers(100, 10_000)
policies = st.builds(
    Policy, target_cover=st.floats(2, 12), safety_cover=st.floats(0, 2)
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return lambda seed: write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed)


@hypothesis_settings
@given(seed=seeds)
def test_deduplication_is_idempotent(spark, tables, seed):
    deduplicated_df = cleaning.dedup_first_report(spark, tables(seed))
    assert_same_rows(
        first_reports(deduplicated_df), deduplicated_df.withColumn("copies", lit(1))
    )


@hypothesis_settings
@given(seed=seeds)
def test_imputation_preserves_non_null_values(spark, tables, seed):
    data_dir = tables(seed)
    columns = ("units_sold", "current_inventory")
    original = values(
        read_table_rows(data_dir, "demand_history"), *columns, by=REPORT_KEY
    )
    imputed = values(
        cleaning.impute_units_and_stock(spark, data_dir), *columns, by=REPORT_KEY
    )
    for (units, stock), (imputed_units, imputed_stock) in zip(
        original, imputed, strict=True
    ):
        assert units is None or imputed_units == round(units)
        assert stock is None or imputed_stock == stock


@hypothesis_settings
@given(seed=seeds)
def test_projected_stock_never_increases(spark, tables, seed):
    projected = (
        replenishment.project_inventory(spark, tables(seed))
        .toPandas()
        .sort_values("month")
    )
    assert projected.groupby("position_id").stock_end.is_monotonic_decreasing.all()
    assert projected.stock_end.min() == 0


@hypothesis_settings
@given(seed=seeds, policy=policies)
def test_orders_are_moq_multiples_and_respect_lead_time(spark, tables, seed, policy):
    plan = to_records(replenishment.read_plan(spark, tables(seed), policy))
    assert plan
    for row in plan:
        assert row["order_qty"] % row["moq"] == 0
        assert row["order_qty"] > 0 or not row["order_needed"]
        assert (row["arrival_date"] - row["order_date"]).days == 7 * row[
            "lead_time_weeks"
        ]


@hypothesis_settings
@given(seed=seeds, policy=policies)
def test_closing_stock_never_falls_below_safety_stock(spark, tables, seed, policy):
    data_dir = tables(seed)
    positions = {
        row["position_id"]: row for row in read_table_rows(data_dir, "stock_positions")
    }
    schedule = to_records(scenarios.rolling_order_schedule(spark, data_dir, policy))
    assert schedule
    for month in schedule:
        safety_stock = (
            policy.safety_cover
            * positions[month["position_id"]]["forecast_monthly_avg"]
        )
        assert month["closing_stock"] >= safety_stock - 1e-9
