"""Tests that the monthly planning cycle matches its stages run separately and is resumable."""

import csv
import gzip
import json
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from shelfcast.operators import forecasting
from shelfcast.operators.forecasting import forecast_demand
from shelfcast.plans import cycle
from shelfcast.plans.consolidation_sql import CONSOLIDATED_SALES
from shelfcast.plans.forecasting import tune_forecast_settings
from shelfcast.plans.replenishment import export_planner_list, order_totals
from shelfcast.plans.replenishment_sql import REPLENISHMENT_PLAN
from shelfcast.settings import URGENCY_LEVELS, US, ForecastSettings, Policy
from shelfcast.sources.store import Store
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    csv_lines,
    get_current_folder,
    make_feed_row,
    json_lines,
    month,
    to_records,
    rewrite_table,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    products = {
        "planned": (6, {}),
        "undated": (6, {"date": "soon"}),
        "short": (5, {}),
        "no units": (6, {"units_sold": None}),
        "no stock": (6, {"current_inventory": None}),
        "not for sale": (6, {}),
    }
    rows = [
        {"sku": sku, "date": str(month(n))} | overrides
        for sku, (num_months, overrides) in products.items()
        for n in range(num_months)
    ]
    tables = dict.fromkeys(SCHEMAS, []) | {
        "feed_us": [
            make_feed_row(US, row_id, **row) for row_id, row in enumerate(rows)
        ],
        "order_minimums": [{"sku": "not for sale", "moq": 0}],
    }
    return write_tables(tmp_path / "data", **tables)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_cycle_matches_stages_run_separately(
    spark, small_data, tmp_path, output, tables
):
    data_dir = (
        small_data
        if tables == "sample"
        else write_edge_case_tables(tmp_path / "in", seed=9)
    )
    fact = run_sql(data_dir, CONSOLIDATED_SALES).sort_by("date")
    latest_by_key = {(row["sku"], row["region"]): row for row in to_records(fact)}
    forecasts = to_records(forecast_demand(spark.createDataFrame(fact)).orderBy("date"))
    positions = []
    for key, row in latest_by_key.items():
        units = [
            fc["forecast_units"] for fc in forecasts if (fc["sku"], fc["region"]) == key
        ]
        if units and row["current_inventory"] is not None:
            mean = fmean(units)
            coverage = (
                float(np.round(row["current_inventory"] / mean, 1)) if mean else 0.0
            )
            derived = dict(
                forecast_units=units,
                forecast_monthly_avg=mean,
                coverage_months=coverage,
            )
            positions.append(
                dict(row | derived, position_id=len(positions), last_date=row["date"])
            )
    lookups = {
        name: read_table_rows(data_dir, name)
        for name in ("lead_times", "order_minimums")
    }
    staging_dir = write_tables(
        tmp_path, stock_positions=positions, planner_forecasts=forecasts, **lookups
    )
    plan = to_records(run_sql(staging_dir, REPLENISHMENT_PLAN))
    expected = [positions[row["position_id"]] | row for row in plan]

    result_df = cycle.run_planning_cycle(spark, data_dir, output)
    assert expected
    assert_same_rows(
        result_df, [{name: row[name] for name in result_df.columns} for row in expected]
    )

    csv_rows = csv_lines(Store(spark, output).folders("plan_csv")[0])
    sort_keys = [
        (URGENCY_LEVELS.index(row["urgency"]), float(row["coverage_months"]))
        for row in csv_rows
    ]
    assert len(csv_rows) == len(expected) and sort_keys == sorted(sort_keys)


def test_every_dropped_series_has_a_stage_and_a_reason(spark, data, output):
    assert values(cycle.run_planning_cycle(spark, data, output), "sku", by=["sku"]) == [
        "planned"
    ]
    dropped_df = cycle.cycle_dropped_series(spark, data, output)
    assert values(dropped_df, "sku", "stage", "reason", by=["sku"]) == [
        ("no stock", "position", "no stock was ever reported"),
        ("no units", "forecast", "fewer than 2 reports with units"),
        ("not for sale", "plan", "bad_moq"),
        ("short", "forecast", "fewer than 6 reports"),
        ("undated", "consolidate", "no valid date"),
    ]


def test_reruns_only_incomplete_or_stale_stages(spark, data, output, monkeypatch):
    position_stage = cycle._position

    def fail_after_write(store):
        position_stage(store)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, "_position", fail_after_write)
        cycle.run_planning_cycle(spark, data, output)
    assert "forecasts" in Store(spark, output) and "positions" not in Store(
        spark, output
    )

    def run_cycle(**options):
        version_before = Store(spark, output).version
        plan_row = cycle.run_planning_cycle(spark, data, output, **options).first()
        return (
            Store(spark, output).version - version_before,
            plan_row.current_inventory,
            plan_row.order_qty,
        )

    assert run_cycle() == (2, 24.0, 50)
    assert run_cycle() == (0, 24.0, 50)
    assert run_cycle(policy=Policy(default_moq=7)) == (1, 24.0, 35)
    new_row = make_feed_row(
        US, 99, sku="planned", date=str(month(6)), current_inventory="9"
    )
    write_tables(data, feed_us=[new_row])
    assert run_cycle() == (4, 9.0, 50)
    tune_forecast_settings(spark, data, output, fact_dir=output)
    assert run_cycle() == (0, 9.0, 50)
    assert run_cycle(settings=ForecastSettings(use_tuning=True)) == (3, 9.0, 50)


def test_detects_input_file_rewritten_with_same_size(spark, data, output):
    def run_with_moq(moq):
        rewrite_table(data, "order_minimums", [{"sku": "planned", "moq": moq}])
        (part_file,) = Path(data, "order_minimums.parquet").iterdir()
        plan_df = cycle.run_planning_cycle(spark, data, output).filter(
            "sku = 'planned'"
        )
        return plan_df.first().order_qty, part_file.stat().st_size

    order_qty, file_size = run_with_moq(50)
    assert order_qty == 50 and run_with_moq(70) == (70, file_size)


def test_publish_exports_all_results_without_refitting(
    spark, data, output, monkeypatch
):
    cycle.run_planning_cycle(spark, data, output)
    monkeypatch.setattr(
        forecasting, "estimate", lambda *_: pytest.fail("fitted a second time")
    )
    cycle.publish_cycle_results(spark, data, output)
    summary_df = cycle.publish_cycle_results(
        spark, data, output, policy=Policy(default_moq=7)
    )
    zero_totals = (None, None, 0, 0, 0.0)
    assert {row[0]: row[1:] for row in summary_df.collect()} == {
        **dict.fromkeys(["forecasts_csv", "forecasts_json"], (18, 3, None, 180, None)),
        **dict.fromkeys(["actuals_csv", "actuals_json"], (24, 4, None, 180, None)),
        "plan_csv": (1, 1, None, 35, None),
        **dict.fromkeys(["OVERDUE", "needed"], (None, None, 1, 35, 140.0)),
        **dict.fromkeys(
            ["This Week", "This Month", "Upcoming", "Planned"], zero_totals
        ),
    }
    (planner_row,) = csv_lines(get_current_folder(output, "planner_list"))
    assert (planner_row["priority"], planner_row["sku"], planner_row["order_qty"]) == (
        "1",
        "planned",
        "35",
    )
    sign_off = json_lines(get_current_folder(output, "sign_off"))
    assert [row["row_count"] for row in sign_off if row["section"] == "total"] == [29]
    assert order_totals(spark, "/no/tables/here", plan_dir=output).collect() == [
        (1, 35, 140.0)
    ]
    assert (
        export_planner_list(spark, "/no/tables/here", plan_dir=output).first().sku
        == "planned"
    )


def test_published_series_are_gzipped_unless_compression_is_disabled(
    spark, data, output
):
    def read_gzipped(table):
        paths = sorted(get_current_folder(output, table).glob("part-*"))
        files = [
            gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths
        ]
        if table.endswith("csv"):
            return [record for lines in files for record in csv.DictReader(lines)]
        return [json.loads(line) for lines in files for line in lines]

    expected_counts = {
        "forecasts_csv": 18,
        "forecasts_json": 18,
        "actuals_csv": 24,
        "actuals_json": 24,
    }
    summary = to_records(cycle.publish_cycle_results(spark, data, output))
    rows_by_table = {table: read_gzipped(table) for table in expected_counts}
    assert {
        table: len(rows) for table, rows in rows_by_table.items()
    } == expected_counts

    assert_same_rows(
        cycle.publish_cycle_results(spark, data, output, compression="none"), summary
    )
    for table, rows in rows_by_table.items():
        reader = csv_lines if table.endswith("csv") else json_lines
        assert_same_rows(reader(get_current_folder(output, table)), rows)


def test_fact_table_overwritten_by_another_job_is_rebuilt(spark, data, output):
    expected = to_records(cycle.run_planning_cycle(spark, data, output))
    store = Store(spark, output)
    store.replace(
        "sales_planning", store.read("sales_planning").filter("sku != 'planned'")
    )
    store.commit()
    new_settings = ForecastSettings(interval_width=0.9)
    assert_same_rows(
        cycle.run_planning_cycle(spark, data, output, new_settings), expected
    )
