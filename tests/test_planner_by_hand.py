"""Tests for replenishment input checks, scenarios and budgets, using hand-calculated values."""

import math
from fractions import Fraction
from itertools import groupby

import pytest

from shelfcast.plans import forecasting, replenishment, scenarios
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_lines,
    get_current_folder,
    day,
    forecast_rows,
    position,
    make_history_row,
    series,
    read_table_rows,
    write_tables,
)

DEC, JAN, FEB = map(day, ["2024-12-01", "2025-01-01", "2025-02-01"])


def planned(*positions, units=(10, 10)):
    """Build input tables in which every stock position has the same forecast."""
    rows = [forecast_rows(pos["sku"], units, region=pos["region"]) for pos in positions]
    return {"stock_positions": positions, "planner_forecasts": sum(rows, [])}


def test_forecast_average_includes_duplicate_dates(result_of):
    rows = [*forecast_rows("A", [1, 2]), *forecast_rows("A", [7])]
    result = result_of(forecasting.forecast_average, planner_forecasts=rows)
    assert result == [("A", "USA", 3.333333, 3, 2, DEC, JAN)]


def test_file_round_trip_is_lossless_except_for_empty_csv_strings(result_of):
    name = ' "Tarp",\\\n青 '
    rows = forecast_rows("A", [4], product_name=name, category="")
    assert result_of(forecasting.forecast_file_handover, planner_forecasts=rows) == [
        ("csv", "A", "USA", name, None, DEC, 4, 2, 8),
        ("json", "A", "USA", name, "", DEC, 4, 2, 8),
    ]


def test_planner_input_checks(result_of):
    duplicate_positions = [position(2, None, 5, 1), position(3, 5, 5, None, sku="P2")]
    tables = planned(position(1, 5, 5, 1), *duplicate_positions)
    tables["order_minimums"] = [{"sku": "P1", "moq": 1}, {"sku": "P2", "moq": 0}]
    tables["lead_times"] = [{"category": "Tarps", "lead_time_weeks": 4}]
    result = result_of(replenishment.planner_input_checks, **tables)
    assert [
        (position_id, problem, is_blocking)
        for position_id, problem, *_, is_blocking in result
    ] == [
        (2, "bad_moq", True),
        (2, "missing_stock", True),
        (2, "repeated_forecast_date", False),
        (2, "repeated_position", False),
        (3, "bad_moq", True),
        (3, "missing_cover", False),
        (3, "repeated_forecast_date", False),
        (3, "repeated_position", False),
    ]


def test_slow_moving_sku_can_have_order_date_beyond_year_9999(spark, tmp_path, output):
    tables = planned(position(1, 50_000, 1 / 6, 300_000), units=[1])
    data_dir = write_tables(
        tmp_path / "data", **tables, lead_times=[], order_minimums=[]
    )
    plan = replenishment.plan_replenishment(spark, data_dir, output)
    datediff_exprs = (
        f"datediff({column}, '2024-12-01')" for column in ("order_date", "arrival_date")
    )
    assert plan.selectExpr(*datediff_exprs).collect() == [(8_999_871, 8_999_955)]
    (csv_row,) = csv_lines(get_current_folder(output, "replenishment_plan_csv"))
    assert csv_row["order_date"].startswith("+26665-")


def test_splittable_csv_preserves_position_ids_regardless_of_header_case(
    spark, tmp_path
):
    tables = planned(position(7, 10, 10, 1))
    data_dir = write_tables(
        tmp_path / "data", **tables, lead_times=[], order_minimums=[]
    )
    header = "Position_ID,sku,region,product_name,category,price_usd,current_inventory"
    header += ",forecast_monthly_avg,coverage_months,risk_level"
    (csv_path := tmp_path / "positions.csv").write_text(
        f"{header}\n70,P7,USA,,,1,10,10,1,\n"
    )
    options = {"positions_csv": str(csv_path), "single_line_csv": True}
    plan = replenishment.plan_replenishment(spark, data_dir, **options)
    assert plan.select("position_id", "order_qty").collect() == [(70, 50)]


def test_stockout_scenarios(result_of):
    assert result_of(
        scenarios.stockout_scenarios, **planned(position(1, 25, 10, 2.5))
    ) == [
        (1, "high", "P1", "USA", JAN, DEC, 15, 150),
        (1, "low", "P1", "USA", None, None, 0, 0),
        (1, "point", "P1", "USA", None, JAN, 0, 0),
    ]


def test_policy_scenarios(result_of):
    tables = planned(position(1, 40, 10, 3), units=[25])
    tables["order_minimums"] = [{"sku": "P1", "moq": 1}]
    result = result_of(scenarios.policy_scenarios, **tables)
    outcomes = {row[:3]: row[3:] for row in result}
    assert len(outcomes) == 18
    assert outcomes[3, 1.5, 4] == (0, 0, 0)
    assert (outcomes[3, 2, 0], outcomes[3, 2, 4]) == ((1, 20, 80), (1, 30, 120))
    assert outcomes[4, 1, 0] == (1, 30, 120)


def test_overdue_order_is_placed_on_planning_date(result_of):
    tables = planned(position(1, 10, 10, 1), position(2, 100, 10, 10))
    assert result_of(scenarios.purchase_calendar, **tables) == [
        ("USA", "Tarps", DEC, 1, 50, 200, 0, 200),
        ("USA", "Tarps", FEB, 0, 0, 0, 50, 200),
    ]


def test_order_that_exactly_matches_budget_is_funded(result_of):
    expensive_position = position(2, 5, 10, 0.5, price_usd=20.0)
    tables = planned(position(1, 10, 10, 1), expensive_position, position(3, 10, 10, 1))
    assert result_of(scenarios.fund_orders_by_priority, **tables) == [
        (1, "P1", "USA", "OVERDUE", 2, 200, 600, False),
        (2, "P2", "USA", "OVERDUE", 1, 400, 400, True),
        (3, "P3", "USA", "OVERDUE", 3, 200, 800, False),
    ]


def test_excess_stock_threshold_is_one_unit(result_of):
    positions = [
        position(1, 31, 10, 3),
        position(2, 30.5, 10, 3),
        position(3, 5, -1, 0),
    ]
    tables = planned(*positions, units=[0])
    assert result_of(scenarios.excess_stock, **tables) == [
        (1, "P1", "USA", "Tarps", 0, 1, 4, True),
        (3, "P3", "USA", "Tarps", 0, 5, 20, True),
    ]


def test_affordable_target_cover_is_limited_to_moq_multiples(result_of):
    result = result_of(
        scenarios.affordable_target_cover, stock_positions=[position(1, 0, 100, 0)]
    )
    assert result == [("USA", 720, 1.5, 600, 150, 1)]


def test_combined_orders_round_up_to_moq_after_aggregation(result_of):
    tables = planned(
        position(1, 0, 5, 0), position(2, 0, 5.1, 0, sku="P1", region="Europe")
    )
    result = result_of(scenarios.combined_purchase_orders, **tables)
    assert result == [("P1", DEC, 50, 2, 31, 100, 50, 50)]


def test_replay_records_lost_sales_until_order_arrives(result_of):
    # Month-end stock is 14, 4, 0 and 40. January's order of 50 arrives in April. Only 10 units
    # are projected to remain after another lead time, so a second order is placed in April.
    rows = [
        make_history_row(day("2022-12-01"), 99, current_inventory=None),
        *series([10.9, 10, 10, 10]),
    ]
    result = result_of(scenarios.replay_reorder_policy, demand_history=rows)
    assert result == [("A", "USA", 4, 40, 6, 1, 2, 100, 14.5)]


def compute_expected_replay(rows, lead_weeks, moq):
    """Replay the reorder policy for one series using exact rational arithmetic."""

    def get_month_index(row):
        return row["date"].year * 12 + row["date"].month

    first_row = next(row for row in rows if row["current_inventory"] is not None)
    stock = max(0, math.floor(first_row["current_inventory"]))
    lead_weeks = max(1, lead_weeks)
    demands = []
    lost_sales = []
    closing_stocks = []
    orders = {}
    for month in range(get_month_index(first_row), get_month_index(rows[-1]) + 1):
        units_sold = (
            row["units_sold"] or 0 for row in rows if get_month_index(row) == month
        )
        demands.append(sum(max(0, math.floor(units)) for units in units_sold))
        stock += orders.get(month, 0)
        lost_sales.append(max(0, demands[-1] - stock))
        closing_stocks.append(stock := max(0, stock - demands[-1]))
        avg_demand = Fraction(sum(demands[-3:]), len(demands[-3:]))
        projected_stock = max(
            0,
            stock
            + sum(qty for due, qty in orders.items() if due > month)
            - avg_demand * lead_weeks / 4,
        )
        if projected_stock < avg_demand * 3 / 2:
            orders[month + math.ceil(lead_weeks / 4)] = (
                math.ceil((3 * avg_demand - projected_stock) / moq) * moq
            )
    totals = (
        sum(demands),
        sum(lost_sales),
        sum(map(bool, lost_sales)),
        len(orders),
        sum(orders.values()),
    )
    return len(closing_stocks), *totals, sum(closing_stocks) / len(closing_stocks)


def test_replay_matches_exact_arithmetic_reference(spark, sample_data, tmp_path):
    for data_dir in (sample_data, write_edge_case_tables(tmp_path, seed=11)):
        lead_times = {
            row["category"]: row["lead_time_weeks"]
            for row in read_table_rows(data_dir, "lead_times")
        }
        moqs = {
            row["sku"]: row["moq"]
            for row in read_table_rows(data_dir, "order_minimums")
        }
        rows = sorted(
            read_table_rows(data_dir, "demand_history"),
            key=lambda row: list(row.values())[:3],
        )
        result_df = scenarios.replay_reorder_policy(spark, data_dir)
        expected = []
        for key, series_rows in groupby(rows, lambda row: (row["sku"], row["region"])):
            series_rows, moq = list(series_rows), moqs.get(key[0], 50)
            if moq > 0 and any(
                row["current_inventory"] is not None for row in series_rows
            ):
                metrics = compute_expected_replay(
                    series_rows, lead_times.get(series_rows[-1]["category"], 12), moq
                )
                expected.append(
                    dict(zip(result_df.columns, (*key, *metrics), strict=True))
                )
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize("dates", [1, 64, 65, 3000])
def test_long_schedule_carries_stock_forward_across_all_dates(result_of, dates):
    demands = [37 * n % 101 for n in range(dates)]
    result = result_of(
        scenarios.rolling_order_schedule,
        stock_positions=[position(1, 80.5, 40.0, 2.0)],
        planner_forecasts=forecast_rows("P1", demands),
    )
    stock, expected = 80.5, []
    for demand in demands:
        remaining_stock = stock - demand
        receipt = (
            math.ceil((120 - remaining_stock) / 50) * 50 if remaining_stock < 60 else 0
        )
        expected.append((stock, demand, receipt, remaining_stock + receipt))
        stock = remaining_stock + receipt
    assert [row[4:8] for row in result] == expected
