"""Tests for demand history and forecast archive reports, using hand-calculated expected values."""

import pytest
from pyspark.errors import PySparkException

from shelfcast.operators.series import filter_by_values
from shelfcast.plans import archive, cleaning, forecasting, history, refresh, reports
from tests.support import (
    csv_lines,
    get_current_folder,
    day,
    forecast_rows,
    make_df,
    json_lines,
    month,
    make_history_row,
    series,
    update,
    values,
)

JAN, FEB, MAR, APR, MAY, JUN = map(month, range(6))
CRITICAL = "Critical - Stockout Risk"


def make_stock_reports(*stock_levels):
    """Build one monthly history row per stock level, each with ten units sold."""
    return [
        make_history_row(month(n), 10, current_inventory=level)
        for n, level in enumerate(stock_levels)
    ]


def make_archived_forecasts(units, run_date=JAN, start=None, sku="A"):
    return forecast_rows(sku, units, str(start or run_date), run_date=run_date)


def test_export_actuals_truncates_units_and_overwrites_on_rerun(result_of, output):
    rows = [*series([2.9, -1, None, 4, 5, 6]), *series([1] * 5, sku="short")]
    for _ in range(2):
        result = result_of(forecasting.export_actuals, output, demand_history=rows)
    assert [row[-1] for row in result] == [2, 0, 0, 4, 5, 6]
    assert len(csv_lines(get_current_folder(output, "actuals_csv"))) == 6


@pytest.mark.parametrize(
    "job", [forecasting.export_actuals, cleaning.impute_units_and_stock]
)
def test_bigint_overflow_raises_error_with_row_key(result_of, job):
    with pytest.raises(
        PySparkException, match='"sku":"A","region":"USA","date":"2023-02-01"'
    ):
        result_of(job, demand_history=series([1, 1e19, 1, 1, 1, 1]))


def test_planning_metrics(result_of):
    rows = series([0, 1, *[3] * 10, 6, 2], currency="AUD")
    result = result_of(cleaning.derive_planning_metrics, demand_history=rows)
    assert [row[3:] for row in (result[0], *result[12:])] == [
        (2023, 1, "Jan", 0.645, 6.45, 64.5, 0.0, None, None, "Unknown"),
        (2024, 1, "Jan", 0.645, 6.45, 64.5, 4.0, float("inf"), 6.0, "Healthy"),
        (2024, 2, "Feb", 0.645, 6.45, 64.5, 3.7, 100.0, 6.5, "Healthy"),
    ]


def test_risk_distribution_lookback_spans_reporting_gaps(result_of):
    stock_levels = enumerate([9.4, 9.5, 10, 19, 20, 30, None])
    rows = [
        make_history_row(month(20), 10, sku=str(n), current_inventory=level)
        for n, level in stock_levels
    ]
    rows += [
        *series([9000, 100, 100]),
        make_history_row(month(20), 10, current_inventory=60),
    ]
    rows += series([1], sku="stopped")
    assert result_of(reports.risk_distribution, demand_history=rows) == [
        (CRITICAL, 2, 25),
        ("Healthy", 1, 12),
        ("High - Low Stock", 3, 38),
        ("Medium - Monitor", 1, 12),
        ("Unknown", 1, 12),
    ]


def test_top_skus_are_ranked_by_revenue_rounded_to_dollars(result_of):
    rows = [
        make_history_row(JAN, 1, sku="A", local_revenue=10.5),
        make_history_row(JAN, 1, sku="B", local_revenue=11.49, product_name=None),
        make_history_row(FEB, 1, sku="B", local_revenue=11),
        make_history_row(JAN, 1, sku="C", local_revenue=-0.5),
        make_history_row(JAN, 1, sku="D", currency="CAD"),
        make_history_row(JAN, 1, sku="typo", local_revenue=12e17),
    ]
    assert result_of(reports.top_skus_by_revenue, demand_history=rows) == [
        (1, "typo", "Tarp", 12e17),
        (2, "A", "Tarp", 11),
        (3, "B", "Tarp", 11),
        (4, "B", None, 11),
        (5, "C", "Tarp", -1),
    ]


def test_audit_totals(result_of):
    rows = series([5, -1.5, None])
    rows.append(
        make_history_row(JUN, 2, region="Europe", currency="EUR", category=None)
    )
    rows.append(
        make_history_row(
            JAN, 1, sku="a", region="Canada", currency="CAD", category="tarps"
        )
    )
    expected = (5, 2, JAN, JUN, "Canada,Europe,USA", "Tarps,tarps", 6.5, 409)
    assert result_of(reports.audit_totals, demand_history=rows) == [expected]
    assert result_of(reports.audit_totals) == [(0, 0, None, None, "", "", 0, 0)]


def test_filter_by_values_is_null_safe(spark):
    df = make_df(
        spark,
        "demand_history",
        [make_history_row(JAN, 1), make_history_row(FEB, 2, category=None)],
    )
    assert values(filter_by_values(df, region="USA", category=None), "date") == [FEB]


def test_series_catalog(result_of):
    rows = [
        make_history_row(JAN, 1),
        make_history_row(FEB, 1, product_name=None, category="A"),
        make_history_row(MAR, 1),
    ]
    assert result_of(history.series_catalog, demand_history=rows) == [
        ("A", "USA", "Tarp", "Tarps", 2, JAN, MAR, 2, True),
        ("A", "USA", None, "A", 1, FEB, FEB, 2, False),
    ]


def test_reporting_gaps(result_of):
    rows = [
        make_history_row(JAN, 1),
        make_history_row(day("2023-04-15"), None),
        make_history_row(JUN, 1, sku="B"),
    ]
    assert result_of(history.reporting_gaps, demand_history=rows) == [
        ("A", "USA", FEB, MAR, 2, JAN, False),
        ("A", "USA", MAY, JUN, 2, day("2023-04-15"), True),
    ]


def test_calendar_month_growth(result_of):
    rows = [
        *series([4, 0]),
        make_history_row(day("2023-01-29"), 6),
        *series([15, 3], "2024-01-01"),
    ]
    assert [
        row[2:] for row in result_of(history.calendar_month_growth, demand_history=rows)
    ] == [
        (JAN, 10, None, None, 10, 1),
        (FEB, 0, None, None, 10, 2),
        (month(12), 15, 10, 50, 15, 2),
        (month(13), 3, 0, None, 18, 2),
    ]


def test_sku_region_comparison(result_of):
    rows = [
        make_history_row(JAN, 1),
        make_history_row(FEB, 1, local_price=None),
        make_history_row(JAN, 1, region="Canada"),
    ]
    rows.append(
        make_history_row(JAN, 1, region="Europe", currency="EUR", local_price=20)
    )
    expected = ("A", 2023, None, 109, 200, None, 21.8, 10, 2.18)
    assert result_of(history.sku_region_comparison, demand_history=rows) == [expected]


def test_risk_transitions(result_of):
    assert result_of(
        history.risk_transitions, demand_history=make_stock_reports(5, 5, 30, 5, 30)
    ) == [
        ("USA", 2023, CRITICAL, CRITICAL, 1, 0.333333),
        ("USA", 2023, CRITICAL, "Healthy", 2, 0.666667),
        ("USA", 2023, "Healthy", CRITICAL, 1, 1),
    ]


def test_low_cover_periods(result_of):
    assert result_of(
        history.low_cover_spells,
        demand_history=make_stock_reports(5, 0, None, -10, 10, 9),
    ) == [
        ("A", "USA", JAN, FEB, 2, 0, 1, False),
        ("A", "USA", APR, APR, 1, -1, 1, False),
        ("A", "USA", JUN, JUN, 1, 0.9, 0, True),
    ]


def test_abc_xyz_classes_at_boundary_values(result_of):
    rows = [
        *series([1, 2, 3], local_revenue=80),
        *series([-4, 1, 2], sku="B", local_revenue=15),
    ]
    rows += [
        *series([5], sku="C", local_revenue=15),
        *series([0, 0], sku="D", local_revenue=-9),
    ]
    assert result_of(history.abc_xyz_classes, demand_history=rows) == [
        ("A", "USA", 240, 1, "A", 0.5, "X"),
        ("B", "USA", 45, 2, "B", 1, "Y"),
        ("C", "USA", 15, 3, "C", None, "Z"),
        ("D", "USA", 0, 4, "C", None, "Z"),
    ]


def test_outliers_must_exceed_five_median_absolute_deviations(result_of):
    rows = series([15, 16, 4, 10, 10, None, *[9, 11] * 5])
    assert result_of(history.demand_outliers, demand_history=rows) == [
        ("A", "USA", FEB, 16, 10, 1, 6),
        ("A", "USA", MAR, 4, 10, 1, -6),
    ]


def test_constant_stock_has_same_mean_for_partial_and_full_years(result_of):
    rows = series([12] * 13, "2022-12-01")
    assert result_of(history.inventory_turnover, demand_history=rows) == [
        ("USA", "Tarps", 2022, 1, 48, 96, 6),
        ("USA", "Tarps", 2023, 1, 576, 96, 6),
    ]


def test_intermittent_demand(result_of):
    rows = [
        *series([0, 10, 0, -2, None, 0, 20]),
        *series([0, 1, 1, 1, 1, 1], sku="steady"),
    ]
    result = result_of(forecasting.intermittent_demand_forecast, demand_history=rows)
    assert result == [("A", "USA", 6, 2, 11, 2.2, 5)]


def test_forecast_run_summary(result_of):
    rows = [
        *series([5] * 6),
        *series([5] * 5, sku="short"),
        *series([5, *[None] * 5], sku="blank"),
    ]
    assert result_of(forecasting.forecast_run_summary, demand_history=rows) == [
        (6, 1, 12, 1, 1)
    ]


def test_components_preserve_input_rows_when_fit_fails(result_of):
    result = result_of(
        forecasting.forecast_components, demand_history=series([1e19] * 6)
    )
    assert [row[3:] for row in result] == [(1e19, None, None, None)] * 6


def test_restatement_impact(result_of):
    rows = [*series([10, 20]), *series([5], sku="B")]
    versions = enumerate([("A", 12), ("A", 11), ("B", 5), ("C", 7), (None, 99)])
    updates = [
        update(n, "2024-12-02", JAN, units, sku=sku) for n, (sku, units) in versions
    ]
    result = result_of(
        refresh.restatement_impact, demand_history=rows, history_updates=updates
    )
    assert result == [("USA", JAN, 1, 1, 1, 15, 23)]


def test_forecast_accuracy(result_of):
    tables = {
        "demand_history": series([20, 4, -3, None]),
        "forecast_archive": make_archived_forecasts([10] * 4),
    }
    assert result_of(archive.forecast_accuracy, **tables) == [
        ("USA", 1, 1, 20, 10, 0.5, -0.5, 1),
        ("USA", 2, 1, 4, 6, 1.5, 1.5, 0),
        ("USA", 3, 1, 0, 10, None, None, 0),
    ]


def test_forecast_revisions(result_of):
    runs = [
        *make_archived_forecasts([10], JAN, MAR),
        *make_archived_forecasts([20], FEB, MAR),
        *make_archived_forecasts([41, 5], MAR),
    ]
    assert result_of(archive.forecast_revisions, forecast_archive=runs) == [
        ("A", "USA", MAR, FEB, JAN, 10, 20, 10, 100, False),
        ("A", "USA", MAR, MAR, FEB, 20, 41, 21, 105, True),
    ]


def test_demand_outlook_switches_to_latest_forecast_and_writes_json(result_of, output):
    runs = [
        *make_archived_forecasts([9] * 4),
        *make_archived_forecasts([7, 7], FEB),
        *make_archived_forecasts([1], sku="no history"),
    ]
    tables = {"demand_history": series([5, -1]), "forecast_archive": runs}
    result = result_of(archive.demand_outlook, output, **tables)
    timeline = [(JAN, 5, 0, 1), (FEB, 0, 0, 1), (MAR, 0, 7, 1)]
    groups = [
        ("category", "USA", "Tarps"),
        ("region", "USA", None),
        ("total", None, None),
    ]
    assert result == [(*group, *point) for group in groups for point in timeline]
    json_rows = json_lines(get_current_folder(output, "demand_outlook"))
    totals = [row for row in json_rows if row["level"] == "total"]
    assert len(json_rows) == 9
    assert values(totals, "month", "region", by=["month"])[-1] == ("2023-03-01", None)


def test_safety_stock_and_bias_from_past_errors(result_of):
    tables = {
        "demand_history": [
            *series([13, 7] * 3),
            *series([8] * 6, sku="B", category="Other"),
        ],
        "forecast_archive": [
            *make_archived_forecasts([10] * 6),
            *make_archived_forecasts([10] * 6, sku="B"),
        ],
        "lead_times": [{"category": "Tarps", "lead_time_weeks": 16}],
    }
    assert result_of(archive.safety_stock_from_errors, **tables) == [
        ("A", "USA", 6, 16, 3, 9.87, 15),
        ("B", "USA", 6, 12, 2, 5.698447, 15),
    ]
    alerts = result_of(archive.forecast_bias_alerts, **tables)
    assert alerts == [("B", "USA", 6, 12, 2, 6, "too high")]
