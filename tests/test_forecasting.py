"""Tests for the demand model's invariants, holdout accuracy and job outputs."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import backtesting, forecasting
from shelfcast.plans import archive
from shelfcast.plans import forecasting as jobs
from shelfcast.plans.forecasting_sql import FORECAST_STATUS
from shelfcast.schemas import (
    FORECAST_MEASURE_COLUMNS,
    FORECASTS_SCHEMA,
    SERIES_KEY,
    MissingColumnsError,
)
from shelfcast.settings import ForecastSettings
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_demand
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_lines,
    day,
    forecast_rows,
    make_df,
    json_lines,
    month,
    to_records,
    make_history_row,
    run_sql,
    series,
    read_table_rows,
    values,
    write_tables,
)

KEY_COLUMNS = ["sku", "region", "date"]


@pytest.fixture
def history(spark):
    return lambda rows: make_df(spark, "demand_history", rows)


def true_demand(date: dt.date) -> float:
    years = (date - day("2021-01-01")).days / 365.25
    seasonality = 0.3 * math.sin(2 * math.pi * years) + 0.1 * math.cos(
        4 * math.pi * years
    )
    return (500 + 60 * years) * (1 + seasonality)


def test_constant_series_has_constant_forecast(history):
    cases = {"a": (0, 0), "b": (-3, 0), "c": (2.5, 2), "d": (3.5, 4), "e": (1e9, 1e9)}
    rows = [
        row
        for sku, (units, _) in cases.items()
        for row in series([units, None, None, None, units, None], sku=sku)
    ]
    forecasts = to_records(forecasting.forecast_demand(history(rows)))
    assert len(forecasts) == 30
    for row in forecasts:
        assert {row[column] for column in FORECAST_MEASURE_COLUMNS} == {
            cases[row["sku"]][1]
        }
    for row in to_records(forecasting.forecast_components(history(rows))):
        assert (row["trend"], row["seasonal"]) == (max(cases[row["sku"]][0], 0), 0)


@pytest.mark.parametrize("days_apart", [1, 28, 30.44])
def test_recovers_known_trend_and_seasonality(history, days_apart):
    dates = [
        day("2021-01-01") + dt.timedelta(int(n)) for n in np.arange(0, 1440, days_apart)
    ]
    forecasts = forecasting.forecast_demand(
        history([make_history_row(d, true_demand(d)) for d in dates])
    )
    for date, units in values(forecasts, "date", "forecast_units"):
        assert units == pytest.approx(true_demand(date), rel=0.01)


def test_forecast_is_robust_to_single_outlier(history):
    units = [true_demand(month(n, "2021-01-01")) for n in range(48)]
    units[38] *= 8
    forecasts = forecasting.forecast_demand(history(series(units, "2021-01-01")))
    for date, point in values(forecasts, "date", "forecast_units"):
        assert point == pytest.approx(true_demand(date), rel=0.03)


def test_annual_peak_is_not_treated_as_outlier(history):
    rng = random.Random(1)
    units = [rng.gauss(1, 0.05) * (900 if n % 12 == 11 else 300) for n in range(45)]
    forecasts = forecasting.forecast_demand(history(series(units, "2021-01-01")))
    forecast_by_date = dict(values(forecasts, "date", "forecast_units"))
    assert forecast_by_date.pop(day("2024-12-01")) == pytest.approx(900, rel=0.2)
    assert list(forecast_by_date.values()) == pytest.approx([300] * 5, rel=0.2)


def test_forecast_tracks_exponential_growth(history):
    units = [100 * 1.05**n for n in range(51)]
    forecasts = forecasting.forecast_demand(history(series(units[:45])))
    assert values(forecasts, "forecast_units") == pytest.approx(units[45:], rel=0.1)


def test_frequent_large_orders_are_not_treated_as_outliers(history):
    forecasts = forecasting.forecast_demand(history(series([0, 0, 0, 100, 0] * 9)))
    for point, high in values(forecasts, "forecast_units", "forecast_high"):
        assert point >= 10 and high >= 50


@pytest.mark.parametrize("width", [0.5, 0.8, 0.95])
def test_prediction_intervals_reach_nominal_coverage_on_synthetic_demand(
    history, width
):
    rng = random.Random(7)
    dates = [month(n, "2021-01-01") for n in range(48)]
    rows = [
        make_history_row(
            date, true_demand(date) * rng.lognormvariate(0, 0.05 + n / 1000), sku=str(n)
        )
        for n in range(300)
        for date in dates
    ]
    backtest_df = backtesting.backtest(
        history(rows), ForecastSettings(interval_width=width)
    )
    assert backtesting.backtest_summary(
        backtest_df
    ).first().interval_hit_rate == pytest.approx(width, abs=0.06)


def test_components_are_independent_of_other_series_and_partitioning(
    spark, sample_data
):
    demand = read_demand(spark, sample_data)
    post_filtered_df = forecasting.forecast_components(demand).where(
        "region = 'Canada'"
    )
    pre_filtered_df = forecasting.forecast_components(
        demand.where("region = 'Canada'").repartition(5)
    )
    components = values(post_filtered_df, "trend", "seasonal", by=KEY_COLUMNS)
    assert components and components == values(
        pre_filtered_df, "trend", "seasonal", by=KEY_COLUMNS
    )


def test_fittable_edge_case_series_get_six_forecasts_with_valid_bounds(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=4)
    expected = [
        (row["sku"], row["region"], month(n, str(row["first_forecast_date"])))
        for row in to_records(run_sql(data_dir, FORECAST_STATUS))
        if row["status"] == "ok"
        for n in range(6)
    ]
    forecasts = to_records(jobs.forecast_demand(spark, data_dir))
    assert values(forecasts, *KEY_COLUMNS, by=KEY_COLUMNS) == sorted(expected)
    for point, low, high in values(forecasts, *FORECAST_MEASURE_COLUMNS):
        assert 0 <= low <= point <= high < 10_000


def test_forecast_job_reports_skipped_series_and_writes_csv_and_json(
    spark, tmp_path, output
):
    renamed_product_rows = series(
        [5] * 3, product_name="Zed", category="Axes"
    ) + series([5, None, -3], "2023-04-01", product_name="Tarp", category=None)
    rows = [
        *renamed_product_rows,
        *series([5] * 5, sku="short"),
        *series([5] + [None] * 5, sku="unknown"),
        *series([1e300, 1.0] * 3, sku="absurd"),
    ]
    data_dir = write_tables(tmp_path, demand_history=rows)
    for _ in range(2):
        forecasts = jobs.forecast_demand(spark, data_dir, output)
    assert set(values(forecasts, "sku", "product_name", "category")) == {
        ("A", "Tarp", None)
    }

    store = Store(spark, output)
    assert values(store.read("forecast_status"), "sku", "status", by=["sku"]) == [
        ("A", "ok"),
        ("absurd", "failed"),
        ("short", "too_short"),
        ("unknown", "failed"),
    ]
    assert store.read("forecast_summary").first() == (6, 1, 18, 1, 2)
    csv_rows = csv_lines(store.folders("forecasts_csv")[0])
    assert (len(csv_rows), list(csv_rows[0]), csv_rows[0]["date"]) == (
        6,
        FORECASTS_SCHEMA.names,
        "2023-07-01",
    )
    assert json_lines(store.folders("forecasts_json")[0])[0]["category"] is None
    assert len(csv_lines(store.folders("actuals_csv")[0])) == 18
    actuals = json_lines(store.folders("actuals_json")[0])
    assert len(actuals) == 18
    assert {row["actual_units"] for row in actuals if row["sku"] == "absurd"} == {
        None,
        1,
    }


def test_error_lists_missing_history_columns(spark, history, tmp_path):
    history([]).drop("units_sold", "category").write.parquet(
        f"{tmp_path}/demand_history.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="demand_history lacks .* category, units_sold"
    ):
        jobs.forecast_demand(spark, str(tmp_path))


def test_model_outperforms_seasonal_naive_baseline_on_sample_data(
    spark, sample_data, output
):
    jobs.forecast_backtest(spark, sample_data, output)
    summary = Store(spark, output).read("backtest_summary").first()
    assert summary.actuals >= 1000
    assert summary.model_error < 0.8 * summary.naive_error
    assert 0.75 <= summary.interval_hit_rate <= 0.87


def test_backtest_rows_match_pandas_reference(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=5)
    history_pdf = pd.DataFrame(read_table_rows(data_dir, "demand_history"))
    history_pdf["units"] = history_pdf.units_sold.clip(lower=0)
    history_pdf["month"] = [date.year * 12 + date.month for date in history_pdf.date]
    expected = []
    for (sku, region), rows in history_pdf.groupby(["sku", "region"]):
        training = rows[rows.date < day("2024-06-01")]
        holdout = rows[rows.date >= day("2024-06-01")]
        if len(training) < 6 or training.units.count() < 2:
            continue
        for row in holdout.dropna(subset="units").itertuples():
            prior_year_units = training.units[training.month == row.month - 12].mean()
            naive_units = (
                training.units.mean()
                if math.isnan(prior_year_units)
                else prior_year_units
            )
            key = {"sku": sku, "region": region, "date": row.date}
            expected.append(
                key | {"actual_units": row.units, "naive_units": float(naive_units)}
            )
    assert_same_rows(
        jobs.forecast_backtest(spark, data_dir).drop(*FORECAST_MEASURE_COLUMNS),
        expected,
    )


def test_holdout_values_do_not_leak_into_training(history):
    training = [3, 9, 4, 8, 6, 12, 5, 7]
    forecasts = values(
        forecasting.forecast_demand(history(series(training))),
        *FORECAST_MEASURE_COLUMNS,
    )
    for holdout in ([1] * 6, [500] * 6):
        backtest_df = backtesting.backtest(history(series(training + holdout)))
        assert values(backtest_df, *FORECAST_MEASURE_COLUMNS) == forecasts


def test_components_fit_sample_data_better_than_series_mean(spark, sample_data):
    components = jobs.forecast_components(spark, sample_data).toPandas()
    assert np.isfinite(components[["trend", "seasonal"]]).all(axis=None)
    assert np.allclose(components.fitted, components.trend * (1 + components.seasonal))
    series_mean = components.groupby(["sku", "region"]).units.transform("mean")
    assert (components.fitted - components.units).abs().sum() < 0.6 * (
        series_mean - components.units
    ).abs().sum()


def test_seasonal_component_is_periodic_with_zero_mean(history):
    dates = [day("2020-01-01") + dt.timedelta(n) for n in range(1500)]
    components = forecasting.forecast_components(
        history([make_history_row(d, true_demand(d)) for d in dates])
    )
    seasonal = np.array(values(components, "seasonal"))
    four_year_days = 1461
    assert seasonal[four_year_days:] == pytest.approx(
        seasonal[: 1500 - four_year_days], abs=1e-9
    )
    assert seasonal[:four_year_days].mean() == pytest.approx(0, abs=1e-9)


def test_tuning_increases_flexibility_for_trend_reversal_and_improves_forecast(
    spark, tmp_path, output
):
    rng = random.Random(3)
    v_shaped_units = [rng.gauss(1, 0.06) * (300 + 25 * abs(n - 26)) for n in range(48)]
    rows = series(v_shaped_units, "2021-01-01", sku="turning") + series(
        [4, 5] * 3, sku="young"
    )
    data_dir = write_tables(tmp_path, demand_history=rows + series([4], sku="short"))

    def sum_abs_errors(forecasts):
        points = values(forecasts.where("sku = 'turning'"), "forecast_units")
        return sum(
            abs(point - (300 + 25 * (n - 26))) for n, point in enumerate(points, 48)
        )

    untuned_error = sum_abs_errors(jobs.forecast_demand(spark, data_dir, output))
    tuned_row, untuned_row = (
        jobs.tune_forecast_settings(spark, data_dir, output).orderBy("sku").collect()
    )
    defaults = ForecastSettings()
    assert (tuned_row.origins, tuned_row.tested_rows) == (3, 18)
    assert tuned_row.flexibility > defaults.flexibility
    assert tuned_row.best_mean_abs_error < tuned_row.default_mean_abs_error
    assert (untuned_row.flexibility, untuned_row.harmonics) == (
        defaults.flexibility,
        defaults.harmonics,
    )
    assert (untuned_row.origins, untuned_row.best_mean_abs_error) == (0, None)
    assert (
        sum_abs_errors(jobs.forecast_demand(spark, data_dir, output)) == untuned_error
    )
    with_tuning = ForecastSettings(use_tuning=True)
    assert (
        sum_abs_errors(jobs.forecast_demand(spark, data_dir, output, with_tuning))
        < untuned_error
    )


def test_fit_converges_at_default_tolerance(spark, sample_data, monkeypatch):
    def compute_fitted_values():
        components = jobs.forecast_components(spark, sample_data)
        return values(components, "fitted", by=[*SERIES_KEY, "date"])

    default_fit = compute_fitted_values()
    monkeypatch.setattr(forecasting.seasonal_model, "TOLERANCE", 1e-9)
    assert default_fit == pytest.approx(compute_fitted_values(), rel=1e-3, abs=0.01)


def test_tuning_scores_match_separate_forecasts_from_each_origin(
    spark, history, tmp_path
):
    rows = read_table_rows(write_edge_case_tables(tmp_path, seed=4), "demand_history")
    target_rows = series(
        [None if n % 11 == 0 else 900 + 370 * (n % 7) for n in range(36)], sku="own"
    )
    tuning_results = to_records(backtesting.tune_settings(history(rows + target_rows)))
    forecastable = (
        forecasting.forecast_demand(history(rows + target_rows))
        .select(*SERIES_KEY)
        .distinct()
    )
    assert values(tuning_results, *SERIES_KEY, by=SERIES_KEY) == values(
        forecastable, *SERIES_KEY, by=SERIES_KEY
    )
    evaluated_rows = [row for row in tuning_results if row["origins"]]
    assert all(
        row["best_mean_abs_error"] <= row["default_mean_abs_error"]
        for row in evaluated_rows
    )

    actuals = {row["date"]: row["units_sold"] for row in target_rows}
    training_rows = [
        row | {"sku": str(origin)}
        for origin in (18, 24, 30)
        for row in target_rows[:origin]
    ]
    forecasts = values(
        forecasting.forecast_demand(history(training_rows)), "date", "forecast_units"
    )
    abs_errors = [
        abs(units - actuals[date])
        for date, units in forecasts
        if actuals[date] is not None
    ]
    (result,) = (row for row in tuning_results if row["sku"] == "own")
    assert result["tested_rows"] == len(abs_errors)
    # Published forecasts are rounded to whole units, while tuning trials are scored unrounded.
    assert result["default_mean_abs_error"] == pytest.approx(
        sum(abs_errors) / len(abs_errors), abs=0.5
    )


def test_planners_and_model_are_scored_on_the_same_months(spark, tmp_path):
    def make_run_rows(sku, run_date, start, units):
        return forecast_rows(sku, units, start, run_date=day(run_date))

    sales = series([10] * 6 + [16, None, -3], sku="A") + series(
        [5] * 3, "2023-06-01", sku="new"
    )
    runs = [
        *make_run_rows("A", "2023-07-01", "2023-06-01", [99, 14, 99, 2, 99]),
        *make_run_rows("A", "2023-03-01", "2023-03-01", [10, 10]),
        *make_run_rows("new", "2023-07-01", "2023-07-01", [5]),
        *make_run_rows("never sold", "2023-07-01", "2023-07-01", [5]),
    ]
    data_dir = write_tables(tmp_path, demand_history=sales, forecast_archive=runs)
    assert to_records(archive.forecast_value_added(spark, data_dir)) == [
        {
            "region": "USA",
            "run_date": day("2023-07-01"),
            "pairs": 2,
            "actual_units": 16,
            "planner_error": 2 + 2,
            "model_error": 6 + 10,
            "blend_error": 4 + 6,
            "value_added": 0.75,
        }
    ]
