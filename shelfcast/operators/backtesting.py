"""Backtesting and hyperparameter tuning of the forecast model on holdout months."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.dates import month_index, month_start
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.archive import join_with_actuals
from shelfcast.operators.forecasting import (
    MIN_KNOWN_ROWS,
    MODEL_SETTINGS,
    estimate,
    prepare_history,
    collect_sorted_reports,
    rounded_forecast_columns,
)
from shelfcast.operators.scaling import repartition_by_key
from shelfcast.operators.series import demand, holdout_start, series_window
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ForecastSettings

FLEXIBILITY_GRID = (0.01, 0.05, 0.4)
HARMONICS_GRID = (1, 2, 6)


def backtest(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the holdout months from earlier data, alongside a seasonal naive baseline.

    The baseline is the mean of the same month a year earlier, falling back to the training mean.
    """
    before_holdout = col("date") < holdout_start(history, settings.horizon)
    df = history.select(
        *SERIES_KEY, "date", demand().alias("units"), before_holdout.alias("trains")
    )
    is_training = col("trains")
    units = col("units")
    prior_year_window = (
        series_window().orderBy(month_index("date")).rangeBetween(-12, -12)
    )
    df = df.withColumn(
        "year_ago", avg(when(is_training, units)).over(prior_year_window)
    )
    series = df.groupBy(*SERIES_KEY).agg(
        _collect_sorted_if(is_training, "date", "units").alias("training"),
        _collect_sorted_if(
            ~is_training & units.isNotNull(), "date", "units", "year_ago"
        ).alias("held"),
        avg(when(is_training, units)).alias("training_mean"),
    )
    forecasts = _forecast_holdout(
        series.filter(_has_enough_backtest_data(settings)), settings
    )
    exploded_df = forecasts.select(
        *SERIES_KEY, "training_mean", inline(arrays_zip("held", "estimates"))
    )
    return exploded_df.select("*", "estimates.*").select(
        *SERIES_KEY,
        "date",
        col("held.units").alias("actual_units"),
        coalesce("held.year_ago", "training_mean").alias("naive_units"),
        *rounded_forecast_columns(),
    )


def backtest_summary(backtest_results: DataFrame) -> DataFrame:
    """Return one row with the model and baseline total absolute errors and interval hit rate."""
    return backtest_results.selectExpr(
        "count(*) AS actuals",
        "sum(abs(forecast_units - actual_units)) AS model_error",
        "sum(abs(naive_units - actual_units)) AS naive_error",
        "avg(int(actual_units BETWEEN forecast_low AND forecast_high)) AS interval_hit_rate",
    )


def value_added(
    archive: DataFrame,
    history: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare planner and model absolute errors for each region and archived run.

    The model is trained on reports dated before each run, and both forecasts are scored on the
    same months. `value_added` is the planners' error reduction relative to the model.
    """
    matched_df = join_with_actuals(archive.filter("date >= run_date"), history)
    holdout_record = struct("date", "forecast_units", "actual_units")
    runs = matched_df.groupBy(*SERIES_KEY, "run_date").agg(
        sort_array(collect_list(holdout_record)).alias("held")
    )
    series = history.groupBy(*SERIES_KEY).agg(collect_sorted_reports().alias("reports"))
    training = F.filter("reports", lambda report: report["date"] < col("run_date"))
    splits = runs.join(series, list(SERIES_KEY)).withColumn("training", training)
    forecasts = _forecast_holdout(
        splits.filter(_has_enough_backtest_data(settings)), settings
    )
    exploded_df = forecasts.select(
        "region", "run_date", inline(arrays_zip("held", "estimates"))
    )

    actual = col("held.actual_units")
    planner_forecast = col("held.forecast_units")
    model_forecast = rint("estimates.point")
    errors = exploded_df.groupBy("region", "run_date").agg(
        count("*").alias("pairs"),
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(planner_forecast - actual)).alias("planner_error"),
        F.sum(F.abs(model_forecast - actual)).alias("model_error"),
        F.sum(F.abs((planner_forecast + model_forecast) / 2 - actual)).alias(
            "blend_error"
        ),
    )
    return errors.withColumn(
        "value_added", 1 - try_divide("planner_error", "model_error")
    )


def tune_settings(
    history: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    flexibilities: Sequence[float] = FLEXIBILITY_GRID,
    harmonics: Sequence[int] = HARMONICS_GRID,
    origins: int = 3,
    min_gain: float = 0.2,
) -> DataFrame:
    """Tune `flexibility` and `harmonics` per forecastable series by rolling-origin validation.

    The `best_` columns hold the candidate with the lowest mean absolute error. The best of many
    noisy scores is optimistically biased, so it overrides `settings` only if its relative error
    reduction exceeds `min_gain`. A series too short for any split keeps `settings` and has null
    errors.
    """
    defaults = (float(settings.flexibility), settings.harmonics)
    param_grid = dict.fromkeys(
        [defaults, *itertools.product(map(float, flexibilities), harmonics)]
    )
    scores = _score_candidates(history, list(param_grid), origins, settings)

    error = col("mean_abs_error")
    is_default = (col("flexibility") == defaults[0]) & (col("harmonics") == defaults[1])
    sort_key = struct(error.isNull(), error, ~is_default, "harmonics", "flexibility")
    series = scores.groupBy(*SERIES_KEY).agg(
        F.max("origins").alias("origins"),
        F.max("tested_rows").alias("tested_rows"),
        F.max(when(is_default, error)).alias("default_mean_abs_error"),
        *(
            F.min(sort_key)[name].alias(f"best_{name}")
            for name in (*MODEL_SETTINGS, "mean_abs_error")
        ),
    )
    exceeds_min_gain = col("best_mean_abs_error") < col("default_mean_abs_error") * (
        1 - min_gain
    )
    selected_params = (
        when(exceeds_min_gain, col(f"best_{name}")).otherwise(default).alias(name)
        for name, default in zip(MODEL_SETTINGS, defaults, strict=True)
    )
    return series.select(
        *SERIES_KEY, *selected_params, *series.columns[len(SERIES_KEY) :]
    )


def _score_candidates(
    history: DataFrame,
    param_grid: list[tuple[float, int]],
    origins: int,
    settings: ForecastSettings,
) -> DataFrame:
    """Compute the mean absolute error per series and candidate over the rolling-origin splits."""
    candidates = array(
        *(
            struct(lit(f).alias("flexibility"), lit(h).alias("harmonics"))
            for f, h in param_grid
        )
    )
    series = prepare_history(history, settings).filter("status = 'ok'")
    series = repartition_by_key(
        series.select(*SERIES_KEY, "last_date", "reports"), *SERIES_KEY
    )
    trials = (
        _build_rolling_origin_splits(series, origins, settings.horizon)
        .withColumn("held", when(_has_enough_backtest_data(settings), col("held")))
        .select("*", inline(candidates))
    )
    abs_errors = zip_with(
        "held", "estimates", lambda actual, pred: F.abs(actual["units"] - pred["point"])
    )
    scored_df = _forecast_holdout(trials, settings).withColumn("misses", abs_errors)
    trial_error = aggregate("misses", lit(0.0), lambda acc, x: acc + x)
    # Sum as decimals so that the selected candidate does not depend on trial completion order.
    total_error = F.sum(trial_error.try_cast("decimal(28,6)")).cast("double")
    tested_rows = sum_or_zero(array_size("misses"))
    return scored_df.groupBy(*SERIES_KEY, *MODEL_SETTINGS).agg(
        count("misses").alias("origins"),
        tested_rows.alias("tested_rows"),
        try_divide(total_error, tested_rows).alias("mean_abs_error"),
    )


def _build_rolling_origin_splits(
    series: DataFrame, origins: int, horizon: int
) -> DataFrame:
    """Return one row per series and origin, with its training and holdout reports."""
    last_month = month_start("last_date")
    origin_dates = array(
        *(add_months(last_month, 1 - horizon * n) for n in range(1, origins + 1))
    )
    origin = col("origin")
    holdout_end = add_months(origin, horizon)
    return series.select("*", explode(origin_dates).alias("origin")).select(
        *SERIES_KEY,
        F.filter("reports", lambda report: report["date"] < origin).alias("training"),
        F.filter(
            "reports",
            lambda report: (report["date"] >= origin)
            & (report["date"] < holdout_end)
            & report["units"].isNotNull(),
        ).alias("held"),
    )


def _has_enough_backtest_data(settings: ForecastSettings) -> Column:
    non_null_count = size(array_compact("training.units"))
    is_trainable = (size("training") >= settings.min_rows) & (
        non_null_count >= MIN_KNOWN_ROWS
    )
    return is_trainable & (size("held") > 0)


def _forecast_holdout(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    return estimate(series, col("training"), col("held.date"), settings)


def _collect_sorted_if(condition: Column, *columns: str) -> Column:
    return sort_array(collect_list(when(condition, struct(*columns))))
