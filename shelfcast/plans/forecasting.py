"""Jobs that forecast demand, backtest the model and export the results."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.cluster import checkpoint_dataframe, side_by_side
from shelfcast.operators import backtesting, forecasting, sparse_series
from shelfcast.operators.reports import FACT_TABLE
from shelfcast.schemas import (
    DEMAND_SCHEMA,
    FORECAST_MEASURE_COLUMNS,
    REPORT_KEY,
    SERIES_KEY,
    conform_to_schema,
)
from shelfcast.settings import ForecastSettings
from shelfcast.sources.files import require_non_null
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_demand, read_table

logger = logging.getLogger(__name__)

EXPORT_FORMATS = ("csv", "json")
TUNED_SETTINGS_TABLE = "forecast_settings"


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    fact_dir: str | None = None,
) -> DataFrame:
    """Fit a trend with multiplicative yearly seasonality to each series and publish the forecasts.

    Returns one row per series and month start after its last report, with a point forecast and an
    interval in whole units. Reads `demand_history`, or the fact table in `fact_dir` if given.

    Writes forecasts and actuals as CSV and JSON, a `forecast_summary`, and a `forecast_status` with
    the reason each skipped series was skipped. With `use_tuning`, applies the settings that
    `tune_forecast_settings` wrote to `output_dir`.
    """
    store = Store.for_job(spark, "forecast_demand", output_dir)
    fitted_df = checkpoint_dataframe(
        fit_series(_read_demand(spark, data_dir, fact_dir), store, settings)
    )
    write_forecast_files(store, fitted_df, settings)
    store.commit()
    logger.info("Forecast run: %s", store.read("forecast_summary").first().asDict())
    return forecasting.finalise_forecast(fitted_df)


def forecast_run_summary(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Summarise a dry run that fits every series without writing any output.

    Returns one row with counts of forecast rows, forecast products, actuals rows, and series that
    are too short or fail.
    """
    series_df = forecasting.prepare_history(read_demand(spark, data_dir), settings)
    return forecasting.forecast_run_summary(
        forecasting.fit_forecast(series_df, settings)
    )


def export_actuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Export historical sales as CSV and JSON for charting alongside the forecasts.

    Returns one row per report of each series with enough history to forecast. Units are integers,
    and null or negative values become 0.
    """
    store = Store.for_job(spark, "export_actuals", output_dir)
    series_df = checkpoint_dataframe(
        forecasting.prepare_history(read_demand(spark, data_dir), settings)
    )
    actuals_df = forecasting.actuals(series_df)
    store.replace_all(_build_export_tables("actuals", actuals_df))
    store.commit()
    return actuals_df


def forecast_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Report which series have enough history to forecast, without fitting a model.

    Writes one row per series to `forecast_status`: either `ok` with the first and last forecast
    month, or `too_short` or `failed` with the reason.
    """
    store = Store.for_job(spark, "forecast_status", output_dir)
    series_df = forecasting.prepare_history(read_demand(spark, data_dir), settings)
    store.replace("forecast_status", forecasting.forecast_status(series_df, settings))
    store.commit()
    return store.read("forecast_status")


def forecast_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly demand for each series in `planner_forecasts`.

    A series has duplicate rows if `forecast_rows` exceeds `forecast_dates`.
    """
    return forecasting.forecast_average(
        read_table(spark, data_dir, "planner_forecasts")
    )


def forecast_file_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export `planner_forecasts` as CSV and JSON, then read both back with strict validation.

    Returns each row once per `file_format`, unchanged except that CSV converts empty strings to
    null. A header mismatch or a malformed record fails the read.
    """
    store = Store.for_job(spark, "forecast_file_handover", output_dir)
    store.replace_all(
        _build_export_tables(
            "forecasts", read_table(spark, data_dir, "planner_forecasts")
        )
    )
    store.commit()
    csv_df, json_df = (
        store.read(f"forecasts_{fmt}").select(lit(fmt).alias("file_format"), "*")
        for fmt in EXPORT_FORMATS
    )
    # An empty SKU is valid but reads back from CSV as null, so only JSON checks the full key.
    return require_non_null(
        csv_df, ("date", *FORECAST_MEASURE_COLUMNS), "forecasts_csv"
    ).unionByName(
        require_non_null(
            json_df, (*REPORT_KEY, *FORECAST_MEASURE_COLUMNS), "forecasts_json"
        )
    )


def forecast_components(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Decompose each series' fitted history into trend and seasonal components.

    Returns one row per report of a forecastable series. `seasonal` is relative and averages 0 over
    a year, and `fitted` equals `trend * (1 + seasonal)`.
    """
    return forecasting.forecast_components(read_demand(spark, data_dir), settings)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    fact_dir: str | None = None,
) -> DataFrame:
    """Backtest the model by holding out the last months of the history.

    Returns one row per holdout report, with the forecast and a seasonal naive baseline (the same
    month of the previous year). The total error of each and the interval coverage are logged and
    written to `backtest_summary`.
    """
    store = Store.for_job(spark, "forecast_backtest", output_dir)
    history = _read_demand(spark, data_dir, fact_dir)
    store.replace("backtest", backtesting.backtest(history, settings))
    backtest_df = store.read("backtest")
    store.replace("backtest_summary", backtesting.backtest_summary(backtest_df), "json")
    store.commit()
    logger.info("Backtest: %s", store.read("backtest_summary").first().asDict())
    return backtest_df


def tune_forecast_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    fact_dir: str | None = None,
) -> DataFrame:
    """Tune the trend flexibility and number of seasonal harmonics for each series.

    Each candidate pair is cross-validated on the series' last three horizons, training only on
    earlier data. Returns one row per forecastable series with the selected pair, the best pair, and
    the errors of the best and default pairs. Forecasts in the same `output_dir` apply the tuned
    settings only if `use_tuning` is set.
    """
    store = Store.for_job(spark, "tune_forecast_settings", output_dir)
    history = _read_demand(spark, data_dir, fact_dir)
    store.replace(TUNED_SETTINGS_TABLE, backtesting.tune_settings(history, settings))
    store.commit()
    return store.read(TUNED_SETTINGS_TABLE)


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a per-period demand rate for each intermittent series using Croston's method.

    Covers series with sales in at most 70% of their reports, where a seasonal model would mostly
    fit noise. The rate is the smoothed demand size divided by the smoothed interval between sales.
    """
    return sparse_series.estimate_intermittent_demand(read_demand(spark, data_dir))


def forecast_new_products(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast new series from their own demand level and their category's seasonality.

    Covers the series that `forecast_demand` skips as too short. Returns one row per series and
    forecast month, in unrounded units.
    """
    return sparse_series.forecast_new_products(read_demand(spark, data_dir), settings)


def fit_series(
    history: DataFrame, store: Store, settings: ForecastSettings, *also: Column
) -> DataFrame:
    """Prepare and fit every series, applying its stored tuned settings if `use_tuning` is set."""
    series_df = forecasting.prepare_history(history, settings, *also)
    if settings.use_tuning:
        tuned_df = store.read(TUNED_SETTINGS_TABLE).select(
            *SERIES_KEY, *forecasting.MODEL_SETTINGS
        )
        series_df = series_df.join(tuned_df, list(SERIES_KEY), "left")
    return forecasting.fit_forecast(series_df, settings)


def get_tuning_fingerprint(store: Store, settings: ForecastSettings) -> list[str]:
    """Return a fingerprint of the tuning `fit_series` would apply, used to detect stale fits."""
    return store.folders(TUNED_SETTINGS_TABLE) if settings.use_tuning else []


def write_forecast_files(
    store: Store,
    fitted_df: DataFrame,
    settings: ForecastSettings,
    compression: str = "none",
) -> None:
    """Write forecasts, actuals, status and summary from stored fits. The caller must commit."""
    export_tables = {
        **_build_export_tables("forecasts", forecasting.finalise_forecast(fitted_df)),
        **_build_export_tables("actuals", forecasting.actuals(fitted_df)),
    }
    report_tables = {
        "forecast_status": (
            forecasting.forecast_status(fitted_df, settings),
            "parquet",
        ),
        "forecast_summary": (forecasting.forecast_run_summary(fitted_df), "json"),
    }
    side_by_side(
        store.spark,
        lambda: store.replace_all(export_tables, compression=compression),
        lambda: store.replace_all(report_tables),
    )


def _read_demand(spark: SparkSession, data_dir: str, fact_dir: str | None) -> DataFrame:
    if fact_dir:
        return conform_to_schema(
            Store(spark, fact_dir).read(FACT_TABLE), DEMAND_SCHEMA, FACT_TABLE
        )
    return read_demand(spark, data_dir)


def _build_export_tables(table: str, df: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    return {f"{table}_{fmt}": (df, fmt) for fmt in EXPORT_FORMATS}
