"""Forecasts, actuals and fit status for every series.

A single aggregation reduces the history to one row per series. Only the dates and units are sent to
Python, in Arrow batches, which is far cheaper than one pandas DataFrame per series. All outputs
are then derived in Spark from the returned estimates.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    rint,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from shelfcast.functions.dates import month_start, next_month_starts
from shelfcast.functions.numbers import to_whole
from shelfcast.operators import seasonal_model
from shelfcast.operators.series import demand, label_sort_key
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    FORECAST_MEASURE_COLUMNS,
    LABEL_COLUMNS,
    REPORT_KEY,
    SERIES_KEY,
    build_schema,
)
from shelfcast.settings import ForecastSettings

# Pickle the model module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(seasonal_model)

MIN_KNOWN_ROWS = 2
MODEL_SETTINGS = ("flexibility", "harmonics")

_FIT_FAILED_REASON = "the fit gave no usable figures"
_ESTIMATES_TYPE = ArrayType(
    build_schema(date=DATE, **dict.fromkeys(seasonal_model.ESTIMATE_FIELDS, DOUBLE))
)


def forecast_demand(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return a point forecast and prediction interval for each series and month in the horizon."""
    return finalise_forecast(fit_forecast(prepare_history(history, settings), settings))


def prepare_history(
    history: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per series, with date-sorted `reports` and whether it can be fitted.

    If the history has label columns, each series takes its minimum label pair, so a renamed product
    is not forecast twice. `extra_aggs` are additional aggregations computed in the same pass.
    """
    series = history.groupBy(*SERIES_KEY).agg(
        *(
            F.min(label_sort_key())[name].alias(name)
            for name in _get_label_columns(history)
        ),
        count("*").alias("history_rows"),
        count("units_sold").alias("known_rows"),
        F.max("date").alias("last_date"),
        collect_sorted_reports().alias("reports"),
        *extra_aggs,
    )
    is_too_short = col("history_rows") < settings.min_rows
    is_too_sparse = col("known_rows") < MIN_KNOWN_ROWS
    return series.withColumns(
        {
            "status": when(is_too_short, "too_short")
            .when(is_too_sparse, "failed")
            .otherwise("ok"),
            "reason": when(
                is_too_short, f"fewer than {settings.min_rows} reports"
            ).when(is_too_sparse, f"fewer than {MIN_KNOWN_ROWS} reports with units"),
        }
    )


def collect_sorted_reports() -> Column:
    """Return an aggregate expression that collects dates and demand into a sorted array."""
    return sort_array(
        collect_list(struct("date", demand().cast("double").alias("units")))
    )


def fit_forecast(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Add `estimates` over the forecast horizon to prepared series, and flag failed fits."""
    is_ok = col("status") == "ok"
    forecast_dates = when(is_ok, next_month_starts("last_date", settings.horizon))
    fit_failed = is_ok & isnull("estimates")
    return estimate(series, col("reports"), forecast_dates, settings).withColumns(
        {
            "status": when(fit_failed, "failed").otherwise(col("status")),
            "reason": when(fit_failed, _FIT_FAILED_REASON).otherwise(col("reason")),
        }
    )


def estimate(
    series: DataFrame, reports: Column, target_dates: Column, settings: ForecastSettings
) -> DataFrame:
    """Fit the model to each row's `reports` and add `estimates`, one prediction per target date.

    The array is null if there are no target dates or the fit fails. Non-null values in the optional
    `flexibility` and `harmonics` columns override `settings` for that row.
    """
    interval_width = settings.interval_width

    @arrow_udf(_ESTIMATES_TYPE)
    def fit_and_estimate(batch: pa.Array) -> pa.Array:
        return seasonal_model.estimate_batch(
            pa.RecordBatch.from_struct_array(batch), interval_width
        )

    def resolve_setting(name: str) -> Column:
        default = lit(getattr(settings, name))
        return coalesce(name, default) if name in series.columns else default

    model_input = struct(
        F.filter(reports, lambda report: report["units"].isNotNull()).alias("known"),
        coalesce(target_dates, array()).alias("targets"),
        resolve_setting("flexibility").cast("double").alias("flexibility"),
        resolve_setting("harmonics").cast("int").alias("harmonics"),
    )
    # The fit is deterministic. The flag only stops Spark duplicating the UDF in downstream filters.
    return series.withColumn(
        "estimates", fit_and_estimate.asNondeterministic()(model_input)
    )


def rounded_forecast_columns() -> list[Column]:
    """Return the point forecast and bounds under their output names, rounded half to even."""
    return [
        rint(field).cast("long").alias(name)
        for field, name in zip(
            ("point", "low", "high"), FORECAST_MEASURE_COLUMNS, strict=True
        )
    ]


def finalise_forecast(fitted_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode estimates to one row per series and forecast month, keeping `passthrough_columns`."""
    series_columns = (*SERIES_KEY, *_get_label_columns(fitted_df), *passthrough_columns)
    return fitted_df.select(*series_columns, inline("estimates")).select(
        *series_columns, "date", *rounded_forecast_columns()
    )


def actuals(series: DataFrame) -> DataFrame:
    """Return actual units as integers for every prepared series that is long enough, fitted or not.

    Units that overflow a long fail the job, unless their series is already reported as a failed
    fit. In that case they become null, so the other series are still processed.
    """
    reports = series.where("status != 'too_short'").select("*", inline("reports"))
    is_reported_overflow = col("reason").eqNullSafe(_FIT_FAILED_REASON) & (
        col("units") >= 2.0**63
    )
    integer_units = coalesce(to_whole(col("units"), *REPORT_KEY), lit(0))
    units = when(is_reported_overflow, None).otherwise(integer_units)
    return reports.select(
        *SERIES_KEY, *LABEL_COLUMNS, "date", units.alias("actual_units")
    )


def forecast_status(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each prepared or fitted series' forecast date range, or why it has no forecast."""
    last_month = when(col("status") == "ok", month_start("last_date"))
    return series.select(
        *SERIES_KEY,
        "history_rows",
        "known_rows",
        "last_date",
        "status",
        add_months(last_month, 1).alias("first_forecast_date"),
        add_months(last_month, settings.horizon).alias("last_forecast_date"),
        "reason",
    )


def forecast_run_summary(fitted_df: DataFrame) -> DataFrame:
    """Return one row with a run's output counts and its number of skipped and failed series."""
    return fitted_df.selectExpr(
        "coalesce(sum(array_size(estimates)), 0) AS forecast_rows",
        "count(DISTINCT sku) FILTER (WHERE status = 'ok') AS forecast_skus",
        "coalesce(sum(history_rows) FILTER (WHERE status != 'too_short'), 0) AS actuals_rows",
        "count_if(status = 'too_short') AS short_series",
        "count_if(status = 'failed') AS failed_series",
    )


def forecast_components(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return every report of each fittable series with its trend and seasonal components.

    If a fit fails, the series' reports are retained and the model columns are null.
    """
    series = (
        prepare_history(history, settings)
        .where("status = 'ok'")
        .select(*SERIES_KEY, "reports")
    )
    fitted_df = estimate(series, col("reports"), col("reports.date"), settings)
    fitted_df = fitted_df.withColumn("estimates", coalesce("estimates", array()))
    exploded_df = fitted_df.select(
        *SERIES_KEY, inline(arrays_zip("reports", "estimates"))
    )
    return exploded_df.selectExpr(
        *SERIES_KEY,
        "reports.date",
        "reports.units",
        "estimates.trend",
        "estimates.seasonal",
        "estimates.trend * (1 + estimates.seasonal) AS fitted",
    )


def forecast_average(forecasts: DataFrame) -> DataFrame:
    """Return the mean forecast per series, including rows with duplicate or past dates."""
    return forecasts.groupBy(*SERIES_KEY).agg(
        avg("forecast_units").alias("forecast_monthly_avg"),
        count("*").alias("forecast_rows"),
        count_distinct("date").alias("forecast_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _get_label_columns(rows: DataFrame) -> list[str]:
    return [name for name in LABEL_COLUMNS if name in rows.columns]
