"""Compare archived forecast runs with each other and with actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    grouping,
    isnull,
    lag,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_index, month_start
from shelfcast.functions.numbers import clip_at_zero, sum_or_zero
from shelfcast.functions.stock import WEEKS_PER_MONTH
from shelfcast.operators.positions import attach_lead_time
from shelfcast.operators.series import (
    demand,
    get_latest_reports,
    monthly_actuals,
    series_window,
)
from shelfcast.schemas import FORECAST_MEASURE_COLUMNS, REPORT_KEY, SERIES_KEY
from shelfcast.settings import Policy

# Standard deviations of forecast error to cover for a 95% service level.
SERVICE_FACTOR = 1.645

SERIES_MONTH_KEY = (*SERIES_KEY, "month")


def latest_run_average(archive: DataFrame) -> DataFrame:
    """Return each series' `forecast_monthly_avg` from the latest run that includes it."""
    run_averages = archive.groupBy(*SERIES_KEY, "run_date").agg(
        avg("forecast_units").alias("average")
    )
    return run_averages.groupBy(*SERIES_KEY).agg(
        max_by("average", "run_date").alias("forecast_monthly_avg")
    )


def get_effective_forecasts(archive: DataFrame) -> DataFrame:
    """Return the latest forecast for each series and month, as of the start of that month."""
    eligible = archive.filter("run_date <= date").filter(
        col("date") == month_start("date")
    )
    return eligible.groupBy(*SERIES_KEY, col("date").alias("month")).agg(
        F.max("run_date").alias("run_date"),
        *(
            max_by(measure, "run_date").alias(measure)
            for measure in FORECAST_MEASURE_COLUMNS
        ),
    )


def join_with_actuals(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join forecasts to monthly actuals, adding `actual_units` and the signed `error`."""
    return (
        archive.withColumn("month", month_start("date"))
        .join(monthly_actuals(history), list(SERIES_MONTH_KEY))
        .withColumn("error", col("forecast_units") - col("actual_units"))
    )


def forecast_accuracy(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Compute error, bias and interval hit rate by region and horizon (1 is the run's month)."""
    horizon = month_index("date") - month_index("run_date") + 1
    actual = col("actual_units")
    in_interval = actual.between(col("forecast_low"), col("forecast_high"))
    return (
        join_with_actuals(archive, history)
        .groupBy("region", horizon.alias("horizon"))
        .agg(
            count("*").alias("pairs"),
            F.sum(actual).alias("actual_units"),
            avg(F.abs("error")).alias("mean_abs_error"),
            try_divide(F.sum(F.abs("error")), F.sum(actual)).alias("weighted_error"),
            try_divide(F.sum("error"), F.sum(actual)).alias("bias"),
            avg(in_interval.cast("int")).alias("interval_hit_rate"),
        )
    )


def find_biased_series(
    archive: DataFrame,
    history: DataFrame,
    signal_threshold: float = 4.0,
    min_months: int = 6,
) -> DataFrame:
    """Return the series whose effective forecasts are consistently too high or too low.

    The tracking signal is the cumulative error divided by the mean absolute error. It stays near
    zero when errors cancel out, and its magnitude equals the number of months when all errors have
    the same sign.
    """
    error = col("forecast_units") - col("actual_units")
    signal = col("tracking_signal")
    return (
        get_effective_forecasts(archive)
        .join(monthly_actuals(history), list(SERIES_MONTH_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("months"),
            F.sum(error).alias("total_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
        .withColumn("tracking_signal", try_divide("total_error", "mean_abs_error"))
        .filter((col("months") >= min_months) & (F.abs(signal) > signal_threshold))
        .withColumn("direction", when(signal > 0, "too high").otherwise("too low"))
    )


def forecast_revisions(archive: DataFrame) -> DataFrame:
    """Compute the change in each forecast since the previous run that included the same month."""
    run_window = Window.partitionBy(*REPORT_KEY).orderBy("run_date")
    lagged = lag(struct("run_date", *FORECAST_MEASURE_COLUMNS)).over(run_window)
    units = col("forecast_units")
    previous = col("previous")
    change = units - previous["forecast_units"]
    low = previous["forecast_low"]
    high = previous["forecast_high"]
    return (
        archive.withColumn("previous", lagged)
        .filter(previous.isNotNull())
        .select(
            *REPORT_KEY,
            "run_date",
            previous["run_date"].alias("previous_run_date"),
            previous["forecast_units"].alias("previous_units"),
            units,
            change.alias("change_units"),
            (try_divide(change, previous["forecast_units"]) * 100).alias("change_pct"),
            (~units.between(low, high)).alias("left_interval"),
        )
    )


def safety_stock_from_errors(
    archive: DataFrame,
    history: DataFrame,
    lead_times: DataFrame,
    policy: Policy = Policy(),
    min_pairs: int = 6,
) -> DataFrame:
    """Compute each series' safety stock from forecast error and lead time, and by flat policy."""
    error_stats = (
        join_with_actuals(archive, history)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("pairs"),
            sqrt(avg(col("error") * col("error"))).alias("rms_error"),
            (policy.safety_cover * avg("forecast_units")).alias("flat_policy_units"),
        )
        .filter(col("pairs") >= min_pairs)
        .join(get_latest_reports(history, ["category"]), list(SERIES_KEY))
    )
    lead_months = clip_at_zero(col("lead_time_weeks")) / WEEKS_PER_MONTH
    return attach_lead_time(error_stats, lead_times, policy).select(
        *SERIES_KEY,
        "pairs",
        "lead_time_weeks",
        "rms_error",
        (SERVICE_FACTOR * col("rms_error") * sqrt(lead_months)).alias("safety_units"),
        "flat_policy_units",
    )


def demand_outlook(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up monthly actuals followed by forecasts to category, region and total level.

    Each series is assigned to its latest category, and its latest forecast run covers the months
    after its last report. The two tables are unioned so that this needs only one shuffle by series.
    """
    combined = history.select(
        *REPORT_KEY, "category", demand().alias("actual_units")
    ).unionByName(
        archive.select(*REPORT_KEY, "run_date", "forecast_units"),
        allowMissingColumns=True,
    )
    is_report = isnull("run_date")
    window = series_window()
    timeline = combined.withColumns(
        {
            "month": month_start("date"),
            "last": F.max(when(is_report, struct("date", "category"))).over(window),
            "newest_run": F.max("run_date").over(window),
        }
    ).filter(is_report | expr("run_date = newest_run AND month > last.date"))

    sums = [
        sum_or_zero(name).alias(name) for name in ("actual_units", "forecast_units")
    ]
    category = col("last.category").alias("category")
    series_months = timeline.groupBy(*SERIES_MONTH_KEY, category).agg(*sums)
    group_cols = ("month", "region", "category")
    category_totals = series_months.groupBy(*group_cols).agg(
        *sums, count("*").alias("series_count")
    )
    level = when(grouping("region") == 1, "total").when(
        grouping("category") == 1, "region"
    )
    return (
        category_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            level.otherwise("category").alias("level"),
            *sums,
            F.sum("series_count").alias("series_count"),
        )
        .select(
            "level",
            "region",
            "category",
            "month",
            "actual_units",
            "forecast_units",
            "series_count",
        )
    )
