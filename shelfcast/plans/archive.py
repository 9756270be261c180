"""Jobs that analyse the archive of the planners' past forecast runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.operators import archive, backtesting, metrics, positions
from shelfcast.settings import ForecastSettings, Policy
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_demand, read_history, read_table


def inventory_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each series' latest reported inventory to its latest archived forecast.

    Returns one row per series that has both, with USD price, mean forecast, coverage and risk
    level. The result is written to `positions_csv`, which `plan_replenishment` accepts as input.
    """
    store = Store.for_job(spark, "inventory_position", output_dir)
    history = metrics.convert_currency(read_history(spark, data_dir))
    forecast_averages = archive.latest_run_average(_read_archive(spark, data_dir))
    stock_positions = checkpoint_dataframe(
        positions.inventory_position(history, forecast_averages).drop("last_date")
    )
    store.replace("positions_csv", stock_positions, "csv")
    store.commit()
    return stock_positions


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of archived forecasts by region and horizon in months.

    Returns the mean and volume-weighted absolute error, the bias and the prediction interval hit
    rate. Forecasts for months without actuals are excluded.
    """
    return archive.forecast_accuracy(
        _read_archive(spark, data_dir), read_demand(spark, data_dir)
    )


def forecast_bias_alerts(
    spark: SparkSession, data_dir: str, limit: float = 4.0
) -> DataFrame:
    """Return the series that past runs consistently over- or under-forecast.

    A series is flagged when its tracking signal (cumulative error divided by mean absolute error)
    exceeds `limit` in either direction.
    """
    return archive.find_biased_series(
        _read_archive(spark, data_dir), read_demand(spark, data_dir), limit
    )


def forecast_value_added(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compare the planners' archived forecasts with a model backtest as of each run date.

    Returns one row per region and run, with the total absolute error of the planners, the model and
    their average. A negative `value_added` means the model alone would have been more accurate.
    """
    history = read_demand(spark, data_dir)
    return backtesting.value_added(_read_archive(spark, data_dir), history, settings)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived forecast with the previous one for the same series and month.

    Returns the change in units and percent. `left_interval` flags forecasts that fall outside the
    previous prediction interval.
    """
    return archive.forecast_revisions(_read_archive(spark, data_dir))


def demand_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine actual and forecast demand into a monthly timeline for the dashboard.

    Returns one row per month at each `level`: category, region and total. Months after a series'
    last report use its latest forecast. The result is written to `demand_outlook` as JSON.
    """
    store = Store.for_job(spark, "demand_outlook", output_dir)
    timeline = checkpoint_dataframe(
        archive.demand_outlook(
            _read_archive(spark, data_dir), read_demand(spark, data_dir)
        )
    )
    store.replace("demand_outlook", timeline, "json")
    store.commit()
    return timeline


def safety_stock_from_errors(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Calculate each series' safety stock from its forecast errors and lead time.

    `safety_units` targets a 95% cycle service level, and `flat_policy_units` is the safety stock
    under the flat policy. Series with fewer than six scored forecasts are excluded.
    """
    return archive.safety_stock_from_errors(
        _read_archive(spark, data_dir),
        read_demand(spark, data_dir),
        read_table(spark, data_dir, "lead_times"),
        policy,
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_archive")
