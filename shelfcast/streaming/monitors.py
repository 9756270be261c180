"""Streaming jobs over the demand history and its updates: running totals, alerts and exceptions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, when

from shelfcast.cluster import cached
from shelfcast.functions.dates import month_start
from shelfcast.functions.money import convert_to_usd
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.archive import SERIES_MONTH_KEY, get_effective_forecasts
from shelfcast.operators.duplicates import dedup_first
from shelfcast.operators.metrics import ROLLING_WINDOW_SIZE, stock_cover
from shelfcast.operators.scaling import semi_join_batch
from shelfcast.operators.series import monthly_actuals, series_window
from shelfcast.operators.updates import get_superseding_updates
from shelfcast.schemas import (
    FORECAST_MEASURE_COLUMNS,
    HISTORY_SCHEMA,
    REPORT_KEY,
    SERIES_KEY,
    UPDATES_SCHEMA,
)
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_table
from shelfcast.streaming.runner import Pace, run_stream, read_stream

ALERT_THRESHOLD_MONTHS = 2

_COVER_INPUT_COLUMNS = ("units_sold", "current_inventory")
_TOTAL_COLUMNS = ("reported_rows", "total_units", "total_revenue_usd")


def stream_update_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream `history_updates` and maintain unit and revenue totals per region and month.

    Only the latest version of a row counts toward `update_totals`. When a newer version arrives,
    the superseded version's amounts are retracted.
    """
    updates_df = read_stream(spark, data_dir, "history_updates", UPDATES_SCHEMA, pace)
    store = run_stream(
        "stream_update_totals", updates_df, _update_totals, output_dir, pace
    )
    double_casts = {name: col(name).cast("double") for name in _TOTAL_COLUMNS[1:]}
    return store.read("update_totals").withColumns(double_casts)


def stream_cover_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream the history and maintain an alert for each series with under two months of stock cover.

    An alert in `cover_alerts` clears when a newer or late-arriving report raises the cover to the
    threshold or above. Reports may arrive out of order. Only the latest three per series affect
    the result, so only those are kept as state between batches.
    """
    reports_df = read_stream(spark, data_dir, "demand_history", HISTORY_SCHEMA, pace)
    projected_df = reports_df.select(*REPORT_KEY, *_COVER_INPUT_COLUMNS)
    store = run_stream(
        "stream_cover_alerts", projected_df, _update_cover_alerts, output_dir, pace
    )
    return store.read("cover_alerts")


def stream_forecast_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream the history and track the months whose sales fall outside their forecast interval.

    Each month is compared with the latest forecast as of its first day, and a later report can
    add or remove its row in `forecast_exceptions`. Running totals are partitioned by quarter and
    stored only for months with a forecast. Each batch looks up only its own months in those
    totals and in the forecast archive.
    """
    reports_df = read_stream(spark, data_dir, "demand_history", HISTORY_SCHEMA, pace)
    apply_batch = partial(_update_forecast_exceptions, data_dir)
    projected_df = reports_df.select(*REPORT_KEY, "units_sold")
    store = run_stream(
        "stream_forecast_exceptions", projected_df, apply_batch, output_dir, pace
    )
    return store.read("forecast_exceptions")


def _update_forecast_exceptions(data_dir: str, store: Store, batch: DataFrame) -> None:
    batch_actuals_df = monthly_actuals(batch)
    archive_df = read_table(store.spark, data_dir, "forecast_archive")
    forecasts_df = semi_join_batch(
        archive_df, batch_actuals_df.withColumnRenamed("month", "date"), REPORT_KEY
    )
    stored_actuals_df = store.read_matching(
        "monthly_actuals", batch_actuals_df, SERIES_MONTH_KEY
    )
    actual_units = col("actual_units")
    combined_df = batch_actuals_df.unionByName(stored_actuals_df)
    totals_df = combined_df.groupBy(*SERIES_MONTH_KEY).agg(
        F.sum(actual_units).alias("actual_units")
    )
    direction = when(actual_units < col("forecast_low"), "below").when(
        actual_units > col("forecast_high"), "above"
    )
    with cached(
        totals_df.join(get_effective_forecasts(forecasts_df), list(SERIES_MONTH_KEY))
    ) as joined_df:
        output_columns = (
            *SERIES_MONTH_KEY,
            "run_date",
            actual_units,
            *FORECAST_MEASURE_COLUMNS,
            direction.alias("direction"),
        )
        is_exception = isnotnull("direction")
        store.upsert(
            "monthly_actuals",
            joined_df.select(batch_actuals_df.columns),
            SERIES_MONTH_KEY,
        )
        store.upsert(
            "forecast_exceptions",
            joined_df.select(*output_columns),
            SERIES_MONTH_KEY,
            keep=is_exception,
        )


def _update_totals(store: Store, batch: DataFrame) -> None:
    stored_df = store.read_matching("winning_updates", batch, REPORT_KEY)
    with cached(get_superseding_updates(stored_df, batch)) as latest_df:
        retracted_df = latest_df.filter("withdrawn IS NOT NULL").select("withdrawn.*")
        amounts_df = _to_signed_amounts(latest_df, 1).unionByName(
            _to_signed_amounts(retracted_df, -1)
        )
        if "update_totals" in store:
            amounts_df = amounts_df.unionByName(store.read("update_totals"))
        sum_exprs = (sum_or_zero(name).alias(name) for name in _TOTAL_COLUMNS)
        store.upsert("winning_updates", latest_df.drop("withdrawn"), REPORT_KEY)
        store.replace(
            "update_totals", amounts_df.groupBy("region", "month").agg(*sum_exprs)
        )


def _to_signed_amounts(reports_df: DataFrame, sign: int) -> DataFrame:
    """Return each report's signed amounts, as decimals so that retractions cancel out exactly."""
    return reports_df.select(
        "region",
        month_start("date").alias("month"),
        lit(sign).alias("reported_rows"),
        (col("units_sold") * sign).cast("decimal(38,12)").alias("total_units"),
        (convert_to_usd("local_revenue") * sign)
        .cast("decimal(38,2)")
        .alias("total_revenue_usd"),
    )


def _update_cover_alerts(store: Store, batch: DataFrame) -> None:
    stored_df = store.read_matching("recent_reports", batch, SERIES_KEY)
    combined_df = batch.selectExpr("*", "0 AS age").unionByName(
        stored_df.selectExpr("*", "1 AS age")
    )
    deduped_df = dedup_first(
        combined_df.repartition(*SERIES_KEY), REPORT_KEY, ["age"], _COVER_INPUT_COLUMNS
    )
    recency_rank = row_number().over(series_window().orderBy(desc("date")))
    recent_df = deduped_df.withColumn("place", recency_rank).filter(
        col("place") <= ROLLING_WINDOW_SIZE
    )
    with cached(stock_cover(recent_df)) as cover_df:
        latest_df = cover_df.filter("place = 1").selectExpr(
            *REPORT_KEY,
            "current_inventory",
            "rolling_3m_avg AS avg_monthly_demand",
            "inventory_coverage_months AS coverage_months",
            "inventory_risk",
        )
        is_below_threshold = col("coverage_months") < ALERT_THRESHOLD_MONTHS
        store.upsert("recent_reports", cover_df.select(batch.columns), SERIES_KEY)
        store.upsert("cover_alerts", latest_df, SERIES_KEY, keep=is_below_threshold)
