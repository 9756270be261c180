"""Helpers for time series, where a series is the reports of one product in one region.

The history table has one row per series and date, so the length of a series is bounded by the date
range rather than by data volume. This makes per-series windows and arrays safe at any table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, isnull, max_by, struct

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.schemas import LABEL_COLUMNS, SERIES_KEY


def series_window() -> WindowSpec:
    """Return a window partitioned by the series key."""
    return Window.partitionBy(*SERIES_KEY)


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by the series key and ordered by ascending date."""
    return series_window().orderBy("date")


def latest_date(history_df: DataFrame) -> Column:
    """Return the latest date in the table as a scalar subquery."""
    return history_df.agg(F.max("date")).scalar()


def holdout_start(history_df: DataFrame, months: int) -> Column:
    """Return the first day of the table's last `months` calendar months as a scalar subquery."""
    return history_df.agg(add_months(month_start(F.max("date")), 1 - months)).scalar()


def demand() -> Column:
    """Return `units_sold` with negative values (net returns) clipped to 0 and nulls preserved."""
    return clip_at_zero(col("units_sold"))


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Filter by null-safe equality on the given columns, e.g. to one region or series."""
    for column, value in filters.items():
        df = df.filter(col(column).eqNullSafe(value))
    return df


def get_latest_reports(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each series' `last_date` and the `columns` of its latest row, including nulls."""
    latest_df = history_df.groupBy(*SERIES_KEY).agg(
        F.max("date").alias("last_date"),
        max_by(struct(*columns), "date").alias("latest"),
    )
    return latest_df.select(*SERIES_KEY, "last_date", "latest.*")


def monthly_actuals(history_df: DataFrame) -> DataFrame:
    """Return `actual_units` per series and calendar `month`, omitting months with only nulls."""
    return (
        history_df.filter("units_sold IS NOT NULL")
        .groupBy(*SERIES_KEY, month_start("date").alias("month"))
        .agg(F.sum(demand()).alias("actual_units"))
    )


def label_sort_key() -> Column:
    """Return a struct that sorts by product name, then category, with nulls last."""
    return struct(
        isnull("product_name").alias("no_name"),
        "product_name",
        isnull("category").alias("no_category"),
        "category",
    )


def build_series_catalog(history_df: DataFrame) -> DataFrame:
    """List each series' distinct name and category pairs, flagging the one used in forecasts."""
    label_pairs_df = history_df.groupBy(*SERIES_KEY, *LABEL_COLUMNS).agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return label_pairs_df.select(
        "*",
        count("*").over(series_window()).alias("label_pairs"),
        (F.min(label_sort_key()).over(series_window()) == label_sort_key()).alias(
            "is_chosen"
        ),
    )
