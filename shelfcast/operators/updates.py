"""Upserts of late-arriving and restated history rows. Each update is a full new row version.

There are usually far fewer updates than history rows. Updates are applied without full outer
joins, so small update sets can be broadcast and the history is scanned without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from shelfcast.cluster import broadcast_if_small, checkpoint_dataframe
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.scaling import get_distinct_keys, semi_join_batch
from shelfcast.schemas import (
    LABEL_COLUMNS,
    REPORT_KEY,
    REPORT_VALUE_COLUMNS,
    SERIES_KEY,
)

# The most recently received version of a row wins, with ties broken by the higher update ID.
VERSION_COLUMNS = ("received_at", "update_id")


def is_valid_update() -> Column:
    """Return a condition that is true for updates with a non-null SKU and date."""
    return isnotnull("sku") & isnotnull("date")


def winning_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate updates to the latest valid version per key, regardless of input order."""
    latest = max_by(
        struct(*VERSION_COLUMNS, *REPORT_VALUE_COLUMNS), struct(*VERSION_COLUMNS)
    )
    latest_df = (
        updates_df.filter(is_valid_update())
        .groupBy(*REPORT_KEY)
        .agg(latest.alias("newest"))
    )
    return latest_df.select(*REPORT_KEY, "newest.*")


def get_superseding_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each key where it is newer than the stored version.

    `withdrawn` holds the replaced row, or null for a new key. A stored row with null version
    columns is treated as older than any update.
    """
    existing_df = stored_df.select(*REPORT_KEY, struct("*").alias("withdrawn"))
    stored_version = struct(*(f"withdrawn.{name}" for name in VERSION_COLUMNS))
    return (
        winning_updates(updates_df)
        .join(existing_df, list(REPORT_KEY), "left")
        .filter(struct(*VERSION_COLUMNS) > stored_version)
    )


def merge_history(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the updates into the history, adding `origin` and version columns to each row."""
    base_df = history_df.withColumns(
        {
            "origin": lit("kept"),
            "received_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
        }
    )
    keys_df = get_distinct_keys(updates_df, REPORT_KEY)
    matched_df = base_df.join(keys_df, list(REPORT_KEY), "left_semi")
    unmatched_df = base_df.join(keys_df, list(REPORT_KEY), "left_anti")
    return unmatched_df.unionByName(changed_rows(matched_df, updates_df))


def changed_rows(merged_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows that further updates insert into or replace in a merged history.

    Every row stores its version, so applying batches is idempotent and order-independent.
    """
    changes_df = get_superseding_updates(
        merged_df.select(*REPORT_KEY, *VERSION_COLUMNS, "origin"), updates_df
    )
    was_in_history = col("withdrawn.origin").isin("kept", "updated")
    origin = when(was_in_history, "updated").otherwise("inserted")
    return changes_df.withColumn("origin", origin).drop("withdrawn")


def get_updated_demand(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return all merged labels and units for the series with updates, partitioned by series."""
    affected_df = semi_join_batch(
        history_df, updates_df.filter(is_valid_update()), SERIES_KEY
    )
    values = struct(*LABEL_COLUMNS, "units_sold").alias("values")
    old_df = affected_df.select(*REPORT_KEY, values, lit(False).alias("is_update"))
    new_df = winning_updates(updates_df).select(
        *REPORT_KEY, values, lit(True).alias("is_update")
    )
    return (
        old_df.unionByName(new_df)
        .repartition(*SERIES_KEY)
        .groupBy(*REPORT_KEY)
        .agg(max_by("values", "is_update").alias("values"))
        .select(*REPORT_KEY, "values.*")
    )


def differences(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff two tables on a unique `key`, returning `old` and `new` row structs (null if absent)."""
    row = struct(*new_df.columns)
    old_df = old_df.select(*key, row.alias("old"))
    new_df = new_df.select(*key, row.alias("new"))
    return old_df.join(new_df, list(key), "full").filter("NOT old <=> new")


def compute_restatement_impact(
    history_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Summarize row changes and units before and after, per region and month with updates."""
    values = struct(*REPORT_VALUE_COLUMNS)
    new_values = col("new")
    latest_df = checkpoint_dataframe(
        winning_updates(updates_df).select(*REPORT_KEY, values.alias("new"))
    )
    group_cols = ("region", month_start("date").alias("month"))
    history_totals_df = (
        history_df.join(broadcast_if_small(latest_df), list(REPORT_KEY), "left")
        .groupBy(*group_cols)
        .agg(
            count_if(values != new_values).alias("changed"),
            count_if(values == new_values).alias("unchanged"),
            F.sum("units_sold").alias("before"),
            F.sum(when(new_values.isNull(), col("units_sold"))).alias("after"),
        )
    )
    update_totals_df = latest_df.groupBy(*group_cols).agg(
        count("*").alias("winners"), F.sum("new.units_sold").alias("after")
    )
    changed_count = sum_or_zero("changed")
    unchanged_count = sum_or_zero("unchanged")
    return (
        history_totals_df.unionByName(update_totals_df, allowMissingColumns=True)
        .groupBy("region", "month")
        .agg(
            (F.sum("winners") - changed_count - unchanged_count).alias("inserted_rows"),
            changed_count.alias("changed_rows"),
            unchanged_count.alias("unchanged_rows"),
            sum_or_zero("before").alias("units_before"),
            sum_or_zero("after").alias("units_after"),
        )
        .filter("inserted_rows IS NOT NULL")
    )
