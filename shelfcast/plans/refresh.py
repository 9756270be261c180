"""Jobs that refresh stored tables incrementally."""

import datetime as dt
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    map_values,
    transform,
    when,
    xxhash64,
)

from shelfcast.cluster import (
    broadcast_if_small,
    checkpoint_dataframe,
    fits_broadcast,
    side_by_side,
)
from shelfcast.functions.dates import month_start
from shelfcast.operators import forecasting, updates
from shelfcast.operators.consolidation import clean_products
from shelfcast.operators.duplicates import first_reports
from shelfcast.operators.feeds import (
    LINEAGE_COLUMNS,
    is_missing_key,
    rejected_rows,
    union_sources,
)
from shelfcast.operators.reports import FACT_TABLE
from shelfcast.operators.scaling import semi_join_batch, anti_join_keys
from shelfcast.plans.forecasting import (
    fit_series,
    write_forecast_files,
    get_tuning_fingerprint,
)
from shelfcast.schemas import (
    FACT_SCHEMA,
    FORECAST_MEASURE_COLUMNS,
    MAPPED_COLUMNS,
    REPORT_KEY,
    SERIES_KEY,
)
from shelfcast.settings import USD_RATES, ForecastSettings
from shelfcast.sources.catalog import commit_fact
from shelfcast.sources.store import Store
from shelfcast.sources.tables import (
    read_demand,
    read_feeds,
    read_history,
    read_table,
    tables_fingerprint,
)

_DELIVERED_TABLE_PREFIX = "reports_delivered_"
_QUARANTINE = "quarantine"
_STAGED = "staged_deliveries"
_MERGED_HISTORY_TABLE = "merged_history"
_FITTED_SERIES = "fitted_series"
_FITTED_UPDATES = "fitted_updates"

# Each task cleans one bucket. Rebucket once buckets exceed their target size by the growth factor.
_ROWS_PER_BUCKET, _BUCKET_GROWTH = 400_000, 4
# At or above this fraction of the table, diffing against stored rows costs more than a rewrite.
_REWRITE_THRESHOLD = 0.1


class Delivery(NamedTuple):
    """A batch of feed rows matching the `is_part` predicate, with its row count and content hash."""

    name: str
    is_part: Column
    size: int
    digest: int

    @property
    def note(self) -> dict[str, int]:
        """Metadata recorded when the delivery is merged, used to detect later changes."""
        return {"rows": self.size, "hash": self.digest}


def refresh_fact_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: dt.date = dt.date(2024, 11, 1),
) -> DataFrame:
    """Incrementally merge monthly feed deliveries into the stored fact table.

    Rows received before `first_month` form the initial delivery, and each later month of arrival
    forms another. Each delivery is committed with its row count and content hash in the
    `deliveries` mark, so later runs merge it again only if it has changed. Only affected products
    are recomputed, and the result matches a full consolidation. The table is rebuilt if a delivery
    has been removed, another job has written to it, or the feeds have outgrown their buckets.
    """
    store = Store.for_job(spark, "refresh_fact_incrementally", output_dir)
    rows = union_sources(read_feeds(spark, data_dir))
    deliveries = list_deliveries(rows, first_month.replace(day=1))
    initial_delivery = deliveries[0]
    feed_size = sum(d.size for d in deliveries)

    def get_fingerprint() -> list:
        return [*store.state_of(FACT_TABLE, _QUARANTINE), repr(USD_RATES)]

    merged_deliveries = store.marks.get("deliveries", {})
    removed_deliveries = merged_deliveries.keys() - {d.name for d in deliveries}
    row_capacity = _get_stored_bucket_count(store) * _ROWS_PER_BUCKET * _BUCKET_GROWTH
    if (
        store.marks.get("refreshed") != get_fingerprint()
        or removed_deliveries
        or feed_size >= row_capacity
    ):
        store.forget(FACT_TABLE, _QUARANTINE, *_list_delivered_tables(store))
        merged_deliveries = {}
    if pending := [d for d in deliveries if merged_deliveries.get(d.name) != d.note]:
        # The initial delivery's reports take one scan either way, so staging them saves nothing.
        staged_df = _stage_deliveries(
            store, rows.filter(~initial_delivery.is_part | is_missing_key()), pending
        )
        for delivery in pending:
            delivery_df = staged_df.filter(col("delivery") == delivery.name)
            reports_df = (
                rows
                if delivery is initial_delivery
                else delivery_df.filter("NOT keyless")
            )
            merge_delivery(
                store, reports_df, delivery, delivery_df.filter("keyless"), feed_size
            )
            merged_deliveries = merged_deliveries | {delivery.name: delivery.note}
            commit_fact(
                store, deliveries=merged_deliveries, refreshed=get_fingerprint()
            )
    return store.read(FACT_TABLE)


def list_deliveries(rows: DataFrame, first_month: dt.date) -> list[Delivery]:
    """List the deliveries in standardised feed rows, oldest first, without parsing any cells."""
    received_at = col("received_at")
    cells = map_values("raw_cells")
    row_hash = xxhash64(
        "region", *LINEAGE_COLUMNS, cells, transform(cells, lambda cell: cell.isNull())
    )
    by_month = rows.groupBy(month_start(received_at.cast("date")).alias("month"))
    monthly_stats = by_month.agg(
        count("*").alias("size"), bit_xor(row_hash).alias("digest")
    ).collect()

    def received_since(month: dt.date, offset: int = 0) -> Column:
        return received_at >= add_months(lit(month), offset).cast("timestamp_ntz")

    initial_months = [row for row in monthly_stats if row.month < first_month]
    initial_stats = (
        sum(row.size for row in initial_months),
        sum(row.digest for row in initial_months),
    )
    return [
        Delivery(
            f"before {first_month:%Y-%m}", ~received_since(first_month), *initial_stats
        )
    ] + [
        Delivery(
            f"{month:%Y-%m}",
            received_since(month) & ~received_since(month, offset=1),
            *stats,
        )
        for month, *stats in sorted(monthly_stats)
        if month >= first_month
    ]


def merge_delivery(
    store: Store,
    rows: DataFrame,
    delivery: Delivery,
    keyless: DataFrame | None = None,
    feed_size: int | None = None,
) -> None:
    """Merge a delivery into the fact table, replacing any previous version of that delivery.

    One new report can change its series' medians and its product's category in every region, so
    affected products are recomputed in full. Cleaning is irreversible, so the uncleaned reports are
    also stored, bucketed by product to avoid a shuffle in later merges. The caller must commit.

    Passing `keyless` (the delivery's rows with a missing key) and `feed_size` (the feeds' total row
    count) each avoids a scan of `rows`.
    """
    num_buckets = _get_stored_bucket_count(store) or _compute_bucket_count(
        store.spark, feed_size or rows.count()
    )
    table, rows = _DELIVERED_TABLE_PREFIX + delivery.name.replace(
        " ", "_"
    ), rows.filter(delivery.is_part)
    previous_df = store.read(table) if table in store else None
    previous_rejected_df = (
        store.read(_QUARANTINE).filter(delivery.is_part) if table in store else None
    )
    rejected_df = rejected_rows(rows if keyless is None else keyless)
    quarantine_key = ["region", "row_id"]
    side_by_side(
        store.spark,
        lambda: store.replace_by_product(
            table, first_reports(rows).drop("copies"), num_buckets
        ),
        lambda: store.upsert(
            _QUARANTINE, rejected_df, quarantine_key, withdrawn=previous_rejected_df
        ),
    )
    changes_df = store.read(table)
    delivered_df = store.read_by_product(_list_delivered_tables(store))
    if FACT_TABLE not in store:
        store.upsert(FACT_TABLE, _build_fact_rows(delivered_df), REPORT_KEY)
        return
    if previous_df is not None:
        changes_df = updates.differences(previous_df, changes_df, REPORT_KEY)
    _recompute_products(
        store, delivered_df, checkpoint_dataframe(changes_df.select("sku").distinct())
    )


def merge_history_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert `history_updates` into a stored copy of the history, keeping the latest version.

    Each row's `origin` is `kept`, `updated` or `inserted`. The first run starts from
    `demand_history`. Later runs with the same `output_dir` continue from `merged_history` and write
    only the changed rows. If the source history has changed, all updates so far are reapplied to
    it. Updates without a product or date are written to `quarantined_updates`.
    """
    store = Store.for_job(spark, "merge_history_updates", output_dir)
    updates_df = read_table(spark, data_dir, "history_updates")
    invalid_df = updates_df.filter(~updates.is_valid_update()).distinct()
    history_fingerprint = tables_fingerprint(spark, data_dir, "demand_history")
    if store.marks.get("merged_onto") == history_fingerprint:
        stored_df = store.read_matching(_MERGED_HISTORY_TABLE, updates_df, REPORT_KEY)
        upserts_df = checkpoint_dataframe(updates.changed_rows(stored_df, updates_df))
    else:
        if _MERGED_HISTORY_TABLE in store:
            applied_updates_df = (
                store.read(_MERGED_HISTORY_TABLE)
                .filter("origin != 'kept'")
                .drop("origin")
            )
            updates_df = updates_df.unionByName(applied_updates_df)
            store.forget(_MERGED_HISTORY_TABLE)
        upserts_df = updates.merge_history(read_history(spark, data_dir), updates_df)
    side_by_side(
        spark,
        lambda: store.upsert(_MERGED_HISTORY_TABLE, upserts_df, REPORT_KEY),
        lambda: store.upsert("quarantined_updates", invalid_df, ["update_id"]),
    )
    store.commit(merged_onto=history_fingerprint)
    merged_df = store.read(_MERGED_HISTORY_TABLE)
    return merged_df.select(
        "region", *MAPPED_COLUMNS, "currency", "origin", "update_id"
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the updates would change each region's monthly units.

    Returns one row per affected region and month, with counts of inserted, changed and unchanged
    rows and the month's total units before and after the merge.
    """
    updates_df = read_table(spark, data_dir, "history_updates")
    return updates.compute_restatement_impact(read_history(spark, data_dir), updates_df)


def refresh_changed_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Refresh the published forecasts by refitting only the series with new updates.

    All series are fitted first, unless fits are already stored for this history and settings. The
    latest update per key is persisted, so updates may arrive in separate batches. The output tables
    of `forecast_demand` are then written from the stored fits. The results match a full run on the
    merged history, and a series that can no longer be forecast has its rows removed.
    """
    store = Store.for_job(spark, "refresh_changed_forecasts", output_dir)
    history_df = read_demand(spark, data_dir)
    updates_df = read_table(spark, data_dir, "history_updates")

    def fit_and_upsert(demand_df: DataFrame, refitted: bool) -> None:
        fitted_df = fit_series(demand_df, store, settings).withColumn(
            "refitted", lit(refitted)
        )
        store.upsert(
            _FITTED_SERIES,
            checkpoint_dataframe(fitted_df) if refitted else fitted_df,
            SERIES_KEY,
        )

    history_fingerprint = tables_fingerprint(spark, data_dir, "demand_history")
    fit_fingerprint = [
        history_fingerprint,
        repr(settings),
        get_tuning_fingerprint(store, settings),
    ]
    if store.marks.get("forecast_basis") != fit_fingerprint:
        store.forget(_FITTED_SERIES)
        fit_and_upsert(history_df, refitted=False)
        store.commit(forecast_basis=fit_fingerprint, refitted_for=None)

    updates_fingerprint = tables_fingerprint(spark, data_dir, "history_updates")
    if store.marks["refitted_for"] != [
        updates_fingerprint,
        store.state_of("forecasts_csv"),
    ]:
        stored_updates_df = store.read_matching(_FITTED_UPDATES, updates_df, REPORT_KEY)
        new_updates_df = checkpoint_dataframe(
            updates.get_superseding_updates(stored_updates_df, updates_df).drop(
                "withdrawn"
            )
        )
        store.upsert(_FITTED_UPDATES, new_updates_df, REPORT_KEY)
        refit_updates_df = store.read(_FITTED_UPDATES)
        if store.marks["refitted_for"]:
            refit_updates_df = semi_join_batch(
                refit_updates_df, new_updates_df, SERIES_KEY
            )
        fit_and_upsert(
            updates.get_updated_demand(history_df, refit_updates_df), refitted=True
        )
        write_forecast_files(store, store.read(_FITTED_SERIES), settings)
        store.commit(
            refitted_for=[updates_fingerprint, store.state_of("forecasts_csv")]
        )
    forecasts_df = forecasting.finalise_forecast(store.read(_FITTED_SERIES), "refitted")
    return forecasts_df.select(*REPORT_KEY, "refitted", *FORECAST_MEASURE_COLUMNS)


def _stage_deliveries(
    store: Store, rows: DataFrame, deliveries: list[Delivery]
) -> DataFrame:
    """Stage the deliveries' rows, partitioned by `delivery` and `keyless` for partition pruning.

    The staged data is never published, so it is listed among the store's superseded folders.
    """
    delivery_name = coalesce(*(when(d.is_part, d.name) for d in deliveries))
    tagged_df = rows.withColumns(
        {"delivery": delivery_name, "keyless": is_missing_key()}
    )
    pruned_df = tagged_df.drop("typed").withColumn(
        "raw_cells", when(tagged_df.keyless, tagged_df.raw_cells)
    )
    store.replace(
        _STAGED,
        pruned_df.filter("delivery IS NOT NULL"),
        partition_by=["delivery", "keyless"],
    )
    staged_df = store.read(_STAGED)
    store.forget(_STAGED)
    return staged_df


def _recompute_products(
    store: Store, delivered_df: DataFrame, products_df: DataFrame
) -> None:
    """Recompute the given products' fact rows and write those that differ from the stored rows.

    Diffing shuffles both versions. If the products make up a large share of a large table, their
    stored rows are replaced without a diff and all other rows are copied unchanged.
    """
    stored_df = store.read(FACT_TABLE)
    skus_df = broadcast_if_small(products_df)
    recomputed_df = _build_fact_rows(delivered_df.join(skus_df, "sku", "left_semi"))
    if _exceeds_rewrite_threshold(delivered_df, skus_df):
        fact_df = recomputed_df.unionByName(anti_join_keys(stored_df, products_df))
        store.forget(FACT_TABLE)
        store.upsert(FACT_TABLE, fact_df, REPORT_KEY)
        return
    outdated_df = stored_df.join(skus_df, "sku", "left_semi")
    changes_df = checkpoint_dataframe(
        updates.differences(outdated_df, recomputed_df, REPORT_KEY)
    )
    upserts_df = changes_df.filter("new IS NOT NULL").select("new.*")
    deletes_df = changes_df.filter("new IS NULL")
    store.upsert(FACT_TABLE, upserts_df, REPORT_KEY, withdrawn=deletes_df)


def _exceeds_rewrite_threshold(delivered_df: DataFrame, products_df: DataFrame) -> bool:
    """Return whether the products have too many reports to diff. Gets size and counts in one scan."""
    total = Observation()
    affected = Observation()
    row_count = count("*").alias("rows")
    keys_df = delivered_df.select(*REPORT_KEY).observe(total, row_count)
    keys_df = keys_df.join(products_df, "sku", "left_semi").observe(affected, row_count)
    return (
        not fits_broadcast(keys_df)
        and affected.get["rows"] >= _REWRITE_THRESHOLD * total.get["rows"]
    )


def _build_fact_rows(delivered_df: DataFrame) -> DataFrame:
    return clean_products(first_reports(delivered_df)).select(FACT_SCHEMA.names)


def _compute_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return a bucket count that bounds rows per bucket, rounded up to full waves of tasks."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(rows / _ROWS_PER_BUCKET / parallelism))


def _get_stored_bucket_count(store: Store) -> int:
    return min(
        (store[name].buckets for name in _list_delivered_tables(store)), default=0
    )


def _list_delivered_tables(store: Store) -> list[str]:
    return [name for name in store if name.startswith(_DELIVERED_TABLE_PREFIX)]
