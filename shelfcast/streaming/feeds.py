"""Streaming ingestion and data quality jobs for the regional feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when

from shelfcast.cluster import checkpoint_dataframe, side_by_side
from shelfcast.functions.text import is_bad_label
from shelfcast.operators.duplicates import first_reports
from shelfcast.operators.feeds import (
    LINEAGE_COLUMNS,
    is_missing_key,
    rejected_rows,
    union_sources,
)
from shelfcast.schemas import MAPPED_COLUMNS, REPORT_KEY, build_feed_schema
from shelfcast.settings import FEEDS, FeedLayout
from shelfcast.sources.store import Store
from shelfcast.streaming.runner import Pace, run_stream, read_stream

LATE_AFTER_DAYS = 62


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream the feeds into `first_reports`, keeping the first report per product, region and date.

    A row with a lower `row_id` replaces the stored row however late it arrives. This requires every
    key ever seen, so the stored table serves as the deduplication state. Rows with a missing key go
    to `quarantine`.
    """
    stream_df = _read_standardised_stream(spark, data_dir, pace).drop("typed")
    stream_df = stream_df.withColumn(
        "raw_cells", when(is_missing_key(), col("raw_cells"))
    )
    store = run_stream("stream_feed_ingest", stream_df, _ingest_batch, output_dir, pace)
    return store.read("first_reports")


def stream_delivery_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream the feeds and maintain data quality metrics per region and arrival day.

    `delivery_quality` counts rows that were received, were rejected, lack units, have an invalid
    category or arrived over two months late. It also records the latest reporting period.
    """
    received_day = col("received_day")
    key = ("region", "received_day")
    daily_metrics_df = (
        _read_standardised_stream(spark, data_dir, pace)
        .withColumn("received_day", col("received_at").cast("date"))
        .groupBy(*key)
        .agg(
            count("*").alias("received_rows"),
            count_if(is_missing_key()).alias("rejected_rows"),
            count_if(isnull("units_sold")).alias("missing_units"),
            count_if(is_bad_label(col("category"))).alias("bad_categories"),
            count_if(datediff(received_day, "date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
            F.max("date").alias("newest_period"),
        )
    )

    def upsert_daily_metrics(store: Store, updates_df: DataFrame) -> None:
        store.upsert("delivery_quality", updates_df, key)

    store = run_stream(
        "stream_delivery_quality",
        daily_metrics_df,
        upsert_daily_metrics,
        output_dir,
        pace,
    )
    return store.read("delivery_quality")


def _ingest_batch(store: Store, batch: DataFrame) -> None:
    # Checkpointing populates the batch's cache. Otherwise both concurrent writes could miss the
    # cache and each read the source files.
    rejected_df = checkpoint_dataframe(rejected_rows(batch))
    incoming_df = first_reports(batch).select(
        "region", "row_id", *MAPPED_COLUMNS, "currency"
    )
    stored_df = store.read_matching("first_reports", batch, REPORT_KEY)
    stored_ids_df = stored_df.selectExpr(*REPORT_KEY, "row_id AS stored_row_id")
    upserts_df = incoming_df.join(stored_ids_df, list(REPORT_KEY), "left").filter(
        "stored_row_id IS NULL OR row_id < stored_row_id"
    )
    side_by_side(
        store.spark,
        lambda: store.upsert(
            "first_reports", upserts_df.select(incoming_df.columns), REPORT_KEY
        ),
        lambda: store.upsert("quarantine", rejected_df, ["region", "row_id"]),
    )


def _read_standardised_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    def read_feed_stream(layout: FeedLayout) -> DataFrame:
        required_columns = (*LINEAGE_COLUMNS, *layout.columns.values())
        return read_stream(
            spark,
            data_dir,
            layout.table,
            build_feed_schema(layout),
            pace,
            required_columns,
        )

    return union_sources({layout: read_feed_stream(layout) for layout in FEEDS})
