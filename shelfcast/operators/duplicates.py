"""Report deduplication, and detection of conflicting reports and SKU case variants.

A catch-all SKU can account for a large share of a feed. To handle this skew, these operators use
aggregations, which combine duplicates map-side within each input split before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lower,
    min_by,
    struct,
    xxhash64,
)

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.text import is_blank
from shelfcast.operators.feeds import is_missing_key
from shelfcast.schemas import (
    MEASURE_COLUMNS,
    REPORT_KEY,
    REPORT_VALUE_COLUMNS,
    SERIES_KEY,
)

# Skew threshold: up to this many rows, a SKU is a small part of any task even with duplicates.
CROWDED_ROWS = 10_000
_MAX_SKEWED_KEYS_PER_TASK = 10
# Above this mean row count per period, duplicates would cause memory pressure in cleaning tasks.
_DUPLICATE_RATIO_THRESHOLD = 1.2


def dedup_first(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    is_valid_key: Column | None = None,
) -> DataFrame:
    """Keep `values` from the first row by `order` per valid key, with the row count as `copies`.

    Invalid keys are dropped after aggregation using a conditional count. A plain filter would be
    pushed down to the scan, causing keys parsed from text to be parsed twice.
    """
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    first_row = min_by(struct(*order, *values), sort_key)
    row_count = count("*") if is_valid_key is None else count_if(is_valid_key)
    aggregated_df = rows.groupBy(*key).agg(
        first_row.alias("first"), row_count.alias("copies")
    )
    return aggregated_df.filter("copies > 0").select(*key, "first.*", "copies")


def first_reports(
    rows: DataFrame,
    order: Sequence[str] = ("row_id",),
    values: Sequence[str] = REPORT_VALUE_COLUMNS,
) -> DataFrame:
    """Keep the first report per SKU, region and date, even if a later one is more complete."""
    return dedup_first(rows, REPORT_KEY, order, values, is_valid_key=~is_missing_key())


def deduplicate_reports_by_product(rows: DataFrame) -> DataFrame:
    """Deduplicate standardised rows with `first_reports`, partitioned by SKU for cleaning.

    Most rows are shuffled only once. Skewed SKUs, which would overload their task, are deduplicated
    in a separate shuffle first. If duplicates are widespread, this is done for all SKUs.
    """
    product_sizes = checkpoint_dataframe(compute_product_sizes(rows))
    if _has_many_duplicates(product_sizes):
        return first_reports(rows).repartition("sku")
    sku = col("sku")
    skewed_skus = find_skewed_products(product_sizes)
    skewed_df = first_reports(rows.filter(sku.isin(skewed_skus))).withColumnRenamed(
        "copies", "folded"
    )
    non_skewed_df = rows.filter(~sku.isin("", *skewed_skus)).select(
        *REPORT_KEY, "row_id", *REPORT_VALUE_COLUMNS
    )
    partitioned_df = non_skewed_df.unionByName(
        skewed_df, allowMissingColumns=True
    ).repartition("sku")
    deduplicated_df = first_reports(
        partitioned_df, values=(*REPORT_VALUE_COLUMNS, "folded")
    )
    return deduplicated_df.withColumn("copies", coalesce("folded", "copies")).drop(
        "folded"
    )


def compute_product_sizes(rows: DataFrame) -> DataFrame:
    """Count `feed_rows` and approximate distinct `periods` per SKU, without parsing dates."""
    # Include the SKU in the hash so that SKUs with the same dates do not have correlated errors.
    periods = approx_count_distinct(xxhash64(*SERIES_KEY, "typed.date"), rsd=0.3)
    by_sku = rows.filter(col("sku") != "").groupBy("sku")
    return by_sku.agg(count("*").alias("feed_rows"), periods.alias("periods"))


def find_skewed_products(product_sizes: DataFrame) -> list[str]:
    """Return SKUs with over `CROWDED_ROWS` rows in `compute_product_sizes`, e.g. catch-all codes.

    Only the largest are returned, at most ten per shuffle partition. Any omitted by this limit has
    under a tenth of the rows of an average partition.
    """
    num_partitions = int(
        product_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_df = product_sizes.filter(col("feed_rows") > CROWDED_ROWS).orderBy(
        desc("feed_rows"), "sku"
    )
    return [
        row.sku for row in skewed_df.take(_MAX_SKEWED_KEYS_PER_TASK * num_partitions)
    ]


def find_conflicting_reports(rows: DataFrame) -> DataFrame:
    """Return keys whose duplicates differ on a measure, with what keep-first dedup would retain."""
    versions = (
        rows.groupBy(*REPORT_KEY, *MEASURE_COLUMNS)
        .agg(
            count_if(~is_missing_key()).alias("copies"), F.min("row_id").alias("row_id")
        )
        .filter("copies > 0")
    )
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("row_id").alias("kept_row_id"),
            min_by("units_sold", "row_id").alias("kept_units"),
            F.min("units_sold").alias("min_units"),
            F.max("units_sold").alias("max_units"),
        )
        .filter("versions > 1")
    )


def find_case_variants(rows: DataFrame) -> DataFrame:
    """Return SKUs that differ only in case from a more frequent SKU.

    Consolidation is case-sensitive, so a variant's periods are missing from the main SKU's series.
    """
    sku_counts = (
        rows.filter(~is_blank(col("sku")))
        .groupBy("sku")
        .agg(count("*").alias("feed_rows"), F.max("received_at").alias("last_received"))
    )
    frequency_window = Window.partitionBy(lower("sku")).orderBy(
        desc("feed_rows"), "sku"
    )
    return sku_counts.select(
        "*",
        first("sku").over(frequency_window).alias("usual_sku"),
        first("feed_rows").over(frequency_window).alias("usual_feed_rows"),
    ).filter("sku != usual_sku")


def _has_many_duplicates(product_sizes: DataFrame) -> bool:
    non_skewed_df = product_sizes.filter(col("feed_rows") <= CROWDED_ROWS)
    feed_rows, periods = non_skewed_df.agg(
        sum_or_zero("feed_rows"), sum_or_zero("periods")
    ).first()
    return feed_rows > _DUPLICATE_RATIO_THRESHOLD * periods
