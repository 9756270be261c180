"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    month,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from shelfcast.functions.text import is_blank

# 2^14 HyperLogLog buckets give a standard error of 0.8% using at most 16 KB.
_LOG_BUCKETS = 14
_QUANTILES = {"cover_p10": 0.1, "cover_p50": 0.5, "cover_p90": 0.9}


def active_sku_sketches(history_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the SKUs with sales, per region and calendar month."""
    # Hash the SKU first, because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("sku"), _LOG_BUCKETS)
    return (
        history_df.filter("units_sold > 0")
        .groupBy("region", year("date").alias("year"), month("date").alias("month"))
        .agg(sketch.alias("sketch"))
    )


def active_skus(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches into approximate SKU counts by month, year, region and overall."""
    rollup_level = (
        when(grouping("region") == 1, "total")
        .when(grouping("year") == 1, "region")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches_df.rollup("region", "year", "month")
        .agg(rollup_level.alias("level"), estimate.alias("active_skus"))
        .select("level", "region", "year", "month", "active_skus")
    )


def estimate_cover_quantiles(
    history_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p10, p50 and p90 of stock cover (inventory / units sold) per region and category."""
    cover = col("current_inventory") / col("units_sold")
    quantiles = percentile_approx(
        cover, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        history_df.filter("units_sold > 0 AND current_inventory IS NOT NULL")
        .groupBy("region", "category")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_skus(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter SKUs that make up at least `min_share` of a region's standardized rows.

    SKUs below half of `min_share` are never returned. The sketch is sized for an error under a
    tenth of `min_share`, and the cutoff is midway between the two bounds. Only sketches are
    shuffled, regardless of SKU cardinality.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_skus_df = (
        df.filter(~is_blank(col("sku")))
        .groupBy("region")
        .agg(
            expr(f"approx_top_k(sku, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("feed_rows"),
        )
    )
    counts_df = top_skus_df.select(
        "region", inline("top").alias("sku", "estimated_rows"), "feed_rows"
    )
    return counts_df.filter(
        col("estimated_rows") >= col("feed_rows") * (0.75 * min_share)
    )
