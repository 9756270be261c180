"""Approximate and statistical jobs: sketches, pooled seasonality and ML models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import feeds, pricing, seasonality, sketches, stockouts
from shelfcast.settings import US
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_demand, read_feed, read_feeds, read_history


def approx_active_skus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct SKUs with sales per month, year, region and overall.

    Uses HyperLogLog sketches, which are mergeable, unlike plain distinct counts. The stored
    `active_sku_sketches` can be rolled up to any coarser grain without rescanning the history.
    """
    store = Store.for_job(spark, "approx_active_skus", output_dir)
    store.replace(
        "active_sku_sketches",
        sketches.active_sku_sketches(read_demand(spark, data_dir)),
    )
    store.commit()
    return sketches.active_skus(store.read("active_sku_sketches"))


def approx_cover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of inventory coverage.

    Returns one row per region and category, computed over all reports with sales and a stock count.
    """
    return sketches.estimate_cover_quantiles(read_history(spark, data_dir))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter SKUs that account for at least 1% of a raw feed's rows.

    These are usually catch-all codes shared by many products, so deduplication would discard all
    but one of their rows per period. Counts come from a sketch and are approximate.
    """
    return sketches.find_frequent_skus(feeds.union_sources(read_feeds(spark, data_dir)))


def pooled_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve monthly seasonal factors, pooled across the series of each region and category.

    Each series has its own level, so product launches and discontinuations are not mistaken for
    seasonality. The factors are normalised to a mean of 1.
    """
    return seasonality.fit_pooled_seasonal_factors(read_demand(spark, data_dir))


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Cluster series by seasonal profile, independent of sales volume.

    Returns one row per series with sales in every calendar month, with its twelve-month `profile`.
    Clusters are numbered in order of their peak month.
    """
    return seasonality.seasonal_profile_clusters(
        read_demand(spark, data_dir), num_clusters
    )


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an in-stock series is out of stock in its next report.

    Trains a logistic regression with the last six months held out. Returns the holdout rows with
    their predicted `probability` and actual outcome.
    """
    return stockouts.score_stockout_risk(read_history(spark, data_dir))


def discount_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log units sold on discount for each category of the US feed.

    Uses SKU fixed effects so that frequently discounted best sellers do not bias the estimate.
    Also returns the estimated uplift from a discount of ten percentage points.
    """
    us_feed = feeds.standardise_feed(
        read_feed(spark, data_dir, US), US, [pricing.DISCOUNT_COLUMN]
    )
    return pricing.discount_uplift(us_feed)
