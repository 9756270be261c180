"""Monthly seasonality shared across series, pooled by category or found by clustering."""

import logging
import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    get,
    inline,
    lit,
    struct,
)

from shelfcast.cluster import checkpoint_dataframe, fits_broadcast, side_by_side
from shelfcast.operators.scaling import look_up
from shelfcast.operators.series import demand
from shelfcast.schemas import SERIES_KEY

logger = logging.getLogger(__name__)

GROUP = ("region", "category")

_SWEEPS_PER_CHECK = 3
_CLUSTER_SEEDS = (1, 2, 3)
_MAX_CLUSTER_ITERATIONS = 300
_PROFILES_PER_TASK = 100_000


def build_month_array(template: str) -> Column:
    """Build an array of twelve SQL expressions, substituting 0 (January) to 11 for `{m}`."""
    return expr(f"array({', '.join(template.format(m=month) for month in range(12))})")


def sum_over_months(template: str) -> Column:
    """Sum the twelve expressions that `build_month_array` would generate from `template`."""
    return expr(" + ".join(template.format(m=month) for month in range(12)))


def aggregate_by_month_of_year(history_df: DataFrame) -> DataFrame:
    """Aggregate demand by month of year, returning one row per series with its latest category.

    The `units` and `reports` arrays hold each month's total and its count of non-null values.
    """
    monthly_df = (
        history_df.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, (F.month("date") - 1).alias("m"))
        .agg(
            F.sum(demand()).alias("units"),
            F.count("units_sold").alias("reports"),
            F.count("*").alias("rows"),
            F.max(struct("date", "category")).alias("last"),
        )
    )
    series_df = monthly_df.groupBy(*SERIES_KEY).agg(
        F.max("last").alias("last"),
        F.sum("rows").alias("history_rows"),
        build_month_array("coalesce(sum(IF(m = {m}, units, NULL)), 0D)").alias("units"),
        build_month_array("sum(IF(m = {m}, reports, 0))").alias("reports"),
    )
    return series_df.withColumns(
        {"last_date": col("last.date"), "category": col("last.category")}
    ).drop("last")


def fit_pooled_seasonal_factors(
    history_df: DataFrame, tolerance: float = 1e-9, max_iterations: int = 600
) -> DataFrame:
    """Fit twelve seasonal factors per region and category from series with sales in every month.

    Plain monthly averages would confound a product launch with seasonality. Instead, a level per
    series and a factor per month are refitted alternately (iterative proportional fitting) until
    the fitted totals match the observed ones. Series with identical monthly report counts can be
    fitted as one, so they are pre-aggregated and each iteration reads a much smaller table.
    """
    patterns_df = checkpoint_dataframe(
        aggregate_by_month_of_year(history_df)
        .filter("array_min(units) > 0")
        .groupBy(*GROUP, "reports")
        .agg(
            build_month_array("sum(units[{m}])").alias("units"),
            F.count("*").alias("series"),
        )
    )
    use_broadcast = fits_broadcast(_run_sweep(patterns_df, None, False))
    factors_df = None
    for _ in range(0, max_iterations, _SWEEPS_PER_CHECK):
        for _ in range(_SWEEPS_PER_CHECK):
            factors_df = _run_sweep(patterns_df, factors_df, use_broadcast)
        factors_df = checkpoint_dataframe(factors_df)
        if factors_df.filter(col("misfit") > tolerance).isEmpty():
            months = build_month_array(
                "struct({m} + 1, factors[{m}], series_count, observed[{m}])"
            )
            column_names = ("month", "factor", "series_count", "observed_units")
            return factors_df.select(*GROUP, inline(months).alias(*column_names))
    raise RuntimeError(
        f"The seasonal factors did not settle within {max_iterations} sweeps"
    )


def seasonal_profile_clusters(
    history_df: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Cluster series with sales in every month by their seasonal profile, using k-means.

    Keeps the lowest-cost model across several seeds and numbers the clusters by peak month.
    """
    means_df = aggregate_by_month_of_year(history_df).filter("array_min(units) > 0")
    means_df = means_df.select(
        *SERIES_KEY, build_month_array("units[{m}] / reports[{m}]").alias("means")
    )
    profiles_df = checkpoint_dataframe(
        means_df.withColumn("level", sum_over_months("means[{m}]") / 12).select(
            *SERIES_KEY, build_month_array("means[{m}] / level").alias("profile")
        )
    )
    count, profiles_differ = profiles_df.agg(
        F.count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles_df.withColumn("cluster", lit(0))

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(4, math.ceil(count / _PROFILES_PER_TASK))
    partitioned_df = checkpoint_dataframe(
        profiles_df.repartition(num_partitions, *SERIES_KEY).sortWithinPartitions(
            *SERIES_KEY
        )
    )
    features_df = partitioned_df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails if it finds fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_CLUSTER_ITERATIONS,
            tol=1e-3,
            solver="row",
        )
        return kmeans.fit(features_df)

    models = side_by_side(
        history_df.sparkSession, *(partial(fit_kmeans, seed) for seed in _CLUSTER_SEEDS)
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    if best_model.summary.numIter >= _MAX_CLUSTER_ITERATIONS:
        logger.warning(
            "The clusters were still moving after %d steps", _MAX_CLUSTER_ITERATIONS
        )

    peaks = [
        (centroid.argmax(), centroid.max(), i)
        for i, centroid in enumerate(best_model.clusterCenters())
    ]
    cluster_ids = lit([sorted(peaks).index(peak) for peak in peaks])
    cluster = get(cluster_ids, col("prediction")).alias("cluster")
    return best_model.transform(features_df).select(*SERIES_KEY, "profile", cluster)


def _run_sweep(
    patterns_df: DataFrame, factors_df: DataFrame | None, use_broadcast: bool
) -> DataFrame:
    """Run one iteration: fit levels to the factors (initially all 1), then refit the factors."""
    if factors_df is None:
        current_df = patterns_df.withColumn("factors", build_month_array("1D"))
    else:
        lookup_df = factors_df.select(*GROUP, "factors")
        current_df = look_up(
            patterns_df, broadcast(lookup_df) if use_broadcast else lookup_df, GROUP
        )
    level = sum_over_months("units[{m}]") / sum_over_months(
        "reports[{m}] * factors[{m}]"
    )
    groups_df = (
        current_df.withColumn("level", level)
        .groupBy(*GROUP, "factors")
        .agg(
            build_month_array("sum(units[{m}])").alias("observed"),
            build_month_array("sum(units[{m}]) / sum(level * reports[{m}])").alias(
                "refitted"
            ),
            F.sum("series").alias("series_count"),
        )
    )
    return groups_df.withColumn("mean", sum_over_months("refitted[{m}]") / 12).select(
        *GROUP,
        "observed",
        "series_count",
        build_month_array("refitted[{m}] / mean").alias("factors"),
        array_max(build_month_array("abs(refitted[{m}] / factors[{m}] - 1)")).alias(
            "misfit"
        ),
    )
