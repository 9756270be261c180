"""Net revenue validation and discount uplift estimates based on a feed's `discount_pct` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    lit,
    log,
    lower,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from shelfcast.functions.money import net_revenue
from shelfcast.functions.text import is_bad_label
from shelfcast.operators.duplicates import first_reports
from shelfcast.settings import PLACEHOLDER_CATEGORIES

DISCOUNT_COLUMN = "discount_pct"


def find_net_revenue_mismatches(df: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return standardised rows whose net revenue is missing or differs from the derived value."""
    derived_revenue = net_revenue(
        col("units_sold"), col("local_price"), col(DISCOUNT_COLUMN)
    )
    comparison = df.select(
        "row_id",
        derived_revenue.alias("net_revenue"),
        col("local_revenue").alias("reported_net"),
    )
    expected = col("net_revenue")
    reported = col("reported_net")
    status = when(expected.isNotNull() & reported.isNull(), lit(["derived"])).when(
        F.abs(expected - reported) >= tolerance, lit(["mismatch"])
    )
    # Explode instead of filtering: predicate pushdown would repeat the parsing for every
    # column reference in the filter.
    return comparison.withColumn("status", explode(status))


def discount_uplift(df: DataFrame) -> DataFrame:
    """Regress log units on discount percentage for each category, with SKU fixed effects.

    Fitting one intercept per SKU is equivalent to pooling the per-SKU centred sums of squares,
    so the regression reduces to two aggregations.
    """
    discount = col(DISCOUNT_COLUMN)
    category = lower("category")
    placeholders = [placeholder.lower() for placeholder in PLACEHOLDER_CATEGORIES]
    valid_rows = first_reports(
        df, values=["category", "units_sold", DISCOUNT_COLUMN]
    ).filter(
        (col("units_sold") > 0)
        & discount.between(0, 100)
        & ~is_bad_label(category, placeholders)
    )
    log_units = log("units_sold")
    discount_varies = F.min(discount) < F.max(discount)
    sku_stats = valid_rows.groupBy(category.alias("category"), "sku").agg(
        count("*").alias("observations"),
        when(discount_varies, regr_sxy(log_units, discount)).alias("covariation"),
        when(discount_varies, regr_sxx(log_units, discount)).alias("variation"),
    )
    slopes = sku_stats.groupBy("category").agg(
        F.sum("observations").alias("observations"),
        count("*").alias("skus"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
    )
    return slopes.withColumn("uplift_pct_at_10", expm1(10 * col("slope")) * 100)
