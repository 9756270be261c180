"""A model, trained across all series, that predicts a stockout by the next report."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    stddev_samp,
)

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.operators.series import demand, holdout_start, ordered_series_window
from shelfcast.schemas import REPORT_KEY

# Features use only the series' earlier reports. The smoothing constants keep every feature finite.
FEATURE_EXPRESSIONS = {
    "demand_share_of_stock": "(mean_demand + 0.5) / (previous_inventory + mean_demand + 1)",
    "log_cover": "ln((previous_inventory + 0.5) / (mean_demand + 0.5))",
    "usual_demand_share": "(mean_demand + 0.5) / (mean_stock + mean_demand + 1)",
    "log_usual_cover": "ln((mean_stock + 0.5) / (mean_demand + 0.5))",
    "stock_swing": "coalesce(stock_deviation / mean_stock, 0.4)",
    "few_units": "1 / (mean_stock + 1)",
    "log_stockout_rate": "ln((stockouts + 0.2) / (reports + 5))",
}


def score_stockout_risk(history_df: DataFrame, months: int = 6) -> DataFrame:
    """Score the examples in the table's last `months` with a model trained on the earlier ones."""
    is_holdout = col("date") >= holdout_start(history_df, months)
    examples_df = checkpoint_dataframe(
        build_stockout_examples(history_df).withColumn("is_recent", is_holdout)
    )
    probability = _fit_logistic_regression(examples_df.filter("NOT is_recent")).alias(
        "probability"
    )
    return examples_df.filter("is_recent").select(
        *REPORT_KEY, "previous_inventory", "stocked_out", probability
    )


def build_stockout_examples(history_df: DataFrame) -> DataFrame:
    """Build the label and `FEATURE_EXPRESSIONS` for each stock count following a positive one."""
    stock = col("current_inventory")
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats_df = history_df.filter(stock.isNotNull()).select(
        *REPORT_KEY,
        (stock <= 0).alias("stocked_out"),
        lag(stock).over(ordered_series_window()).alias("previous_inventory"),
        coalesce(avg(demand()).over(preceding_window), lit(0.0)).alias("mean_demand"),
        avg(clip_at_zero(stock)).over(preceding_window).alias("mean_stock"),
        stddev_samp(clip_at_zero(stock))
        .over(preceding_window)
        .alias("stock_deviation"),
        count_if(stock <= 0).over(preceding_window).alias("stockouts"),
        count("*").over(preceding_window).alias("reports"),
    )
    return stats_df.filter("previous_inventory > 0").selectExpr(
        *REPORT_KEY,
        "previous_inventory",
        "stocked_out",
        *(
            f"{expression} AS {name}"
            for name, expression in FEATURE_EXPRESSIONS.items()
        ),
    )


def _fit_logistic_regression(examples_df: DataFrame) -> Column:
    """Fit the model and return its probability column, or a base rate if only one class occurs."""
    num_examples, num_stockouts = examples_df.agg(
        count("*"), count_if("stocked_out")
    ).first()
    if num_stockouts in (0, num_examples):
        return lit((num_stockouts + 0.5) / (num_examples + 1))
    train_df = examples_df.select(
        array_to_vector(array(*FEATURE_EXPRESSIONS)).alias("features"),
        col("stocked_out").cast("double").alias("label"),
    )
    # Light regularization keeps the weights finite when the classes are perfectly separable.
    model = LogisticRegression(regParam=10 / num_examples).fit(train_df)
    # Round the weights, because their last digits vary with task completion order.
    logit = lit(round(model.intercept, 6))
    for name, weight in zip(
        FEATURE_EXPRESSIONS, model.coefficients.tolist(), strict=True
    ):
        logit += col(name) * round(weight, 6)
    return 1 / (1 + exp(-logit))
