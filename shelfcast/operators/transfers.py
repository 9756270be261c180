"""Rebalancing of a product's surplus stock across regions before reordering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, last, lead, when

from shelfcast.operators.duplicates import dedup_first
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import Policy


def plan_regional_transfers(
    positions_df: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Plan transfers from regions above target stock to those below safety stock, largest first.

    Each product's surpluses and shortfalls are accumulated into separate running totals. Merged,
    these totals define intervals with one source and one destination region each, and every such
    interval is a transfer. This takes two sorts per product and avoids a cross join of sources
    and destinations.
    """
    stock = col("current_inventory")
    avg_demand = col("forecast_monthly_avg")
    valid_df = positions_df.dropna(subset=list(SERIES_KEY)).filter(
        (stock >= 0) & (avg_demand >= 0)
    )
    value_cols = ["current_inventory", "forecast_monthly_avg"]
    deduped_df = dedup_first(valid_df, SERIES_KEY, ["position_id"], value_cols)
    surplus = floor(stock - policy.target_cover * avg_demand)
    shortfall = ceil(policy.safety_cover * avg_demand - stock)
    imbalances_df = deduped_df.select(
        *SERIES_KEY,
        (shortfall <= 0).alias("gives"),
        when(shortfall > 0, shortfall).otherwise(surplus).alias("amount")
    ).filter("amount > 0")

    running_window = Window.partitionBy("sku", "gives").orderBy(
        desc("amount"), "region"
    )
    cumulative_df = imbalances_df.repartition("sku").withColumn(
        "end", F.sum("amount").over(running_window)
    )
    reverse_window = Window.partitionBy("sku").orderBy(desc("end"), "gives")

    def get_next_region(condition: Column) -> Column:
        return last(when(condition, col("region")), ignorenulls=True).over(
            reverse_window
        )

    intervals_df = cumulative_df.select(
        "sku",
        get_next_region(col("gives")).alias("from_region"),
        get_next_region(~col("gives")).alias("to_region"),
        (col("end") - lead("end", default=0).over(reverse_window)).alias("units"),
    )
    return intervals_df.dropna().filter("units > 0")
