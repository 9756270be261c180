"""Skew-resistant partitioning, join and ranking helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfcast.cluster import broadcast_if_small, checkpoint_dataframe, fits_broadcast


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by `key` across all shuffle partitions.

    Based on size alone, adaptive query execution (AQE) would coalesce it into a few partitions.
    The key is hashed so that Spark cannot substitute an earlier, coalesced shuffle for this one.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions, xxhash64(*key))


def get_distinct_keys(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch's distinct keys, broadcast if small so that joins avoid a shuffle."""
    return broadcast_if_small(batch_df.select(*key).distinct())


def semi_join_batch(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key appears in the batch.

    If the key includes `date`, the scan also skips data outside the batch's date range.
    """
    if "date" in key:
        bounds = batch_df.agg(
            F.min("date").cast("string"), F.max("date").cast("string")
        ).first()
        df = df.filter(
            col("date").between(*(lit(bound).cast("date") for bound in bounds))
        )
    return df.join(get_distinct_keys(batch_df, key), list(key), "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a large table whose key is not in `keys_df`.

    The table's keys must be non-null and `keys_df` must be distinct. The table's rows are not
    shuffled if either the excluded or the remaining keys are small enough to broadcast.
    """
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    remaining_df = (
        df.select(keys_df.columns)
        .distinct()
        .join(keys_df, keys_df.columns, "left_anti")
    )
    return df.join(
        broadcast_if_small(checkpoint_dataframe(remaining_df)),
        keys_df.columns,
        "left_semi",
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `df` to an aggregate that has one row per key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, which is
    not the case for an aggregate already partitioned by the key. Wrapping the join key in a struct
    forces a separate shuffle, and a lookup table that turns out to be small is still broadcast.
    """
    join_key = struct(*key)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*key)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def look_up_low_cardinality(
    df: DataFrame, groups: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run `look_up` on a low-cardinality key, where a shuffle would leave most tasks idle."""
    return look_up(df, broadcast_if_small(checkpoint_dataframe(groups)), key)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort by `order_by`, a total ordering, and prepend a 1-based row number as `output_col`.

    A plain `row_number` would move the table into a single partition. Instead, each sorted
    partition numbers its own rows and is offset by the sizes of the preceding partitions, so the
    only broadcast holds one row per partition. Partition boundaries are sampled, so the sorted
    data is checkpointed to keep them stable across retries.
    """
    id_cols = {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = checkpoint_dataframe(df.orderBy(*order_by).withColumns(id_cols))
    sizes_df = sorted_df.groupBy("_block").agg(
        count("*").alias("n"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("n").over(Window.orderBy("_block"))
    offsets_df = sizes_df.select(
        "_block", (last_row_number - col("last_id")).alias("_shift")
    )
    row_number = col("_id") + col("_shift")
    return sorted_df.join(broadcast(offsets_df), "_block").select(
        row_number.alias(output_col), *df.columns
    )


def add_rank_and_running_total(
    df: DataFrame, order_by: Sequence[Column], groups: Sequence[str], amount: Column
) -> DataFrame:
    """Add a 1-based rank and a running total of `amount` within each group.

    `order_by` must be a total ordering and `amount` an exact numeric type. Adds `rank`,
    `running_amount` (including the current row) and the group's `total_amount`. As in
    `add_global_row_number`, a group of any size is range-partitioned and processed in parallel,
    and only one summary row per partition is shuffled to a single task.
    """
    tagged_df = df.withColumns({"_group": struct(lit(0), *groups), "_amount": amount})
    block_key = struct(spark_partition_id().alias("number"), "_group")
    blocks_df = checkpoint_dataframe(
        tagged_df.repartitionByRange(*groups, *order_by).withColumn("_block", block_key)
    )
    totals_df = blocks_df.groupBy("_block").agg(
        count("*").alias("n"), F.sum("_amount").alias("sum")
    )
    group_window = Window.partitionBy("_block._group")
    running_window = group_window.orderBy("_block.number")
    offsets_df = totals_df.select(
        "_block",
        (F.sum("n").over(running_window) - col("n")).alias("_rows_before"),
        (F.sum("sum").over(running_window) - col("sum")).alias("_amount_before"),
        F.sum("sum").over(group_window).alias("total_amount"),
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    return blocks_df.join(offsets_df, "_block").select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(block_window)).alias("rank"),
        (col("_amount_before") + F.sum("_amount").over(block_window)).alias(
            "running_amount"
        ),
        "total_amount",
    )
