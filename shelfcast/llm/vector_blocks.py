"""Group vectors into bounded-size blocks and cross join query blocks with candidate blocks.

Each row holds a whole block, so a search shuffles and multiplies matrices instead of vector pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.cluster import BROADCAST_LIMIT_BYTES
from shelfcast.llm.columnar import flatten_lists
from shelfcast.llm.runtime import stage_to_parquet

QUERY_BLOCK_SIZE = 1024

_MEMBER_OVERHEAD_BYTES = 96


def filter_finite_vectors(rows: DataFrame, vec_id: str, vector_col: str) -> DataFrame:
    """Select `id` and a double-precision `vector`, dropping rows with null or non-finite values."""
    typed = rows.select(
        col(vec_id).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    return typed.where(
        isnotnull("id") & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector for each id."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def count_blocks(vectors: DataFrame, size: int) -> int:
    """Return the number of blocks needed for about `size` vectors per block."""
    return max(1, math.ceil(vectors.count() / size))


def group_into_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Hash vectors into one row per `block`, with deduplicated `members` sorted by id."""
    block = pmod(xxhash64("id", "vector"), lit(num_blocks)).alias("block")
    return vectors.groupBy(block).agg(
        sort_array(collect_set(struct("*"))).alias("members")
    )


def cross_join_blocks(
    queries: DataFrame, num_query_blocks: int, candidates: DataFrame
) -> DataFrame:
    """Pair every candidate block with every block of `queries` exactly once.

    Queries whose measured size is within the broadcast limit are broadcast, which avoids shuffling
    the candidates. Otherwise a salted join replicates each query block enough to use all tasks.
    """
    query_blocks = group_into_blocks(queries, num_query_blocks).toDF(
        "query_block", "queries"
    )
    query_blocks = stage_to_parquet(query_blocks, "query-blocks")
    block_ids = explode(sequence(lit(0).cast("long"), lit(num_query_blocks - 1)))
    replicated_candidates = candidates.withColumn("query_block", block_ids)
    query_vectors = query_blocks.select(explode("queries.vector").alias("vector"))
    (query_bytes,) = query_vectors.agg(
        F.sum(8 * F.size("vector") + _MEMBER_OVERHEAD_BYTES)
    ).first()
    if (query_bytes or 0) <= BROADCAST_LIMIT_BYTES:
        return replicated_candidates.join(broadcast(query_blocks), "query_block")
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = math.ceil(4 * num_partitions / num_query_blocks)
    query_blocks = query_blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return replicated_candidates.withColumn("lane", col("block") % num_salts).join(
        query_blocks, ["query_block", "lane"]
    )


def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """Yield the list columns of each row in a task's batches, keyed by column name."""
    for batch in batches:
        list_columns = [
            field.name for field in batch.schema if pa.types.is_list(field.type)
        ]
        for row in range(len(batch)):
            yield {name: batch[name][row].values for name in list_columns}


def to_matrix(members: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack the members' vectors as matrix rows, truncated or zero-padded to the same width."""
    values, offsets = flatten_lists(members.field("vector"))
    lengths = np.diff(offsets)
    has_value = np.arange(max(lengths.max(), width or 0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, values.type.to_pandas_dtype())
    matrix[has_value] = values.to_numpy()
    return matrix[:, :width]


def rank_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows by `score` per `query_id`, breaking ties by the smaller `vec_id`."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scored_pairs.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
