"""Approximate nearest neighbour search by inner product, using random-projection forests.

Vectors are randomly partitioned into shards of bounded size, and one forest is built per shard.
Each query searches every forest, the candidates are reranked exactly, and the per-shard top-k
results are merged. Search effort per shard is fixed, so recall does not drop as the table grows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, exists

from shelfcast.llm.projection_trees import (
    ProjectionForest,
    build_forest,
    find_leaf_candidates,
)
from shelfcast.llm.runtime import stage_to_parquet
from shelfcast.llm.vector_blocks import (
    QUERY_BLOCK_SIZE,
    count_blocks,
    iter_tiles,
    filter_finite_vectors,
    group_into_blocks,
    to_matrix,
    deduplicate_by_id,
    cross_join_blocks,
    rank_top_k,
)

VECTORS_PER_SHARD = 8192
NUM_TREES = 64
LEAF_SIZE = 32
SEARCH_EFFORT = 5120

_QUERY_BATCH_SIZE = 512
_FOREST_SCHEMA = (
    "shape array<int>, normals array<float>, offsets array<float>, leaves array<int>"
)


def build_index(
    vectors: DataFrame,
    trees: int = NUM_TREES,
    leaf_size: int = LEAF_SIZE,
    shard_vectors: int = VECTORS_PER_SHARD,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid vectors. The result has one row per shard and can be saved as Parquet.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null
    or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated on id and vector,
    and other columns are ignored. The index is deterministic for a given input and seed.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)

    @arrow_udf(_FOREST_SCHEMA)
    def build_shard_forests(shard_ids: pa.Array, shards: pa.Array) -> pa.Array:
        forests = [
            build_forest(to_matrix(members.values), trees, leaf_size, [seed, shard_id])
            for shard_id, members in zip(shard_ids.to_pylist(), shards, strict=True)
        ]
        shapes = pa.array(
            [forest.leaves.shape for forest in forests], pa.list_(pa.int32())
        )
        columns = (
            pa.array([array.ravel() for array in field_arrays])
            for field_arrays in zip(*forests, strict=True)
        )
        return pa.StructArray.from_arrays(
            [shapes, *columns], ["shape", *ProjectionForest._fields]
        )

    shards_df = group_into_blocks(valid_df, count_blocks(valid_df, shard_vectors))
    index_df = shards_df.withColumn("forest", build_shard_forests("block", "members"))
    return stage_to_parquet(index_df.select("block", "members", "forest.*"), "forests")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    effort: int = SEARCH_EFFORT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id`, `score`.

    The score is the inner product of the original vectors, summed sequentially in double precision.
    Ties are broken by the smaller id. In each shard, a query visits leaves until it has scanned
    `effort` entries; higher effort improves recall. Self-matches (same id as the query) are
    excluded. Queries are filtered as in `build_index` and deduplicated by id, keeping the smallest
    vector. The result is empty if the index or the query set is empty.
    """
    queries = stage_to_parquet(
        deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col)), "queries"
    )
    candidates_df = cross_join_blocks(
        queries, count_blocks(queries, QUERY_BLOCK_SIZE), index
    ).mapInArrow(
        partial(_search_shards, k, effort), "query_id long, vec_id long, score double"
    )
    return rank_top_k(candidates_df, k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return filter_finite_vectors(df, id_col, vector_col).filter(
        exists("vector", lambda x: x != 0)
    )


def _search_shards(
    k: int, effort: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_tiles(batches):
        ids = tile["members"].field("id").to_numpy()
        vectors = to_matrix(tile["members"])
        forest_shape = tile["shape"].to_pylist()[:2]
        forest = ProjectionForest(
            *(
                tile[name].to_numpy().reshape(*forest_shape, -1)
                for name in ProjectionForest._fields
            )
        )
        leaves_to_visit = math.ceil(effort / forest.leaves.shape[2])
        # Duplicate vectors may land in different leaves, so a hit on one counts as a hit on all.
        _, duplicate_group = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        for start in range(0, len(tile["queries"]), _QUERY_BATCH_SIZE):
            query_batch = tile["queries"][start : start + _QUERY_BATCH_SIZE]
            query_ids = query_batch.field("id").to_numpy()
            queries = to_matrix(query_batch, vectors.shape[1])
            top_k = []
            for query_idx, members in enumerate(
                find_leaf_candidates(forest, queries, leaves_to_visit)
            ):
                is_hit = np.zeros(len(ids), bool)
                is_hit[duplicate_group[members]] = True
                candidates = np.flatnonzero(
                    is_hit[duplicate_group] & (ids != query_ids[query_idx])
                )
                top_k.append(_rerank(queries[query_idx], vectors, candidates, k))
            query_idx = np.repeat(
                np.arange(len(top_k)), [len(neighbours) for neighbours in top_k]
            )
            vector_idx = np.concatenate(top_k)
            scores = np.cumsum(queries[query_idx] * vectors[vector_idx], axis=1)[:, -1]
            pairs = {"query_id": query_ids[query_idx], "vec_id": ids[vector_idx]}
            yield pa.record_batch(pairs | {"score": scores})


def _rerank(
    query: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` candidates by exact inner product, breaking ties by input order."""
    if len(candidates) <= k:
        return candidates
    neg_scores = -np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
    top_idx = np.flatnonzero(neg_scores <= np.partition(neg_scores, k - 1)[k - 1])
    return candidates[top_idx[np.argsort(neg_scores[top_idx], kind="stable")[:k]]]
