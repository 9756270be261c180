"""Exact top-k search by integer inner product, using distributed histogram selection.

The full set of scores is never sorted or materialised. Each pass scores all pairs block by block
and aggregates one histogram per query over the range known to contain its kth score. The bin
containing that score becomes the next pass's range, until the range is a single value. A final
pass selects the scores above that threshold and breaks ties at the threshold by smallest id.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    sqrt,
    transform,
)

from shelfcast.llm.runtime import stage_to_parquet
from shelfcast.llm.vector_blocks import (
    QUERY_BLOCK_SIZE,
    iter_tiles,
    filter_finite_vectors,
    group_into_blocks,
    to_matrix,
    deduplicate_by_id,
    cross_join_blocks,
    rank_top_k,
)

QUANTISATION_SCALE = 256
CANDIDATE_BLOCK_SIZE = 4096
HISTOGRAM_BIN_BITS = 10

_QUERY_BATCH_SIZE = 64
_DOUBLE_PRECISION_BITS = 53
_MAX_SCORE_BITS = 62


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = QUANTISATION_SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    Each component x is quantised to floor(scale * x). Ties are broken by the smaller id.

    - Self-matches (candidates with the query's id) are excluded.
    - Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
      vectors, including empty ones, are zero-padded.
    - Rows are deduplicated by id and vector. If queries share an id, the smallest vector is used.
    - Other columns are ignored. If either input is empty, the result is empty.

    Raises `ValueError` if the scores might not fit in 62 bits.
    """

    def quantise(df: DataFrame) -> DataFrame:
        quantised = transform("vector", lambda x: floor(x * scale))
        return filter_finite_vectors(df, id_col, vector_col).withColumn(
            "vector", quantised
        )

    queries = stage_to_parquet(deduplicate_by_id(quantise(queries)), "queries")
    candidates = quantise(candidates)
    num_query_blocks, max_query_norm = _get_block_count_and_max_norm(
        queries, min(QUERY_BLOCK_SIZE, block_size)
    )
    num_candidate_blocks, max_candidate_norm = _get_block_count_and_max_norm(
        candidates, block_size
    )
    # By the Cauchy-Schwarz inequality, every score fits in a signed integer of this many bits.
    range_bits = int(1.001 * max_query_norm * max_candidate_norm + 1).bit_length() + 1
    if range_bits > _MAX_SCORE_BITS:
        raise ValueError(f"Scores could need {range_bits} bits; choose a smaller scale")
    candidate_blocks = stage_to_parquet(
        group_into_blocks(candidates, num_candidate_blocks), "vector-blocks"
    )

    score_tiles = partial(
        _score_tiles, np.float64 if range_bits <= _DOUBLE_PRECISION_BITS else np.int64
    )
    ranges = queries.select(
        "id", lit(-(2 ** (range_bits - 1))).alias("low"), lit(k).alias("wanted")
    )
    while range_bits:
        bin_bits = min(range_bits, HISTOGRAM_BIN_BITS)
        range_bits -= bin_bits
        compute_histograms = partial(
            _compute_score_histograms, score_tiles, 2**bin_bits, range_bits
        )
        block_pairs = cross_join_blocks(
            queries.join(ranges, "id"), num_query_blocks, candidate_blocks
        )
        ranges = _find_kth_score_bin(
            block_pairs.mapInArrow(
                compute_histograms, "id long, low long, wanted long, n long"
            )
        )
    top_scores = cross_join_blocks(
        queries.join(ranges, "id"), num_query_blocks, candidate_blocks
    ).mapInArrow(
        partial(_select_top_k_scores, score_tiles),
        "query_id long, vec_id long, score long",
    )
    return rank_top_k(top_scores, k)


def _get_block_count_and_max_norm(
    vectors: DataFrame, block_size: int
) -> tuple[int, float]:
    """Return the number of blocks needed to hold the vectors, and their maximum L2 norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    row_count, max_norm = vectors.agg(count("*"), F.max(sqrt(squared_norm))).first()
    return max(1, math.ceil(row_count / block_size)), max_norm or 0.0


def _find_kth_score_bin(histograms: DataFrame) -> DataFrame:
    """Find the bin containing each query's kth score.

    Returns the bin's lower bound (`low`) and the number of results to take from it (`wanted`).
    """
    bins = histograms.groupBy("id", "low", "wanted").agg(F.sum("n").alias("n"))
    count_above = F.sum("n").over(Window.partitionBy("id").orderBy(desc("low"))) - col(
        "n"
    )
    top_k_bins = bins.withColumn("wanted", col("wanted") - count_above).filter(
        "wanted > 0"
    )
    return top_k_bins.groupBy("id").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )


def _score_tiles(number_type: type, batches: Iterator[pa.RecordBatch]):
    """Yield the query fields, candidate ids and scores relative to `low` for each query batch."""
    for tile in iter_tiles(batches):
        candidate_ids = tile["members"].field("id").to_numpy()
        candidates = to_matrix(tile["members"]).astype(number_type)
        for start in range(0, len(tile["queries"]), _QUERY_BATCH_SIZE):
            query_batch = tile["queries"][start : start + _QUERY_BATCH_SIZE]
            query_fields = {
                name: query_batch.field(name).to_numpy()
                for name in ("id", "low", "wanted")
            }
            scores = (
                to_matrix(query_batch, candidates.shape[1]).astype(number_type)
                @ candidates.T
            )
            relative_scores = scores.astype(np.int64) - query_fields["low"][:, None]
            relative_scores[query_fields["id"][:, None] == candidate_ids] = -1
            yield query_fields, candidate_ids, relative_scores


def _compute_score_histograms(
    scored, bins: int, width_bits: int, batches
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's counts per query and bin, pruning bins below the tile's local kth score."""
    for query_fields, _, relative_scores in scored(batches):
        # Out-of-range scores go to an underflow bin and an overflow bin.
        bin_indices = (relative_scores >> width_bits).clip(-1, bins) + 1
        bin_indices += (bins + 2) * np.arange(len(bin_indices))[:, None]
        counts = np.bincount(
            bin_indices.ravel(), minlength=(bins + 2) * len(bin_indices)
        )
        counts = counts.reshape(len(bin_indices), -1)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, column = np.nonzero(
            (counts > 0) & (count_above < query_fields["wanted"][:, None])
        )
        yield pa.record_batch(
            {
                "id": query_fields["id"][row],
                "low": query_fields["low"][row] + (column << width_bits),
                "wanted": query_fields["wanted"][row].astype(np.int64),
                "n": counts[row, column],
            }
        )


def _select_top_k_scores(scored, batches) -> Iterator[pa.RecordBatch]:
    """Yield each tile's scores above the query's kth score, plus up to `wanted` ties with it."""
    for query_fields, candidate_ids, relative_scores in scored(batches):
        row, column = np.nonzero(relative_scores >= 0)
        is_tie = relative_scores[row, column] == 0
        tie_rank = np.cumsum(is_tie) - is_tie
        tie_rank -= tie_rank[np.searchsorted(row, row)]
        is_selected = ~is_tie | (tie_rank < query_fields["wanted"][row])
        row = row[is_selected]
        column = column[is_selected]
        score = relative_scores[row, column] + query_fields["low"][row]
        yield pa.record_batch(
            {
                "query_id": query_fields["id"][row],
                "vec_id": candidate_ids[column],
                "score": score,
            }
        )
