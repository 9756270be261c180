"""Tests that exact search matches brute force and approximate search reaches 90% recall."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import approximate_search, jobs, jobs_sql, vector_blocks
from shelfcast.llm.approximate_search import build_index, search_index
from shelfcast.llm.exact_search import exact_top_k
from shelfcast.llm.projection_trees import build_forest, find_leaf_candidates
from tests.llm.corpus import table
from tests.support import assert_same_rows, to_records, read_table_rows, values

SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (0, [1.0, 2.0]),
    (1, [1.0]),
    (2, [1.0, 0.0, 9.0]),
    (2, [1.0, 0.0, 9.0]),
    (3, [-1.0, -1.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [9.0, None]),
    (8, [9.0, math.nan]),
    (9, [9.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, matrix):
    return table(spark, SCHEMA, enumerate(np.asarray(matrix, float).tolist())).coalesce(
        3
    )


def collect_ranking(result_df):
    return values(
        result_df, "query_id", "rank", "vec_id", "score", by=["query_id", "rank"]
    )


def brute_force_top_k(matrix, step, k):
    for query_id in range(0, len(matrix), step):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def recall(actual, expected) -> float:
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return sum(
        (query_id, vec_id) in expected_pairs for query_id, _, vec_id, _ in actual
    ) / len(expected_pairs)


def make_edge_case_df(spark):
    rows = [(*row, "x", "y", "z") for row in EDGE_CASE_VECTORS]
    return table(
        spark, f"{SCHEMA}, id string, vector string, score string", rows
    ).coalesce(2)


@pytest.mark.parametrize("broadcast_limit", [vector_blocks.BROADCAST_LIMIT_BYTES, 0])
def test_exact_search_breaks_ties_across_blocks(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(vector_blocks, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    matrix = np.random.default_rng(0).integers(-2, 3, (300, 4)) / 3
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, matrix)
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, block_size=32
    )
    assert collect_ranking(result_df) == list(
        brute_force_top_k(np.floor(256 * matrix).astype(int), 4, 7)
    )


def test_exact_search_stays_exact_beyond_double_precision(spark):
    quantised = 2**29 + np.random.default_rng(1).integers(0, 4, (12, 2))
    vectors_df = make_vectors_df(spark, quantised / 256)
    assert collect_ranking(exact_top_k(vectors_df, vectors_df, 3)) == list(
        brute_force_top_k(quantised, 1, 3)
    )
    with pytest.raises(ValueError, match="smaller scale"):
        exact_top_k(vectors_df, vectors_df, 3, scale=2.0**20)


def test_exact_search_handles_edge_case_rows_and_empty_input(spark):
    vectors_df = make_edge_case_df(spark)
    actual = collect_ranking(
        exact_top_k(vectors_df.filter("vec_id IN (0, 6, 8)"), vectors_df, 9, scale=1)
    )
    assert actual == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 4, 0),
        (0, 4, 5, 0),
        (0, 5, 3, -3),
    ]
    empty_df = make_vectors_df(spark, [])
    assert to_records(exact_top_k(empty_df, vectors_df, 3)) == []
    assert to_records(exact_top_k(vectors_df, empty_df, 3)) == []


def test_exact_job_matches_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/embeddings.parquet").create_view("embeddings")
        expected = pa.table(conn.sql(jobs_sql.EXACT_NEIGHBOURS))
    assert_same_rows(jobs.exact_neighbours(spark, small_data), expected)


def test_forest_search_visits_every_leaf_exactly_once():
    points = np.random.default_rng(2).normal(size=(64, 5))
    candidates = find_leaf_candidates(
        build_forest(points, 3, 8, [0]), points[:2], visits=1000
    )
    assert np.sort(candidates).tolist() == [np.repeat(np.arange(64), 3).tolist()] * 2


@pytest.mark.parametrize("length_spread", [0.0, 0.5])
def test_recall_on_full_shard_of_random_vectors(spark, length_spread):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(approximate_search.VECTORS_PER_SHARD, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix *= rng.lognormal(0, length_spread, (len(matrix), 1))
    vectors_df = make_vectors_df(spark, matrix)
    actual = collect_ranking(
        search_index(build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 20)
    )
    assert recall(actual, brute_force_top_k(matrix, 50, 20)) >= 0.9


def test_saved_multi_shard_index_returns_duplicates_with_lowest_ids(spark, tmp_path):
    matrix = np.random.default_rng(4).normal(size=(900, 8))
    matrix[::3] = 5.0
    vectors_df = make_vectors_df(spark, matrix)
    build_index(vectors_df, trees=4, shard_vectors=200).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    actual = collect_ranking(
        search_index(index_df, vectors_df.filter("vec_id = 6"), 3, effort=30)
    )
    assert actual == [(6, 1, 0, 200.0), (6, 2, 3, 200.0), (6, 3, 9, 200.0)]


def test_approximate_search_handles_edge_case_rows_and_empty_input(spark):
    vectors_df = make_edge_case_df(spark)
    empty_df = make_vectors_df(spark, [])
    index_df = build_index(vectors_df)
    actual = collect_ranking(
        search_index(index_df, vectors_df.filter("vec_id IN (0, 4, 6, 8)"), 9)
    )
    assert actual == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -3.0)]
    assert to_records(search_index(index_df, empty_df, 3)) == []
    assert to_records(search_index(build_index(empty_df), vectors_df, 3)) == []


def test_approximate_job_returns_exact_scores(spark, small_data):
    matrix = np.array(
        [row["embedding"] for row in read_table_rows(small_data, "embeddings")]
    )
    actual = collect_ranking(jobs.approximate_neighbours(spark, small_data))
    assert recall(actual, brute_force_top_k(matrix, 20, 20)) >= 0.9
    assert all(
        score == np.cumsum(matrix[q] * matrix[vec_id])[-1]
        for q, _, vec_id, score in actual
    )
