"""Random-projection forests with best-first search, vectorized over a batch of queries.

Every split is at the median, so the trees are complete and are stored in arrays in binary heap
layout: the root is node 1, and node n has the children 2n and 2n + 1.
"""

import math
from typing import NamedTuple

import numpy as np


class ProjectionForest(NamedTuple):
    """Hyperplane `normals` and `offsets` per tree and inner node, and row indices in `leaves`."""

    normals: np.ndarray
    offsets: np.ndarray
    leaves: np.ndarray


def build_forest(
    vectors: np.ndarray, num_trees: int, leaf_size: int, seed: list[int]
) -> ProjectionForest:
    """Build a maximum inner product search index. Leaves hold row indices, a few repeated as padding.

    An extra dimension gives all vectors the same norm, which reduces maximum inner product search
    to nearest-neighbour search (Bachrach et al., RecSys 2014).
    """
    points = vectors / np.abs(vectors).max()
    sq_norms = np.square(points).sum(axis=1)
    points = np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )
    points = points.astype(np.float32)

    rng = np.random.default_rng(seed)
    depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
    padded_size = math.ceil(len(points) / 2**depth) * 2**depth
    normals = np.zeros((num_trees, 2**depth, points.shape[1]), np.float32)
    offsets = np.zeros((num_trees, 2**depth), np.float32)
    leaves = np.empty((num_trees, padded_size), np.int32)
    for tree in range(num_trees):
        order = np.resize(rng.permutation(len(points)), padded_size)
        for num_nodes in (2**level for level in range(depth)):
            order = order.reshape(num_nodes, -1)
            node_points = points[order]
            half = order.shape[1] // 2
            # A random linear combination of the centred points favours high-variance directions.
            weights = rng.standard_normal((num_nodes, 1, order.shape[1]), np.float32)
            normal = ((weights - weights.mean(axis=2, keepdims=True)) @ node_points)[
                :, 0
            ]
            normal /= np.linalg.norm(normal, axis=1, keepdims=True) + 1e-30
            projections = (node_points @ normal[:, :, None])[:, :, 0]
            by_projection = np.argsort(projections, axis=1)
            median_pair = np.take_along_axis(
                projections, by_projection[:, half - 1 : half + 1], axis=1
            )
            normals[tree, num_nodes : 2 * num_nodes] = normal
            offsets[tree, num_nodes : 2 * num_nodes] = median_pair.mean(axis=1)
            order = np.take_along_axis(order, by_projection, axis=1)
        leaves[tree] = order.ravel()
    return ProjectionForest(
        normals[:, :, :-1], offsets, leaves.reshape(num_trees, 2**depth, -1)
    )


def find_leaf_candidates(
    forest: ProjectionForest, queries: np.ndarray, visits: int
) -> np.ndarray:
    """Return the row indices in each query's `visits` lowest-cost leaves across all trees.

    Each query has one priority queue for the whole forest, initialized with the roots. A visit pops
    the lowest-cost node, descends to a leaf on the query's side of each split, and pushes every far
    child. A node's cost is the sum of squared distances to the hyperplanes crossed to reach it.
    """
    num_trees, num_leaves, _ = forest.leaves.shape
    queries = queries / (
        np.abs(queries).max(axis=1, keepdims=True) + np.finfo(float).tiny
    )
    queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )
    normals = forest.normals.reshape(num_trees * num_leaves, -1)
    offsets = forest.offsets.ravel()
    visits = min(visits, num_trees * num_leaves)

    queue_capacity = num_trees + visits * num_leaves.bit_length()
    costs = np.full((len(queries), queue_capacity), np.inf, np.float32)
    queue = np.zeros((len(queries), queue_capacity), np.int32)
    costs[:, :num_trees], queue[:, :num_trees] = (
        0,
        2 * num_leaves * np.arange(num_trees) + 1,
    )
    queue_ends = np.full(len(queries), num_trees)
    query_idx = np.arange(len(queries))
    candidates = []
    for _ in range(visits):
        best_idx = costs[:, : queue_ends.max()].argmin(axis=1)
        cost, (tree, node) = costs[query_idx, best_idx], np.divmod(
            queue[query_idx, best_idx], 2 * num_leaves
        )
        costs[query_idx, best_idx] = np.inf
        while len(active := np.flatnonzero(node < num_leaves)):
            plane = tree[active] * num_leaves + node[active]
            margin = (
                np.einsum("ij,ij->i", queries[active], normals[plane]) - offsets[plane]
            )
            node[active] = 2 * node[active] + (margin > 0)
            costs[active, queue_ends[active]] = cost[active] + margin**2
            queue[active, queue_ends[active]] = 2 * num_leaves * tree[active] + (
                node[active] ^ 1
            )
            queue_ends[active] += 1
        candidates.append(forest.leaves[tree, node - num_leaves])
    return np.concatenate(candidates, axis=1)
