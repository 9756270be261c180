"""Distributed connected components for graphs too large to fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from shelfcast.llm.runtime import stage_to_parquet
from shelfcast.operators.scaling import look_up


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to `root`, the smallest node in its component.

    Root nodes are omitted from the result. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is
    a star. The steps use partial aggregates and joins, so no task needs all neighbours of a node.
    """
    endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("root"),
    )
    edges = stage_to_parquet(
        input_edges.select(*endpoints).filter("node != root").distinct(), "links"
    )
    while not _has_converged(edges):
        edges = stage_to_parquet(
            _small_star(_large_star(edges)).filter("node != root").distinct(), "links"
        )
    return edges


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints].compress(
            root[endpoints[0]] != root[endpoints[1]], axis=1
        )
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = look_up(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = look_up(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), bool_or("has_root").alias("leaf")
    )
    return degrees.filter("leaf AND n > 1").count() == 0
