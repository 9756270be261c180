"""BK-trees over 64-bit fingerprints, built and searched one level at a time in NumPy.

Node i stores fingerprint i, and node 0 is the root. A node has at most one child per Hamming
distance, and every fingerprint in that child's subtree is at the same distance from the node.
"""

import numpy as np

NUM_DISTANCES = 65


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Return each non-root node's incoming edge, encoded as parent * NUM_DISTANCES + distance."""
    edges = np.zeros(len(fingerprints), np.int64)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        pending_edges = parents * NUM_DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        new_edges, first_idx, inverse_idx = np.unique(
            pending_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = new_edges
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return edges[1:]


def search_tree(
    fingerprints: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all pairs within Hamming distance `radius`.

    By the triangle inequality, a query at distance d from a node only needs to follow the edges
    from d - radius to d + radius.
    """
    children = np.zeros((len(fingerprints), NUM_DISTANCES + 2 * radius), np.int32)
    children[edges // NUM_DISTANCES, edges % NUM_DISTANCES + radius] = np.arange(
        1, len(fingerprints)
    )
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    matches = []
    for query_idx in np.array_split(np.arange(len(queries)), len(queries) // 256 + 1):
        node_idx = np.zeros_like(query_idx)
        while len(query_idx):
            distance = _hamming_distance(queries[query_idx], fingerprints[node_idx])
            matches.append(
                np.stack([query_idx, node_idx]).compress(distance <= radius, axis=1)
            )
            next_nodes = child_windows[node_idx, distance]
            query_idx = query_idx[next_nodes.nonzero()[0]]
            node_idx = next_nodes[next_nodes > 0]
    return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
