"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as a forest in shared flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roomnights.llm.arrays import concat_ranges, mix64

_NUM_DISTANCES = 65

# Maximum number of (query, node) pairs that a search examines at a time.
_MAX_FRONTIER = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per shard. Nodes are sorted by shard, and each shard's first node is its root."""

    shards: np.ndarray
    fingerprints: np.ndarray
    edges: (
        np.ndarray
    )  # sorted edge keys: parent * 65 + Hamming distance from parent to child
    children: np.ndarray  # child node of each edge


def build_forest(shards: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build the trees level by level, with an insertion order determined only by the fingerprint values."""
    order = np.lexsort((mix64(fingerprints.view(np.uint64)), shards))
    shards = shards[order]
    fingerprints = fingerprints[order]
    nodes = np.arange(len(shards))
    parents = np.searchsorted(shards, shards)
    edges, children = [nodes[:0]], [nodes[:0]]
    while (is_pending := nodes != parents).any():
        nodes = nodes[is_pending]
        parents = parents[is_pending]
        edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
            fingerprints[nodes], fingerprints[parents]
        )
        new_edges, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(nodes[first_indices])
        parents = nodes[first_indices][inverse_indices]
    edges = np.concatenate(edges)
    children = np.concatenate(children)
    order = np.argsort(edges)
    return BKForest(shards, fingerprints, edges[order], children[order])


def search_forest(
    forest: BKForest, shards: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) indices for all nodes in each query's shard within Hamming distance ``radius``.

    Every queried shard must exist. By the triangle inequality, a match can only lie below an edge within
    ``radius`` of the query's distance to the parent, so all other edges are pruned.
    """
    stack = [(np.arange(len(shards)), np.searchsorted(forest.shards, shards))]
    while stack:
        queries, nodes = stack.pop()
        distances = _hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        is_match = distances <= radius
        yield queries[is_match], nodes[is_match]
        edge_starts = np.searchsorted(
            forest.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        edge_ends = np.searchsorted(
            forest.edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius + 1, _NUM_DISTANCES),
        )
        queries = np.repeat(queries, edge_ends - edge_starts)
        nodes = forest.children[concat_ranges(edge_starts, edge_ends - edge_starts)]
        for offset in range(0, len(queries), _MAX_FRONTIER):
            stack.append(
                (
                    queries[offset : offset + _MAX_FRONTIER],
                    nodes[offset : offset + _MAX_FRONTIER],
                )
            )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
