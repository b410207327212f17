"""Forests of BK-trees over 64-bit values, built and searched breadth-first.

Every value is a node. Each edge is keyed by the Hamming distance from the parent to every node in the child's
subtree. By the triangle inequality, a query at distance ``d`` from a node can only have matches within ``radius``
in the subtrees with edge keys from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

import numpy as np

from waybill.llm.arrays import expand_group_indices

# Each node stores its parent edge, encoded as parent * _EDGE_KEYS + distance. Roots store _NO_EDGE.
_EDGE_KEYS = 65
_NO_EDGE = -1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each value into its root's tree, in order, and return each node's encoded parent edge."""
    edges = np.full(len(values), _NO_EDGE)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _EDGE_KEYS + hamming_distance(
            values[pending], values[parents]
        )
        new_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = new_edges
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return edges


class BKForest:
    """A search index over the BK-trees produced by ``build_trees``."""

    def __init__(self, values: np.ndarray, edges: np.ndarray) -> None:
        self.values = values
        self._children = np.argsort(edges)
        self._edges = edges[self._children]

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree and return the query and node indices of pairs within Hamming distance ``radius``."""
        query_idx = np.arange(len(queries))
        node_idx = roots
        matches = [np.zeros((2, 0), np.int64)]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.values[node_idx])
            matches.append(
                np.stack([query_idx[distance <= radius], node_idx[distance <= radius]])
            )
            low = np.searchsorted(
                self._edges, node_idx * _EDGE_KEYS + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                self._edges,
                node_idx * _EDGE_KEYS + np.minimum(distance + radius + 1, _EDGE_KEYS),
            )
            frontier_idx, child_offset = expand_group_indices(high - low)
            query_idx = query_idx[frontier_idx]
            node_idx = self._children[low[frontier_idx] + child_offset]
        return tuple(np.concatenate(matches, axis=1))


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the connected components of each node pair using union-find.

    Both ``labels`` and the result map every node to the smallest node index in its component.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
