"""BK-trees over 64-bit fingerprints, stored in flat arrays to build and search many trees at once.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a probe at
distance ``d`` from a node can only match in subtrees keyed ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Larger than any distance plus any radius, so edge key ranges of different nodes never overlap.
_KEYS_PER_NODE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each node under its root, level by level, and return the parent indices.

    A root is its own parent.
    """
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(nodes)))
    while len(pending):
        parent_indices = parents[pending]
        edge_keys = parent_indices * _KEYS_PER_NODE + hamming_distance(
            nodes[pending], nodes[parent_indices]
        )
        _, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child_indices = pending[first_indices][edge_indices]
        has_collision = child_indices != pending
        pending = pending[has_collision]
        parents[pending] = child_indices[has_collision]
    return parents


class BKForest:
    """A searchable collection of BK-trees, with edges sorted by parent and distance."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray):
        children = np.flatnonzero(parents != np.arange(len(nodes)))
        parent_indices = parents[children]
        edge_keys = parent_indices * _KEYS_PER_NODE + hamming_distance(
            nodes[children], nodes[parent_indices]
        )
        order = np.argsort(edge_keys)
        self.nodes = nodes
        self.edge_keys = edge_keys[order]
        self.children = children[order]

    def visits(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse breadth-first, yielding (probes, candidate fingerprints, distances) per level."""
        frontier = roots.astype(np.int64)
        while len(frontier):
            candidates = self.nodes[frontier]
            distances = hamming_distance(probes, candidates)
            yield probes, candidates, distances
            center_keys = frontier * _KEYS_PER_NODE + distances
            starts = np.searchsorted(self.edge_keys, center_keys - radius)
            counts = (
                np.searchsorted(self.edge_keys, center_keys + radius, side="right")
                - starts
            )
            edge_indices = np.repeat(
                starts - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            probes = np.repeat(probes, counts)
            frontier = self.children[edge_indices]

    def matches(self, probes: np.ndarray, roots: np.ndarray, radius: int) -> np.ndarray:
        """Return a 2 x N array pairing probes with smaller fingerprints within ``radius``.

        Each probe is searched only in its own tree.
        """
        pairs = [np.empty((2, 0), np.int64)]
        for active_probes, candidates, distances in self.visits(probes, roots, radius):
            is_match = (distances <= radius) & (candidates < active_probes)
            pairs.append(np.stack([active_probes[is_match], candidates[is_match]]))
        return np.hstack(pairs)
