"""A frequent-pattern tree (Han et al., "Mining Frequent Patterns without Candidate Generation").

Rows with a common prefix share a path, and each node counts the rows that pass through it.
Pairwise item computations can then run once per node-ancestor pair instead of once per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_ROOT_NODE = -1


class PatternTree:
    """An FP-tree whose items are equal-length integer tuples. Node ids start at 0."""

    def __init__(self):
        self._nodes: dict[tuple[int, ...], int] = {}
        self._weights: list[int] = []

    def __len__(self) -> int:
        return len(self._weights)

    def insert(self, row: Iterable[tuple[int, ...]], count: int) -> None:
        """Insert a row that occurs ``count`` times. All rows must use the same item order."""
        node = _ROOT_NODE
        for item in row:
            node = self._nodes.setdefault((node, *item), len(self._weights))
            if node == len(self._weights):
                self._weights.append(0)
            self._weights[node] += count

    def ancestor_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all ancestor-node pairs, batched by their distance in the tree.

        Each batch holds the ancestors' items, the nodes' items and their co-occurrence counts.
        """
        if not self._weights:
            return
        keys = np.array(list(self._nodes))
        weights = np.array(self._weights)
        parents, items = keys[:, 0], keys[:, 1:]
        nodes = ancestors = np.arange(len(weights))
        while (has_parent := parents[ancestors] != _ROOT_NODE).any():
            nodes = nodes[has_parent]
            ancestors = parents[ancestors[has_parent]]
            yield items[ancestors], items[nodes], weights[nodes]
