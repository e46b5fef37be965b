"""Learned vector space partitioning based on the k-nearest-neighbour graph of a sample.

The graph is split into balanced partitions with few cut edges, and a linear classifier is trained
to generalise the assignment to any vector (Dong et al., "Learning Space Partitions for Nearest
Neighbor Search", 2020). Oversized partitions are split recursively with further classifiers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

from duebook.llm.learning import Adam, softmax

_GRAPH_DEGREE = 10
_ROWS_PER_STEP = 256
_POWER_ITERATIONS = 30
_REFINEMENT_PASSES = 8
_TRAINING_STEPS = 400


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, including itself."""
    k = min(_GRAPH_DEGREE + 1, len(points))
    blocks = (
        points[start : start + _ROWS_PER_STEP]
        for start in range(0, len(points), _ROWS_PER_STEP)
    )
    return np.vstack(
        [np.argpartition(block @ points.T, -k)[:, -k:].copy() for block in blocks]
    )


def _spectral_bisect(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph along each subgraph's approximate Fiedler vector."""
    num_nodes = len(graph)
    if num_partitions == 1:
        return np.zeros(num_nodes, np.int64)
    sources = np.repeat(np.arange(num_nodes), graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.append(sources, targets), np.append(targets, sources)
    degrees = np.bincount(sources)
    fiedler = rng.normal(size=num_nodes)
    for _ in range(_POWER_ITERATIONS):
        fiedler = np.bincount(sources, fiedler[targets]) / degrees
        fiedler = (fiedler - fiedler.mean()) / (fiedler.std() or 1.0)
    left_partitions = num_partitions // 2
    halves = np.split(
        np.argsort(fiedler), [num_nodes * left_partitions // num_partitions]
    )
    labels = np.zeros(num_nodes, np.int64)
    for half, half_partitions, label_offset in zip(
        halves,
        (left_partitions, num_partitions - left_partitions),
        (0, left_partitions),
    ):
        local_ids = np.full(num_nodes, -1)
        local_ids[half] = np.arange(len(half))
        subgraph = np.where(
            local_ids[graph[half]] < 0, local_ids[half, None], local_ids[graph[half]]
        )
        labels[half] = label_offset + _spectral_bisect(subgraph, half_partitions, rng)
    return labels


def _count_partition_edges(
    graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count the edges, in either direction, between each node and each partition."""
    edge_counts = np.zeros((len(graph), num_partitions), np.float32)
    np.add.at(edge_counts, (np.arange(len(graph))[:, None], labels[graph]), 1)
    np.add.at(edge_counts, (graph, labels[:, None]), 1)
    return edge_counts


def partition_graph(
    graph: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
    max_imbalance: float = 0.1,
) -> np.ndarray:
    """Assign nodes to partitions with few cut edges and sizes balanced within ``max_imbalance``."""
    labels = _spectral_bisect(graph, num_partitions, rng)
    sizes = np.bincount(labels, minlength=num_partitions)
    target_size = len(graph) / num_partitions
    for _ in range(_REFINEMENT_PASSES):
        edge_counts = _count_partition_edges(graph, labels, num_partitions)
        gains = edge_counts.max(axis=1) - edge_counts[np.arange(len(graph)), labels]
        best_labels = edge_counts.argmax(1)
        for node in np.argsort(-gains)[: np.count_nonzero(gains)]:
            old, new = labels[node], best_labels[node]
            if sizes[old] - 1 >= target_size * (1 - max_imbalance) and sizes[
                new
            ] + 1 <= target_size * (1 + max_imbalance):
                sizes[old] -= 1
                sizes[new] += 1
                labels[node] = new
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier from unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, points: np.ndarray) -> np.ndarray:
        return points @ self.weights + self.bias


@dataclass(frozen=True)
class RouterTree:
    """A tree of routers whose outputs each point to a partition or a child router.

    ``targets[i]`` has one entry per output of ``routers[i]``: a partition id, or the negated index
    of a child router. The first router is the root. An empty tree has a single partition.
    """

    routers: tuple[Router, ...] = ()
    targets: tuple[np.ndarray, ...] = ()
    partitions: int = 1

    def split(self, routers: Mapping[int, Router]) -> RouterTree:
        """Split each given partition with its router. The first child reuses the parent's id."""
        new_ids = count(self.partitions)
        parents = sorted(routers)
        target_map = np.arange(self.partitions)
        target_map[parents] = -np.arange(len(parents)) - len(self.routers)
        targets = [
            np.where(old_targets < 0, old_targets, target_map[old_targets.clip(0)])
            for old_targets in self.targets
        ]
        targets += [
            np.array([parent, *(next(new_ids) for _ in routers[parent].bias[1:])])
            for parent in parents
        ]
        return RouterTree(
            (*self.routers, *map(routers.get, parents)), tuple(targets), next(new_ids)
        )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a partition by greedily following the most probable output."""
        assignments = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))] if self.routers else []
        while stack:
            router_idx, rows = stack.pop()
            outputs = self.routers[router_idx].logits(points[rows]).argmax(axis=1)
            assignments[rows] = targets = self.targets[router_idx][outputs]
            stack += (
                (-target, rows[targets == target])
                for target in np.unique(targets[targets < 0])
            )
        return assignments

    def ranking(self, point: np.ndarray) -> Iterator[int]:
        """Yield all partitions in descending order of probability, evaluating routers lazily."""
        if not self.routers:
            yield 0
        heap = self._choices(0, point, 0.0) if self.routers else []
        while heap:
            neg_log_prob, target = heappop(heap)
            if target >= 0:
                yield target
            else:
                for child in self._choices(-target, point, neg_log_prob):
                    heappush(heap, child)

    def _choices(
        self, router_idx: int, point: np.ndarray, neg_log_prob: float
    ) -> list[tuple[float, int]]:
        logits = self.routers[router_idx].logits(point)
        child_neg_log_probs = neg_log_prob + np.logaddexp.reduce(logits) - logits
        return sorted(
            zip(
                child_neg_log_probs.tolist(),
                self.targets[router_idx].tolist(),
                strict=True,
            )
        )


def fit_router(points: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router to predict the distribution of a point's neighbours over graph partitions."""
    rng = np.random.default_rng(seed)
    points = points.astype(np.float32)
    graph = build_knn_graph(points)
    edge_counts = _count_partition_edges(
        graph, partition_graph(graph, num_partitions, rng), num_partitions
    )
    soft_labels = edge_counts / edge_counts.sum(axis=1, keepdims=True)
    router = Router(
        np.zeros((points.shape[1], num_partitions), np.float32),
        np.zeros(num_partitions, np.float32),
    )
    weights_optimizer = Adam([router.weights])
    bias_optimizer = Adam([router.bias])
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_ROWS_PER_STEP)
        logit_grads = (
            softmax(router.logits(points[batch])) - soft_labels[batch]
        ) / _ROWS_PER_STEP
        lr_scale = 1 - step / _TRAINING_STEPS
        weights_optimizer.step([points[batch].T @ logit_grads], 0.3 * lr_scale)
        bias_optimizer.step([logit_grads.sum(axis=0)], 0.03 * lr_scale)
    return router
