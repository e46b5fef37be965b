"""Approximate nearest neighbours by cosine, over learned partitions.

Routers fitted on bounded samples put every vector into one partition, and send a query to its
most probable ones. There the candidates are reranked exactly, a block at a time. How many
partitions a query needs depends on the data, so that is measured against exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from duebook.llm.routing import Router, RouterTree, fit_router
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

_MIN_SAMPLE_ROWS_PER_PARTITION = 32
_CANDIDATES_PER_BLOCK = 4096
_QUERIES_PER_BLOCK = 2048
_QUERIES_PER_STEP = 256
# Matrix products round differently from row to row; everything this close is scored again.
_ROUNDING_MARGIN = 1e-12
# A part that keeps this much of its parent is a crowd of equal vectors, which no router splits.
_DENSE_CANDIDATE_RATIO = 0.9
_ROUTER_SCHEMA = "partition int, weights array<float>, bias array<float>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition int"


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as doubles, each scaled by a power of two so that no square can overflow."""
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    rows = values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = _to_scaled_matrix(vectors)
    return rows / _row_norms(rows)[:, None]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per id, of those that have an id and a direction."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id", lit(seed)), "vec_id").limit(rows)


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates of one block."""
    found: dict[str, list] = {
        "query_id": [],
        "vec_id": [],
        "score": [],
        "partition": [],
    }
    if queries.num_rows and candidates.num_rows:
        asking = _to_scaled_matrix(queries["embedding"])
        rows = _to_scaled_matrix(candidates["embedding"])
        asking_norms = _row_norms(asking)
        norms = _row_norms(rows)
        query_ids = queries["vec_id"].to_numpy()
        ids = candidates["vec_id"].to_numpy()
        width = min(k + 1, len(ids))
        for first in range(0, len(asking), _QUERIES_PER_STEP):
            step = slice(first, first + _QUERIES_PER_STEP)
            cosines = asking[step] @ rows.T / np.outer(asking_norms[step], norms)
            bars = np.partition(cosines, -width)[:, -width, None] - _ROUNDING_MARGIN
            is_close = (cosines >= bars) & (query_ids[step, None] != ids)
            for query, close in enumerate(map(np.flatnonzero, is_close), first):
                scores = (rows[close] * asking[query]).sum(axis=1)
                scores /= norms[close] * asking_norms[query]
                best = np.lexsort((ids[close], -scores))[:k]
                found["query_id"] += [query_ids[query]] * len(best)
                found["vec_id"] += ids[close[best]].tolist()
                found["score"] += scores[best].tolist()
        found["partition"] = [candidates["partition"][0].as_py()] * len(found["score"])
    types = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
    return pa.table(found, pa.schema(zip(found, types)))


def _count_partition_rows(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _count_blocks(rows: DataFrame, rows_per_block: int, name: str) -> DataFrame:
    blocks = F.ceil(count("*") / rows_per_block).cast("int")
    return rows.groupBy("partition").agg(blocks.alias(name))


@dataclass(frozen=True)
class PartitionIndex:
    """``vectors`` has ``vec_id``, ``embedding`` and ``partition``; ``sizes`` counts their rows."""

    vectors: DataFrame
    length: int
    tree: RouterTree
    sizes: np.ndarray

    def _searchable(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(size("embedding") == self.length)

    def visits(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """A row per query and partition to visit. Visits go on until ``k`` others are in reach."""
        tree, sizes = self.tree, self.sizes

        def route_of(point: np.ndarray) -> list[int]:
            route, reached = [], 0
            for partition in tree.ranking(point):
                if len(route) >= probes and reached > k:
                    break
                route.append(partition)
                reached += sizes[partition]
            return route

        @arrow_udf("array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(route_of, _normalize_vectors(vectors)), pa.list_(pa.int32())
            )

        routes = self._searchable(queries).withColumn("route", route("embedding"))
        routes = materialize(routes, "routes")
        return routes.select("vec_id", "embedding", explode("route").alias("partition"))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id``, ``score``, ``partition`` of the ``k`` nearest found.

        A query is never its own neighbour, and ties go to the smaller id. Crowded partitions are
        cut into blocks on both sides, so no task grows with the data. With as many ``probes`` as
        partitions the search is exhaustive.
        """
        visits = self.visits(queries, k, probes)
        columns = _count_blocks(self.vectors, _CANDIDATES_PER_BLOCK, "columns")
        grids = columns.join(
            _count_blocks(visits, _QUERIES_PER_BLOCK, "rows"), "partition"
        )
        grids = materialize(grids, "grids")

        def grid(side: DataFrame, own: str, other: str):
            side = skew_join(side, grids, ["partition"]).selectExpr(
                *side.columns,
                f"pmod(hash(vec_id), {own}s) AS {own}",
                f"explode(sequence(0, {other}s - 1)) AS {other}",
            )
            return side.groupBy("partition", "row", "column")

        scored = (
            grid(visits, "row", "column")
            .cogroup(grid(self.vectors, "column", "row"))
            .applyInArrow(
                lambda asking, candidates: _rerank(asking, candidates, k),
                _RESULT_SCHEMA,
            )
        )
        nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            scored.withColumn("rank", row_number().over(nearest_first))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "partition")
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Recall against exhaustive search with 1, 2, ... probes, on a sample of ``queries``."""
        trial = materialize(
            _sample_vectors(self._searchable(queries), max_queries, seed=-1), "trial"
        )
        exact = self.search(trial, k, len(self.sizes)).select("query_id", "partition")
        homes = exact.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("partition")
        )
        truth = homes.join(trial, "vec_id").toArrow()
        found = np.zeros(len(self.sizes))
        if not truth.num_rows:
            return found + 1
        for point, own in zip(
            _normalize_vectors(truth["embedding"]), truth[1].to_pylist(), strict=True
        ):
            np.add.at(found, np.argsort(list(self.tree.ranking(point)))[own], 1)
        return np.cumsum(found) / found.sum()


def _fit_partition(sample: pa.Table, seed: int) -> pa.Table:
    points = _normalize_vectors(sample.sort_by("vec_id")["embedding"])
    router = fit_router(points, min(sample["parts"][0].as_py(), len(points)), seed)
    fitted = {"weights": [router.weights.ravel()], "bias": [router.bias]}
    return pa.table({"partition": sample["partition"][:1], **fitted})


def _fit_routers(
    index: PartitionIndex, parts: dict[int, int], sample_rows: int, seed: int
) -> dict[int, Router]:
    """For each of these partitions, a router into so many parts. A task fits it on a sample."""
    plan = pa.table(
        {
            "partition": pa.array(list(parts), pa.int32()),
            "parts": list(parts.values()),
            "share": sample_rows / index.sizes[list(parts)],
        }
    )
    draw = pmod(xxhash64("vec_id", lit(seed), lit(len(index.sizes))), 2**53) / 2**53
    # One row per partition, and those are bounded.
    planned = broadcast(index.vectors.sparkSession.createDataFrame(plan))
    fitted = (
        index.vectors.join(planned, "partition")
        .filter(draw < col("share"))
        .groupBy("partition")
        .applyInArrow(lambda sample: _fit_partition(sample, seed), _ROUTER_SCHEMA)
    )
    routers = {}
    for partition, weights, bias in zip(*fitted.toArrow().columns, strict=True):
        matrix = weights.values.to_numpy().reshape(index.length, -1)
        routers[partition.as_py()] = Router(matrix, bias.values.to_numpy())
    return routers


def _select_splits_within_budget(
    wanted: dict[int, int], most_parts: int, most_partitions: int, index: PartitionIndex
) -> dict[int, int]:
    """The splits that fit, those of the largest partitions first."""
    room = most_partitions - len(index.sizes) - len(index.tree.routers)
    parts = {}
    for partition in sorted(wanted, key=wanted.get, reverse=True):
        if (own := min(wanted[partition], most_parts, room)) > 1:
            parts[partition] = own
            room -= own
    return parts


def _assign_partitions(index: PartitionIndex, tree: RouterTree) -> PartitionIndex:
    @arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.homes(_normalize_vectors(vectors)))

    vectors = materialize(
        index.vectors.withColumn("partition", home("embedding")), "vector_index"
    )
    return PartitionIndex(
        vectors, index.length, tree, _count_partition_rows(vectors, tree.partitions)
    )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 8192,
    partition_rows: int = 1024,
    router_bytes: int = 128 * 2**20,
    seed: int = 0,
) -> PartitionIndex:
    """Index every usable row of (``vec_id``, ``embedding``). They must all have one length.

    The first router makes about as many partitions as the square root of the rows. Those with over
    ``partition_rows`` are split again, level by level, for as long as that makes them smaller and
    all routers together fit into ``router_bytes``. Each is fitted on about ``sample_rows`` vectors
    at most. A partition that stays large is searched whole, in blocks.
    """
    usable = materialize(
        _filter_valid_vectors(vectors).withColumn("partition", lit(0)), "vectors"
    )
    length = size("embedding")
    shortest, longest, rows = usable.agg(
        F.min(length), F.max(length), count("*")
    ).first()
    if shortest != longest:
        raise ValueError(
            f"one index cannot hold vectors of {shortest} and of {longest} values"
        )
    tree = RouterTree()
    most_parts = max(sample_rows // _MIN_SAMPLE_ROWS_PER_PARTITION, 2)
    index = PartitionIndex(usable, longest or 0, tree, np.array([rows]))
    wanted = {0: isqrt(rows)} if rows >= 4 else {}
    while parts := _select_splits_within_budget(
        wanted, most_parts, router_bytes // (4 * index.length + 4), index
    ):
        before, routers = index, _fit_routers(index, parts, sample_rows, seed)
        index = _assign_partitions(index, index.tree.split(routers))
        wanted = {
            int(child): ceil(2 * index.sizes[child] / partition_rows)
            for parent, children in zip(
                sorted(routers), index.tree.targets[-len(routers) :]
            )
            for child in children
            if partition_rows
            < index.sizes[child]
            < _DENSE_CANDIDATE_RATIO * before.sizes[parent]
        }
    return index


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97, **layout: int
) -> DataFrame:
    """Index ``vectors``, and search with the fewest probes that reach ``recall`` on a sample.

    Vectors of different lengths have no cosine, so each length gets an index of its own, built with
    the ``layout`` options of ``build_index``. Rows take no part, on either side, if their id is
    null or their vector is null, zero, or holds a null or non-finite value. Of the rows with one id
    and length, the smallest vector counts. An empty table gives no rows. Other columns are ignored.
    """
    length = size("embedding").alias("length")
    asked = (
        queries.select(length)
        .distinct()
        .join(vectors.select(length).distinct(), "length")
    )

    def search(own_length: int) -> DataFrame:
        own, asking = (rows.filter(length == own_length) for rows in (vectors, queries))
        index = build_index(own, **layout)
        probes = int(np.searchsorted(index.recall_by_probes(asking, k), recall)) + 1
        return index.search(asking, k, probes)

    return reduce(
        DataFrame.union, map(search, [row.length for row in asked.collect()] or [0])
    )
