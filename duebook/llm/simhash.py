"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so any number of exact copies costs a single row. The distinct
fingerprints are partitioned into overlapping, size-bounded shards such that any two within the
Hamming radius share a shard. Each shard is indexed as a BK-tree and joined to that shard's probes.
The resulting edges are grouped into connected components using joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from duebook.llm.bk_trees import BKForest, build_trees
from duebook.llm.documents import document_key, document_text, pack_row
from duebook.operators.chains import connected_components
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_STEP = 2**16
_PROBES_PER_BLOCK = 256
_VISITS_PER_STEP = 2**20
_SHARD_KEY = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = simhash_udf(document_text().cast("binary")).alias("fingerprint")
    return materialize(docs.select(document_key(), fingerprint_col), "fingerprints")


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed masks, each adding a disjoint band of unset bits to ``mask``."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def shard_members(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Assign distinct fingerprints to shards (``mask``, ``bits``) of 2 to ``shard_size`` members.

    By the pigeonhole principle, fingerprints within the radius match on at least one of
    ``radius + 1`` bit bands. Oversized shards are split the same way on their remaining bits, so no
    matching pair is missed.
    """
    if shard_size < 2 ** (radius + 1):
        raise ValueError(f"shards cannot be split to under {2 ** (radius + 1)} members")
    oversized, masks, completed = fingerprints.withColumn("mask", lit(0)), [0], []
    while masks:
        refined_masks = coalesce(
            *(
                when(
                    col("mask") == mask,
                    lit(_refine_masks(mask, radius)).cast("array<long>"),
                )
                for mask in masks
            )
        )
        members = oversized.select("fingerprint", explode(refined_masks).alias("mask"))
        members = members.withColumn("bits", expr("fingerprint & mask"))
        sizes = (
            members.groupBy(*_SHARD_KEY)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        members = materialize(skew_join(members, sizes, _SHARD_KEY), "shard_members")
        completed.append(members.filter(col("size") <= shard_size))
        oversized = members.filter(col("size") > shard_size)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return reduce(DataFrame.unionByName, completed)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values of a list column, plus each list's start offset and length."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes


def _build_trees(shards: pa.Array) -> pa.Array:
    """Build a BK-tree per fingerprint list and return each node's parent index within its list."""
    nodes, starts, sizes = _flatten_lists(shards)
    roots = np.repeat(starts, sizes)
    offsets = np.append(starts, len(nodes)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, (build_trees(nodes, roots) - roots).astype(np.int32)
    )


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace ``edges`` with one edge from each non-minimum node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, starts, sizes = _flatten_lists(batch["nodes"])
        forest = BKForest(
            nodes, _flatten_lists(batch["parents"])[0] + np.repeat(starts, sizes)
        )
        probes, _, probe_counts = _flatten_lists(batch["probes"])
        # In a dense cluster a probe visits most of its tree, so size chunks for that worst case.
        chunk_ids = np.cumsum(np.repeat(sizes, probe_counts)) // _VISITS_PER_STEP
        split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
        chunks = zip(
            np.split(probes, split_points),
            np.split(np.repeat(starts, probe_counts), split_points),
        )
        edges = _reduce_to_star_edges(
            np.hstack(
                [
                    _reduce_to_star_edges(forest.matches(*chunk, radius))
                    for chunk in chunks
                ]
            )
        )
        yield pa.record_batch({"node": edges[0].copy(), "parent": edges[1].copy()})


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting distinct near-duplicate fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius``.

    The trees are materialized so that Spark has size statistics for them: it broadcasts them to the
    probe blocks if they fit the broadcast threshold, and otherwise falls back to a shuffle join.
    """
    members = shard_members(fingerprints, radius, shard_size)
    trees = (
        members.groupBy(*_SHARD_KEY)
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .withColumn("parents", arrow_udf(_build_trees, "array<int>")("nodes"))
    )
    block = pmod(xxhash64("fingerprint"), ceil(col("size") / _PROBES_PER_BLOCK))
    return (
        members.groupBy(*_SHARD_KEY, block.alias("block"))
        .agg(collect_list("fingerprint").alias("probes"))
        .join(materialize(trees, "bk_trees"), _SHARD_KEY)
        .select("nodes", "parents", "probes")
        .mapInArrow(partial(_search_trees, radius=radius), "node long, parent long")
    )


def _select_representatives(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key of its group's first document (``keeper``)."""
    first_doc = F.min(struct(isnull("key.doc_id").alias("has_no_id"), "key")).alias(
        "first"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct_fingerprints"
    )
    edges = link_fingerprints(distinct.select("fingerprint"), radius, shard_size)
    roots = connected_components(edges).selectExpr(
        "node AS fingerprint", "parent AS root"
    )
    with_roots = skew_join(distinct, roots, ["fingerprint"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(
        F.min("first").getField("key").alias("keeper")
    )
    return skew_join(
        with_roots.select("fingerprint", "root"), representatives, ["root"]
    ).drop("root")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest id in the connected component. ``shard_size`` limits the size of each BK-tree
    and does not affect the result.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Duplicate rows each get the same result. Rows with a null id are still grouped, and
    ``component_id`` is null only if every id in the group is null. Empty input returns an empty
    result. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_join(
        fingerprints,
        _select_representatives(fingerprints, radius, shard_size),
        ["fingerprint"],
    ).selectExpr("key.doc_id", "fingerprint", "keeper.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 4096
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by the smaller
    text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), radius, shard_size
    )
    return (
        pack_row(docs, document_key())
        .dropDuplicates(["key"])
        .join(representatives.selectExpr("keeper AS key").distinct(), "key", "semi")
        .select("doc.*")
    )
