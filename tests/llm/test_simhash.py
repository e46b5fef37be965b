import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from duebook.llm.bk_trees import BKForest, build_trees, hamming_distance
from duebook.llm.queries import read_table, simhash_near_dedup
from duebook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    shard_members,
    simhash,
)
from tests.llm.corpora import documents, generate_text
from tests.support import frame, rows_of

LONG_TEXT = generate_text("long", 100_000)
ROWS = [
    (5, LONG_TEXT),
    (3, f"{LONG_TEXT} appendix"),
    (None, LONG_TEXT),
    (6, "One  TWO\tthree"),
    (7, "one two three"),
    (8, None),
    (9, " "),
    (10, "repeated row"),
    (10, "repeated row"),
    (None, "without an id"),
    (None, "WITHOUT an id"),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def near_pairs(fingerprints, radius):
    left, right = np.nonzero(
        hamming_distance(fingerprints[:, None], fingerprints) <= radius
    )
    return list(zip(left.tolist(), right.tolist(), strict=True))


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def values():
    """Return random fingerprints plus a dense cluster within a few bits of one of them."""
    rng = np.random.default_rng(0)
    random_fingerprints = rng.integers(-(2**63), 2**63, 1500)
    bit_flips = np.int64(1) << rng.integers(0, 64, (600, 3))
    return np.unique(
        [
            *random_fingerprints,
            *(random_fingerprints[0] ^ np.bitwise_xor.reduce(bit_flips, axis=1)),
        ]
    )


@given(st.text("aB É\t\n\x0b\x1c\xa0", max_size=40))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_all_pairs_within_radius(values, radius):
    roots = np.zeros(len(values), np.int64)
    matches = BKForest(values, build_trees(values, roots)).matches(
        values, roots, radius
    )
    expected = {(values[a], values[b]) for a, b in near_pairs(values, radius) if a > b}
    assert set(zip(*matches, strict=True)) == expected


def test_bk_tree_has_unique_edge_keys_and_prunes_most_nodes(values):
    roots = np.zeros(len(values), np.int64)
    forest = BKForest(values, build_trees(values, roots))
    assert len(set(forest.edge_keys)) == len(values) - 1
    n_visits = sum(len(probes) for probes, _, _ in forest.visits(values, roots, 2))
    assert n_visits < len(values) ** 2 / 8


def test_splitting_oversized_shards_preserves_connected_components(spark, values):
    fingerprints = frame(
        spark, "fingerprint LONG", *((value,) for value in values.tolist())
    )

    shard_sizes = shard_members(fingerprints, 2, 32).groupBy("mask", "bits").count()
    edges = rows_of(link_fingerprints(fingerprints, 2, 32))

    assert rows_of(shard_sizes, "max(count) <= 32", "count(DISTINCT mask) > 3") == [
        (True, True)
    ]
    pairs = [(values[a], values[b]) for a, b in near_pairs(values, 2)]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, pairs)


def test_assigns_groups_to_edge_case_rows(spark):
    groups = find_near_duplicate_groups(documents(spark, *ROWS))
    assert rows_of(groups, "doc_id", "component_id", "fingerprint = 0") == [
        (None, None, False),
        (None, None, False),
        (None, 3, False),
        (3, 3, False),
        (5, 3, False),
        (6, 6, False),
        (7, 6, False),
        (8, 8, True),
        (9, 8, True),
        (10, 10, False),
        (10, 10, False),
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = documents(spark, *ROWS)
    deduplicated = rows_of(drop_near_duplicates(docs))
    assert [row[0] for row in deduplicated] == [None, 3, 6, 8, 10]
    assert set(deduplicated) <= set(rows_of(docs))


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark)).isEmpty()


def test_sample_corpus_matches_all_pairs_reference(spark, sample_dir, tmp_path):
    docs = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    # Each draft adds one word, so the fingerprints diverge gradually and form a near-duplicate chain.
    words = generate_text("drafts", 700).split()
    docs += [(10**6 + length, " ".join(words[:length])) for length in range(500, 700)]
    documents(spark, *docs).write.parquet(str(tmp_path / "documents.parquet"))
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_simhash(text) for _, text in docs]
    pairs = near_pairs(np.array(fingerprints, np.uint64), 2)
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)

    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in pairs]
    )

    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]
    assert rows_of(simhash_near_dedup(spark, str(tmp_path))) == expected
