from itertools import pairwise
from random import Random
from threading import current_thread, main_thread

import pytest

from duebook.operators import chains
from duebook.sources import scratch
from tests.support import assert_same_rows, frame, rows_of

LINE_SCHEMA = (
    "doc_id STRING, clearing_doc STRING, doc_type STRING, posting_key STRING, side STRING, "
    "clearing_year INT, company STRING, fiscal_year INT, line_no INT, customer_id STRING, "
    "amount INT, is_cleared BOOLEAN, is_current BOOLEAN"
)


@pytest.fixture
def passes(monkeypatch):
    """Record the labels of intermediate tables written by this test (main thread only)."""
    labels = []
    original_scratch_path = scratch.scratch_path

    def scratch_path_spy(spark, label):
        if current_thread() is main_thread():
            labels.append(label)
        return original_scratch_path(spark, label)

    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    return labels


def reach(spark, start_groups, edges, invoiced_groups):
    lines = [
        *((f"deposit {group}", group, "DZ", "11", "H") for group in start_groups),
        *((child, group, "DZ", "15", "H") for child, group in edges),
        *((f"invoice {group}", group, "F1", "01", "S") for group in invoiced_groups),
    ]
    # Use the clearing group as customer_id so that each result row identifies its start group.
    rows = [(*line, 2026, "2000", 2026, 1, line[1], 1, True, True) for line in lines]
    ledger_df = frame(spark, LINE_SCHEMA, *rows)
    return rows_of(
        chains.compute_clearing_chain_reach(ledger_df),
        "customer_id",
        "hops",
        "reached_doc",
    )


def reference_nearest_invoiced(start, edges, invoiced_groups):
    frontier, visited, depth = {start}, {start}, 0
    while frontier:
        if frontier & invoiced_groups:
            return start, depth, min(frontier & invoiced_groups)
        frontier = {group for child, group in edges if child in frontier} - visited
        visited, depth = visited | frontier, depth + 1
    return start, None, None


@pytest.mark.parametrize("hop_count", [130, 260])
def test_reach_matches_reference_bfs_on_random_graph(spark, hop_count):
    rng = Random(hop_count)
    groups = [f"{number:03d}" for number in range(120)]
    edges = [tuple(rng.choices(groups, k=2)) for _ in range(hop_count)]
    invoiced_groups = set(rng.sample(groups, 8))
    expected = [
        reference_nearest_invoiced(start, edges, invoiced_groups) for start in groups
    ]
    assert_same_rows(reach(spark, groups, edges, invoiced_groups), expected)


def test_long_chain_converges_in_few_iterations_and_cycle_terminates(spark, passes):
    edges = [(str(i), str(i + 1)) for i in range(100)]
    edges += [("a", "b"), ("b", "c"), ("c", "a")]
    assert reach(spark, ["0", "a"], edges, ["100"]) == [
        ("0", 100, "100"),
        ("a", None, None),
    ]
    assert 1 < len(passes) <= 9


def test_connected_components_match_reference_set_union(spark, passes):
    rng = Random(3)
    path = rng.sample(range(1000, 1060), 60)
    edges = [rng.sample(range(200), 2) for _ in range(120)] + list(pairwise(path))
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    edges_df = frame(
        spark, "node INT, parent INT", *((max(edge), min(edge)) for edge in edges)
    )

    actual = dict(rows_of(chains.connected_components(edges_df)))

    assert actual == {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }
    assert 1 < len(passes) <= 9
