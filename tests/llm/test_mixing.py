from collections import Counter

import pytest

from duebook.llm.mixing import (
    allocate_copies,
    assign_cyclic_weights,
    compute_document_stats,
    mix_sources,
    plan_mix,
)
from duebook.llm.queries import read_table, source_mix
from tests.llm.corpora import documents
from tests.support import frame, physical_plan, rows_of

BUDGETS = (0.3, 1.0, 5.0)


def make_weights_df(spark, *rows):
    return frame(spark, "source STRING, weight DOUBLE", *rows)


@pytest.fixture(scope="module")
def allotted(spark):
    """Allocate copies of two-word documents.

    Word counts by source: 40,000 in a, 8,000 in b, 1,000 in c and 1,000 in the null source.
    """
    docs = spark.range(25_000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "if(id < 20000, 'a', if(id < 24000, 'b', if(id < 24500, 'c', NULL))) AS source",
    )
    weights = make_weights_df(spark, ("a", 1), ("b", 2), ("c", 3), (None, 1))
    doc_stats = compute_document_stats(docs)
    return allocate_copies(doc_stats, plan_mix(doc_stats, weights, BUDGETS))


def test_caps_targets_at_three_epochs_and_redistributes_excess(allotted):
    targets = allotted.groupBy("source").pivot("budget", list(BUDGETS)).max("target")
    assert rows_of(targets) == [
        (None, 3000, 3000, 3000),
        ("a", 3000, 20_000, 120_000),
        ("b", 6000, 24_000, 24_000),
        ("c", 3000, 3000, 3000),
    ]


def test_refined_thresholds_hit_every_target_exactly(allotted):
    totals = allotted.groupBy("budget", "source", "target").sum("taken")
    assert all(target == n_words for *_, target, n_words in rows_of(totals))


def test_smaller_mix_is_subset_of_larger_mixes(allotted):
    copies = allotted.groupBy("doc_id").pivot("budget", list(BUDGETS)).max("copies")
    assert all(
        small <= medium <= large <= 3 for _, small, medium, large in rows_of(copies)
    )


def test_allocation_avoids_sort_shuffle_and_python_udfs(allotted):
    plan = physical_plan(allotted)
    assert not any(
        keyword in plan for keyword in ("Sort", "hashpartitioning", "Python")
    )


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    sources = ["b", None, "é", "a10", "a9", "Z", "🙂", "～", "b"]
    weights = assign_cyclic_weights(
        documents(spark, *((0, "", source) for source in sources)), (1, 2, 3)
    )
    sorted_sources = ["Z", "a10", "a9", "b", "é", "～", "🙂", None]
    assert dict(rows_of(weights)) == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1, 2], strict=True)
    )


def test_only_ascii_whitespace_separates_words(spark):
    docs = documents(
        spark, (1, " a\tb\x0bc\r\nd "), (2, "a\xa0b\x1cc"), (3, ""), (4, None)
    )
    assert rows_of(compute_document_stats(docs), "doc_id", "size") == [
        (1, 4),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    docs = documents(
        spark,
        (1, "w " * 300_000, "long"),
        (2, "twin", None),
        (2, "twin", None),
        (None, "no id", None),
        (3, None, None),
        (4, "", "wordless"),
        (5, "no weight", "unknown"),
    ).selectExpr("*", "'own' AS epoch")
    weights = make_weights_df(
        spark, ("long", 1), (None, 1), ("wordless", 1), ("absent", 9)
    )

    mix = mix_sources(docs, weights)

    assert mix.columns == docs.columns
    assert Counter(rows_of(mix, "doc_id", "epoch", "draw")) == {
        (1, 1, "own draw"): 1,
        **{(2, epoch, "own draw"): 2 for epoch in (1, 2, 3)},
        **{
            (doc_id, epoch, "own draw"): 1
            for doc_id in (None, 3)
            for epoch in (1, 2, 3)
        },
    }


def test_tied_rows_are_all_kept_or_dropped_whichever_is_closer_to_target(spark):
    doc_stats = compute_document_stats(documents(spark, *[(1, "same")] * 10))
    plan = plan_mix(doc_stats, make_weights_df(spark, ("web", 1)), (0.4, 0.6))
    assert set(rows_of(allocate_copies(doc_stats, plan), "budget", "copies")) == {
        (0.4, 0),
        (0.6, 1),
    }


def test_sample_mix_is_close_to_targets_and_deterministic(spark, sample_dir):
    docs = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    mix = source_mix(spark, sample_dir)

    assert rows_of(mix, "doc_id", "size") == [
        (doc_id, len(text.encode().split())) for doc_id, text in docs
    ]
    source_stats = mix.groupBy("source", "source_size", "target").agg(
        {"taken": "sum", "size": "max"}
    )
    totals = rows_of(
        source_stats, "source_size", "target", "`sum(taken)`", "`max(size)`"
    )
    assert sum(row[1] for row in totals) == pytest.approx(sum(row[0] for row in totals))
    assert all(
        abs(taken - target) <= max_size / 2 for _, target, taken, max_size in totals
    )
    assert rows_of(source_mix(spark, sample_dir)) == rows_of(mix)


def test_histogram_sampling_matches_sort_based_sampling(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    mix = source_mix(spark, sample_dir)
    targets = rows_of(mix, "source", "target", "source_size")
    quotas = {source: divmod(target, size) for source, target, size in targets}
    expected = []
    sorted_docs = rows_of(
        compute_document_stats(docs), "draw", "origin.source", "doc_id", "size"
    )
    for _, source, doc_id, size in sorted_docs:
        epochs, remaining = quotas[source]
        expected.append((doc_id, (epochs + (2 * remaining >= size)) * size))
        quotas[source] = epochs, remaining - size
    assert rows_of(mix, "doc_id", "taken") == sorted(expected)
