import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm import divergence
from duebook.llm.divergence import compute_source_divergence
from duebook.llm.pattern_tree import PatternTree
from duebook.llm.queries import read_table, source_divergence_audit
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_same_rows, frame, rows_of


def corpus(spark, *rows):
    return with_clashing_columns(
        frame(spark, "lang STRING, source STRING, text STRING", *rows)
    )


def reference_divergence_audit(rows, min_documents=10):
    """Compute the audit by brute force, comparing all source pairs over the filtered vocabulary."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_probabilities(counts, vocabulary):
        total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_descending(values):
        ordered = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        return [(item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]

    for lang, sources in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = smoothed_probabilities(
            sum(sources.values(), Counter()), vocabulary
        )
        source_probs = {
            source: smoothed_probabilities(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in source_probs.items():
            others = {name: q for name, q in source_probs.items() if name != source}
            pairs = {
                name: sum(term_divergence(p[t], q[t]) for t in vocabulary)
                for name, q in others.items()
            }
            overrepresented = [
                term
                for term in vocabulary
                if sources[source][term] and p[term] > lang_probs[term]
            ]
            terms = {
                term: term_divergence(p[term], lang_probs[term])
                for term in overrepresented
            }
            yield from ((lang, source, "pair", *row) for row in rank_descending(pairs))
            yield from (
                (lang, source, "term", *row) for row in rank_descending(terms)[:10]
            )


def test_audit_matches_hand_computed_values(spark):
    docs = corpus(
        spark, ("en", "a", "Cat, cat; CAT4dog"), ("en", "b", "dog dog dog dog")
    )
    # Smoothed probabilities of (cat, dog): a = (5/8, 3/8), b = (2/8, 6/8), overall = (5/12, 7/12).
    assert rows_of(compute_source_divergence(docs, min_documents=1)) == [
        ("en", "a", "pair", "b", 160714285 + 124999999, 1),
        ("en", "a", "term", "cat", 41666666, 1),
        ("en", "b", "pair", "a", 160714285 + 124999999, 1),
        ("en", "b", "term", "dog", 20833333, 1),
    ]


@pytest.mark.parametrize("tree_nodes", [1, 200_000])
def test_edge_case_rows_match_reference(spark, tree_nodes):
    rng = Random(1)
    sources = ["hot"] * 4 + ["a", "b", "Ünï", "😀", "￮", None, ""]
    rows = [
        ("en" if i % 2 else None, rng.choice(sources), generate_text(i, 30))
        for i in range(150)
    ]
    rows += [
        *[("en", "twin 1", "ba ba de"), ("en", "twin 2", "ba ba de")] * 3,
        ("en", "silent", None),
        ("en", "digits", "12 34 !"),
        ("en", "long", generate_text("long", 100_000)),
        ("rare", "a", "once"),
        ("rare", "b", ""),
        *[("alone", "a", "ÉÉ éé x")] * 3,
    ]
    audit = compute_source_divergence(corpus(spark, *rows), 3, tree_nodes=tree_nodes)
    expected = list(reference_divergence_audit(rows, 3))
    assert ("rare", "a", "pair", "b", 0, 1) in expected
    assert_same_rows(rows_of(audit), expected)


def test_empty_table_returns_empty_audit(spark):
    assert compute_source_divergence(corpus(spark)).isEmpty()


def test_probabilities_stay_exact_beyond_64_bits(spark):
    counts_df = frame(
        spark, "own LONG, total LONG, vocabulary LONG", (10**13 + 1, 3 * 10**13, 7)
    )
    expected = 1 + 10**9 * (10**13 + 3) // (3 * 10**13 + 14)
    assert rows_of(counts_df, divergence._probability_sql("own", "total")) == [
        (expected,)
    ]


@given(st.lists(st.tuples(st.sets(st.integers(0, 5)).map(sorted), st.integers(1, 9))))
def test_pattern_tree_counts_all_cooccurring_pairs(rows):
    tree = PatternTree()
    expected = Counter()
    actual = Counter()
    for items, multiplicity in rows:
        tree.insert([(item,) for item in items], multiplicity)
        expected.update(dict.fromkeys(combinations(items, 2), multiplicity))
    for pair_batch in tree.ancestor_pairs():
        for (ancestor,), (node,), weight in zip(*pair_batch, strict=True):
            actual[ancestor, node] += weight
    assert actual == expected
    prefixes = {
        tuple(items[: end + 1]) for items, _ in rows for end in range(len(items))
    }
    assert len(tree) == len(prefixes)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "documents"), "lang", "source", "text")
    audit = source_divergence_audit(spark, sample_dir)
    assert audit.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(rows_of(audit), list(reference_divergence_audit(rows)))
