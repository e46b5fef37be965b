"""Tests for host-level quality rules. All hosts and junk texts are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, try_parse_url

from duebook.llm.host_rules import (
    HostPolicy,
    apply_quality_rules,
    estimate_beta_priors,
    text_statistics,
)
from duebook.llm.queries import host_quality_rules, read_table
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, frame, physical_plan, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPORT_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "host_rate")


def counts_and_failures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_words, n_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
    )
    n_dup_lines = len(lines) - len(set(lines))
    failed = [
        n_words < 50,
        2 * len(repeated) > n_words,
        10 * n_symbols > n_words,
        10 * n_dup_lines > 3 * len(lines),
        not 3 * n_words <= n_chars <= 10 * n_words,
    ]
    return (n_words, n_chars, n_symbols, n_dup_lines, len(repeated)), np.array(
        [*failed, any(failed)]
    )


def reference_host_report(rows):
    stats_by_text = {
        text: counts_and_failures(text) for text in {text or "" for _, text, _ in rows}
    }
    hosts = sorted({host or "" for *_, host in rows})
    texts_per_host = [
        {text or "" for _, text, row_host in rows if (row_host or "") == host}
        for host in hosts
    ]
    sizes = np.array([[len(texts)] for texts in texts_per_host])
    failures = np.array(
        [
            sum(stats_by_text[text][1].astype(int) for text in texts)
            for texts in texts_per_host
        ]
    )
    mean = (failures / sizes).mean(axis=0)
    mean_inv_size = (1 / sizes).mean()
    with np.errstate(all="ignore"):
        rho = (
            (failures / sizes).var(axis=0, ddof=1) / (mean * (1 - mean)) - mean_inv_size
        ) / (1 - mean_inv_size)
        strength = np.where(rho > 0, 1 / rho - 1, np.inf).clip(4, 1000)
    rates = dict(
        zip(hosts, (failures + mean * strength) / (sizes + strength), strict=True)
    )
    for doc_id, text, host in rows:
        (counts, failed), rate = stats_by_text[text or ""], rates[host or ""]
        base_failed = bool(failed[:2].any())
        host_failed = rate[-1] > 0.75 or (failed[2:5] & (rate[2:5] > 0.02)).any()
        yield doc_id, *counts, base_failed, not (base_failed or host_failed), float(
            rate[-1]
        )


def generate_junk_text(seed):
    return generate_text(seed, 80).replace(" ", " $$ ")


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        (1, "a b c d a b c"),
        (2, "x x x x"),
        (3, "one\n \none\r\n\none\n \n"),
        (4, "<b>é😀</b> #1\t50%"),
        (5, None),
    )
    assert rows_of(text_statistics(docs), "doc_id", *COUNT_COLUMNS) == [
        (1, 7, 7, 0, 0, 6),
        (2, 4, 4, 0, 0, 4),
        (3, 3, 9, 0, 1, 0),
        (4, 2, 15, 6, 0, 0),
        (5, 0, 0, 0, 0, 0),
    ]


def test_filtering_depends_on_host_failure_rate(spark):
    rows = [
        (0, generate_text((host, i), 80), f"good {host}")
        for host in range(6)
        for i in range(150)
    ]
    rows += [(0, generate_junk_text(i), "farm") for i in range(40)]
    rows += [
        (0, generate_junk_text(i) if i < 20 else generate_text(i, 80), "mixed")
        for i in range(60)
    ]
    rows += [(0, generate_junk_text("copied"), "good 1")] * 300
    rows += [(0, generate_junk_text(i), "tiny") for i in range(4)]
    cases = {
        1: (generate_text("fine", 80), "farm", False),
        2: (generate_junk_text("stray"), "good 0", True),
        3: (generate_junk_text("stray"), "mixed", False),
        4: (generate_text("fine", 80), "mixed", True),
        5: (generate_text("fine", 80), "good 1", True),
        6: (generate_text("fine", 80), "tiny", True),
        7: (generate_text("short", 49), "good 0", False),
        8: (generate_text("just enough", 50), "good 0", True),
    }
    rows += [(doc_id, text, host) for doc_id, (text, host, _) in cases.items()]

    result = apply_quality_rules(documents(spark, *rows))

    actual = rows_of(result.filter("doc_id > 0"), "doc_id", "kept")
    assert actual == [
        (doc_id, expected_kept) for doc_id, (*_, expected_kept) in cases.items()
    ]
    assert_same_rows(
        rows_of(result, *REPORT_COLUMNS), list(reference_host_report(rows))
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    text_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(text_counts, rng.beta(3, 12, len(text_counts)))
    hosts = [
        ("any", *host)
        for host in zip(text_counts.tolist(), failure_counts.tolist(), strict=True)
    ]
    failures_df = frame(
        spark, "rule STRING, texts LONG, failures LONG", *hosts, ("any", 10**9, 10**9)
    )
    [(_, mean, strength)] = rows_of(estimate_beta_priors(failures_df, HostPolicy()))
    assert (mean, strength) == pytest.approx((0.2, 15), rel=0.1)


def test_edge_case_rows_match_reference(spark):
    rng = Random(2)
    alphabet = ["a", "a", "b", "#", " ", " ", " ", "\n", "\r", "\x0b", " ", "\x85"]
    rows = [
        (i, "".join(rng.choices(alphabet, k=i)), rng.choice("xy")) for i in range(300)
    ]
    # Enough distinct trigrams to cause collisions between their truncated hashes.
    long_text = " ".join(f"w{i}" for i in range(600_000))
    rows += [
        (None, None, None),
        (1, "", ""),
        *[(2, generate_text(0, 60), None)] * 2,
        (3, long_text, "x"),
    ]
    rows.append((4, "ha " * 100_000, "x"))
    result = apply_quality_rules(documents(spark, *rows))
    assert_same_rows(
        rows_of(result, *REPORT_COLUMNS), list(reference_host_report(rows))
    )


def test_handles_single_host_parsed_from_url_and_empty_table(spark):
    docs = documents(spark, (1, generate_text(1, 60), "https://only.example/page"))
    result = apply_quality_rules(docs, try_parse_url("source", lit("HOST")))
    assert rows_of(result, "host", "host_rate", "kept") == [("only.example", 0.0, True)]
    assert apply_quality_rules(documents(spark)).isEmpty()


def test_text_statistics_avoid_shuffle_and_python_udfs(spark, sample_dir):
    plan = physical_plan(text_statistics(read_table(spark, sample_dir, "documents")))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = rows_of(
        read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    actual = rows_of(host_quality_rules(spark, sample_dir), *REPORT_COLUMNS)
    assert_same_rows(actual, list(reference_host_report(rows)))
