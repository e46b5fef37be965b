import re
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm.chunk_dedup import (
    GEAR_TABLE,
    _with_first_occurrence,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from duebook.llm.queries import read_table, substring_dedup
from duebook.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text
from tests.support import rows_of
from tests.work import recorded

PASSAGE = generate_text("passage", 51)
LONG_TEXT = generate_text("long", 150_000)
UNSPACED_TEXT = "".join(map(chr, Random(0).sample(range(0x4E00, 0x9FFF), 100)))
ROWS = [
    (1, f"{generate_text(1, 40)} {PASSAGE} {generate_text(-1, 40)}"),
    (2, f"{generate_text(2, 33)} {PASSAGE} {generate_text(-2, 40)}"),
    (
        3,
        f"{generate_text(3, 60)} All rights reserved by the publisher. {generate_text(-3, 60)}",
    ),
    (
        4,
        f"{generate_text(4, 60)} All rights reserved by the publisher. {generate_text(-4, 60)}",
    ),
    (
        5,
        f"{generate_text('echo', 80)}\n{generate_text(5, 20)}\n{generate_text('echo', 80)}",
    ),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, generate_text(8, 90)),
    (8, generate_text(8, 90)),
    (9, generate_text(9, 90)),
    (9, f"{generate_text(-9, 20)} {PASSAGE}"),
    (10, None),
    (11, ""),
    (12, "Back soon."),
    (13, "Back soon."),
    (14, f"あ{UNSPACED_TEXT}い"),
    (15, f"う{UNSPACED_TEXT}え"),
    (None, PASSAGE),
]


def chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start:end]
        for start, end in pairwise([0, *find_chunk_boundaries(data, 20)])
    ]


def reference_chunk_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate whitespace-delimited texts in one sequential pass, in document ID order."""
    seen, results = {}, []
    for doc_id, text in sorted(rows):
        data, hits = text.encode(), []
        for start, end in pairwise([0, *find_chunk_boundaries(data, 20)]):
            hits.append((start, end, seen.get(data[start:end])))
            seen.setdefault(data[start:end], (data, start, end))
        removal_mask = bytearray(len(data))
        for run in (
            list(run)
            for is_hit, run in groupby(hits, lambda hit: bool(hit[2]))
            if is_hit
        ):
            (start, _, (left_source, source_start, _)), (
                _,
                end,
                (right_source, _, source_end),
            ) = (run[0], run[-1])
            span_start = start - len(
                commonprefix([data[:start][::-1], left_source[:source_start][::-1]])
            )
            span_end = end + len(commonprefix([data[end:], right_source[source_end:]]))
            while 0 < span_start < start and data[span_start - 1] > 32:
                span_start += 1
            while (
                end < span_end < len(data)
                and min(data[span_end - 1 : span_end + 1]) > 32
            ):
                span_end -= 1
            if span_end - span_start >= min(100, len(data)):
                removal_mask[span_start:span_end] = b"x" * (span_end - span_start)
        for passage in reversed(list(re.finditer(rb"x+", removal_mask))):
            data = data[: passage.start()] + data[passage.end() :]
        results.append((doc_id, data.decode()))
    return results


@pytest.fixture(scope="module")
def results(spark):
    rows = remove_repeated_passages(documents(spark, *ROWS)).collect()
    return lambda doc_id: [row for row in rows if row.doc_id == doc_id]


@given(st.binary(max_size=100))
def test_gear_hashes_match_sequential_rolling_hash(data):
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@given(st.text("ab é語🙂\n", max_size=300))
def test_chunks_cover_text_without_splitting_characters(text):
    parts = chunks(text)
    assert "".join(part.decode() for part in parts) == text
    assert len(parts) < 2 or min(map(len, parts)) > 20


def test_insertion_only_changes_nearby_chunks():
    text = generate_text("shift", 2000)
    before = chunks(text)
    after = chunks(f"New {text[:5000]}word {text[5000:]}")
    assert len(before) > 250
    assert len(set(before) - set(after)) <= 5


def test_repeated_word_produces_identical_chunks():
    assert set(chunks("again " * 500)[2:-1]) == {b"again " * 4}


def test_keeps_first_occurrence_and_removes_shifted_duplicate(results):
    [first], [duplicate] = results(1), results(2)
    assert (first.text, first.removed_bytes) == (ROWS[0][1], 0)
    assert first.repeated_bytes >= duplicate.removed_bytes > len(PASSAGE) / 2
    [(start, end)] = duplicate.removed_spans
    original = ROWS[1][1].encode()
    assert original[start:end].decode() in f"{PASSAGE} "
    assert duplicate.text.encode() == original[:start] + original[end:]


def test_fully_removes_duplicate_passages_of_short_words(spark):
    rng, rows, expected = Random(0), [], []
    for first_id in range(0, 400, 2):
        lengths = rng.choices([2, 3, 4], k=51)
        passage = " ".join("".join(rng.choices(ascii_lowercase, k=k)) for k in lengths)
        for doc_id in (first_id, first_id + 1):
            prefix = f"{generate_text(doc_id, 30)} {doc_id}"
            suffix = f"{doc_id} {generate_text(-doc_id - 1, 30)}"
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
        expected += [rows[-2], (first_id + 1, f"{prefix} {suffix}")]
    assert (
        rows_of(remove_repeated_passages(documents(spark, *rows)), "doc_id", "text")
        == expected
    )


def test_removes_short_text_that_is_an_exact_duplicate(results):
    [first], [duplicate] = results(12), results(13)
    assert (first.text, first.repeated_bytes) == ("Back soon.", 10)
    assert (duplicate.text, duplicate.removed_bytes) == ("", 10)


def test_removes_duplicate_without_whitespace_at_character_boundaries(results):
    assert [row.text for row in results(14) + results(15)] == [
        f"あ{UNSPACED_TEXT}い",
        "うえ",
    ]


def test_keeps_repeated_phrase_below_min_length(results):
    assert [(row.text, row.repeated_bytes) for row in results(4)] == [(ROWS[3][1], 0)]


def test_deduplicates_passages_within_a_document(results):
    [row] = results(5)
    assert row.text.startswith(f"{generate_text('echo', 80)}\n{generate_text(5, 20)}")
    assert row.removed_bytes > 400


def test_fully_removes_very_long_duplicate(results):
    assert [row.text for row in results(6) + results(7)] == [LONG_TEXT, ""]


def test_rows_with_same_id_are_processed_independently(results):
    assert [row.text for row in results(8)] == [generate_text(8, 90)] * 2
    assert {
        (row.text == generate_text(9, 90), row.removed_bytes > 0) for row in results(9)
    } == {
        (True, False),
        (False, True),
    }


def test_nulls_and_empty_texts_pass_through(results):
    assert [tuple(row) for doc_id in (10, 11, None) for row in results(doc_id)] == [
        (10, "", [], 0, 0),
        (11, "", [], 0, 0),
        (None, PASSAGE, [], 0, 0),
    ]


def test_duplicates_near_min_length_and_hot_passages_match_reference(spark):
    def make_row(doc_id, passage):
        return (
            doc_id,
            f"{generate_text(doc_id, doc_id % 23)} {passage} {generate_text(-doc_id, doc_id % 19)}".strip(),
        )

    rows = [
        make_row(i, generate_text(f"shared {i // 2}", 10 + i // 2 % 14))
        for i in range(2, 1200)
    ]
    rows += [make_row(i, PASSAGE) for i in range(2000, 5000)]

    actual = rows_of(
        remove_repeated_passages(documents(spark, *rows)), "doc_id", "text"
    )

    assert actual == reference_chunk_dedup(rows)
    assert 3100 < len(set(rows) - set(actual)) < 3500
    assert [doc_id for doc_id, text in actual if PASSAGE in text] == [2000]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_handles_input_without_chunks(spark, rows):
    assert (
        rows_of(remove_repeated_passages(documents(spark, *rows)), "doc_id", "text")
        == rows
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    docs = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    return docs, rows_of(
        substring_dedup(spark, sample_dir), "doc_id", "text", "removed_spans"
    )


def test_sample_corpus_matches_reference(sample):
    docs, actual = sample
    assert [row[:2] for row in actual] == reference_chunk_dedup(docs)


def test_removes_most_of_every_duplicate_51_word_window(sample):
    docs = sample[0]
    removed_spans = {doc_id: spans for doc_id, _, spans in sample[1]}
    seen, duplicate_count = set(), 0
    for doc_id, text in docs:
        data = text.encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        windows = {
            data[a:b]: (a, b) for (a, _), (_, b) in zip(word_spans, word_spans[50:])
        }
        for start, end in map(windows.get, windows.keys() & seen):
            removed_bytes = sum(
                max(min(end, b) - max(start, a), 0) for a, b in removed_spans[doc_id]
            )
            assert removed_bytes >= 0.8 * (end - start)
            duplicate_count += 1
        seen |= windows.keys()
    assert duplicate_count > 1000


def test_finds_first_occurrence_of_hot_and_rare_chunks_in_one_pass(spark, tmp_path):
    digest_expr = (
        "CASE WHEN id < 5000 THEN -1 WHEN id < 5004 THEN id div 2 ELSE id END AS digest"
    )
    zero_exprs = (f"0 AS {name}" for name in ("variant", "start", "flanks"))
    chunks_df = materialize(
        spark.range(6000).selectExpr("id AS doc_id", digest_expr, *zero_exprs), "chunks"
    )

    with recorded(spark, tmp_path) as metrics:
        actual = rows_of(_with_first_occurrence(chunks_df), "doc_id", "first.doc_id")

    assert actual == [(i, 0 if i < 5000 else i - i % 2) for i in range(5004)]
    # Allow two extra scans: one for sampling and one to find the first chunk of each hot digest.
    assert metrics.rows_read < 3.5 * 6000
