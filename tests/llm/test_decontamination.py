import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit, split

from duebook.llm.decontamination import detect_contamination, shared_spans, winnow
from duebook.llm.queries import benchmark_decontamination, read_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, frame, physical_plan, rows_of
from tests.work import recorded, without_broadcasts

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, *rows):
    return with_clashing_columns(frame(spark, "item_id LONG, text STRING", *rows))


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination_report(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def test_reports_expected_hits_and_spans(spark):
    benchmark = make_benchmark_df(
        spark,
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (10, "Él come"),
        (None, "no name"),
        (3, None),
        (4, "?!"),
    )
    docs = documents(
        spark,
        (1, "So: TWO, three-four five_six seven\neight nine ten (eleven) end"),
        (2, "one two three four five six seven eight nine gap ten eleven twelve"),
        (3, f"Él COME; él come. {BENCHMARK_ITEM}"),
        (4, "with no name"),
        (5, None),
        (6, ""),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, "another text of that id"),
        (None, "Él come"),
        (8, f"{generate_text('long', 100_000)} {BENCHMARK_ITEM}"),
    )
    result = detect_contamination(docs, benchmark)
    assert rows_of(result, *REPORT_COLUMNS, "hit_spans") == [
        (None, 2, 2, [10], [(0, 2)]),
        (1, 12, 10, [7], [(1, 11)]),
        (2, 13, 0, [], []),
        (3, 16, 14, [7, 10], [(0, 2), (4, 16)]),
        (4, 3, 2, [], [(1, 3)]),
        (5, 0, 0, [], []),
        (6, 0, 0, [], []),
        (7, 5, 0, [], []),
        (7, 12, 12, [7], [(0, 12)]),
        (7, 12, 12, [7], [(0, 12)]),
        (8, 100_012, 12, [7], [(100_000, 100_012)]),
    ]


@pytest.mark.parametrize(
    ("lengths", "broadcast_bytes"), [((10, 11, 25, 40), 2**20), ((4, 7, 9, 30), 0)]
)
def test_finds_all_spans_with_many_hash_ties(spark, lengths, broadcast_bytes):
    rng = Random(0)
    docs = [(i, " ".join(rng.choices("aab", k=rng.randrange(60)))) for i in range(300)]
    items = [
        (i, " ".join(rng.choices("abb", k=size))) for i, size in enumerate(lengths * 2)
    ]
    items.append((99, "a " * 14))

    result = detect_contamination(
        documents(spark, *docs),
        make_benchmark_df(spark, *items),
        broadcast_bytes=broadcast_bytes,
    )

    expected = list(reference_contamination_report(docs, items))
    assert any(0 < n_hit < n_words for _, n_words, n_hit, _ in expected)
    assert_same_rows(rows_of(result, *REPORT_COLUMNS), expected)


def test_winnowing_covers_every_window_at_expected_density(spark):
    words_df = spark.range(1).select(
        split(lit(generate_text("dense", 3000)), " ").alias("words")
    )
    fingerprints = winnow(words_df.withColumn("gram", lit(5)), {5: 6}, 10)
    positions = [position for (position,) in rows_of(fingerprints, "position")]
    assert all(
        0 < b - a <= 6
        for a, b in zip([-1, *positions], [*positions, 2996], strict=True)
    )
    assert len(positions) == pytest.approx(3000 * 2 / 7, rel=0.1)


def test_matching_uses_broadcast_join_without_shuffle_or_python_udfs(spark):
    plan = physical_plan(
        shared_spans(
            documents(spark, (1, BENCHMARK_ITEM)),
            make_benchmark_df(spark, (1, BENCHMARK_ITEM)),
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_items_of_every_length_are_found_in_one_scan(spark, tmp_path):
    words = BENCHMARK_ITEM.split()
    items = [(size, " ".join(words[-size:])) for size in range(1, 13)]
    docs = [(size, " ".join(["so", *words[-size:], "too"])) for size in range(1, 13)]
    documents(spark, *docs).write.parquet(str(tmp_path / "documents.parquet"))
    docs_df = read_table(spark, str(tmp_path), "documents")
    benchmark_df = make_benchmark_df(spark, *items)

    plan = physical_plan(shared_spans(docs_df, benchmark_df))

    assert len(re.findall("ReadSchema: .*text:string", plan)) == 1
    assert plan.count("regexp_extract_all") == 1
    actual = rows_of(detect_contamination(docs_df, benchmark_df), *REPORT_COLUMNS)
    assert actual == list(reference_contamination_report(docs, items))


def test_shuffle_stays_small_for_large_benchmark_with_common_phrase(spark, tmp_path):
    session = without_broadcasts(spark)
    common_phrase = "which of the following statements is not true of"
    items = [(i, f"q{i} {common_phrase} a{i}") for i in range(5000)]
    docs = [
        (i, f"{generate_text(i, 1500)} {common_phrase} a{i * 40}") for i in range(300)
    ]
    tables = documents(session, *docs), make_benchmark_df(session, *items)

    with recorded(session, tmp_path) as metrics:
        actual = rows_of(
            detect_contamination(*tables, broadcast_bytes=0), *REPORT_COLUMNS
        )

    assert actual == list(reference_contamination_report(docs, items))
    assert sum(bool(ids) for *_, ids in actual) == 125
    assert metrics.bytes_shuffled < sum(len(text) for _, text in docs) / 2
    assert metrics.rows_shuffled < len(docs) * len(items) / 20


def test_handles_empty_tables(spark):
    unmatched = detect_contamination(
        documents(spark, (1, BENCHMARK_ITEM)), make_benchmark_df(spark)
    )
    assert rows_of(unmatched, *REPORT_COLUMNS) == [(1, 12, 0, [])]
    assert detect_contamination(
        documents(spark), make_benchmark_df(spark, (1, BENCHMARK_ITEM))
    ).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = rows_of(read_table(spark, sample_dir, "benchmark"))

    def hash_ids(ids):
        return sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids in reference_contamination_report(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert rows_of(benchmark_decontamination(spark, sample_dir)) == expected
