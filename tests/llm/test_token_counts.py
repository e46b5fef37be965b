import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from duebook.llm.queries import read_table, sentence_token_counts
from duebook.llm.token_counts import (
    allocate_tokens,
    attribute_tokens,
    fields,
    split_sentences,
)
from tests.llm.corpora import documents
from tests.support import frame, rows_of


@pytest.fixture(scope="module")
def by_offsets():
    """Return a reference counter of tokens per section, using the majority rule.

    It uses Hugging Face tokenizer offsets for the same vocabulary as an independent check.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None

    def count_section_tokens(text, sections):
        char_to_section = [
            i for i, sec in enumerate(sections) for _ in range(sec.start, sec.end)
        ]
        counts = [0] * len(sections)
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            section_ids = char_to_section[start:end]
            counts[max(section_ids, key=section_ids.count)] += 1
        return counts

    return count_section_tokens


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [2, 0, 1, 1, 0]),
        ("last", [1, 0, 1, 1, 1]),
        ("majority", [2, 0, 0, 2, 0]),
    ],
)
def test_each_rule_assigns_boundary_crossing_token_to_one_section(rule, expected):
    token_bounds = np.array([0, 2, 4, 8, 11])
    section_bounds = np.array([0, 3, 3, 5, 10, 11])
    counts, n_crossing = allocate_tokens(
        token_bounds[:-1], token_bounds[1:], section_bounds, rule
    )
    assert (counts.tolist(), n_crossing) == (expected, 3)


def test_record_tokens_are_attributed_to_fields(spark):
    records_df = frame(
        spark,
        "doc_id LONG, a STRING, b STRING",
        (1, "Hel", "lo world"),
        (2, None, "Hello"),
    )
    counts_df = attribute_tokens(records_df, fields("a", "b", separator=""))
    assert rows_of(counts_df) == [
        (1, 2, 1, [("a", 0, 3, 1), ("b", 3, 11, 1)]),
        (2, 1, 0, [("a", 0, 0, 0), ("b", 0, 5, 1)]),
    ]


def test_attribute_tokens_handles_edge_case_rows(spark, by_offsets):
    edge_case_text = "語🙂. Año\n\n<|endoftext|>?! \N{ZERO WIDTH JOINER}x...y"
    docs_df = documents(
        spark,
        (1, edge_case_text),
        (2, None),
        (3, ""),
        (None, "Hi. Ho"),
        *[(4, "Hi. Ho")] * 2,
        (5, "Hello" + " world" * 300_000),
        (6, " " * 1_200_000 + "x"),
    )
    rows = rows_of(attribute_tokens(docs_df, split_sentences(col("text"))))

    expected_totals = [
        (None, 3),
        (2, 0),
        (3, 0),
        (4, 3),
        (4, 3),
        (5, 300_001),
        (6, 1_200_000),
    ]
    assert [row[:2] for row in rows if row[0] != 1] == expected_totals
    assert rows[0][2:] == (1, [("sentence", 0, 4, 2), ("sentence", 4, 6, 1)])
    sections = rows[1][3]
    assert [section.n_tokens for section in sections] == by_offsets(
        edge_case_text, sections
    )


def test_accepts_empty_input_and_rejects_unknown_rule(spark):
    assert attribute_tokens(documents(spark), fields("text")).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(documents(spark), fields("text"), rule="nearest")


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample_dir, by_offsets):
    texts = dict(rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    rows = sentence_token_counts(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, _, sections in rows:
        expected = by_offsets(texts[doc_id], sections)
        assert [section.n_tokens for section in sections] == expected
        assert (n_tokens, sections[-1].end) == (sum(expected), len(texts[doc_id]))
