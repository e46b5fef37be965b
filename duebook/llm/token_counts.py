"""Count tokens per section or field from a single tokenization of the whole document.

Tokens can cross section boundaries, so encoding sections separately would not produce the tokens a
model actually sees. Instead, the full text is encoded, each token is mapped back to its character
offsets, and the token spans are joined to the section spans.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from duebook.llm.documents import document_id

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

ALLOCATION_RULES = ("majority", "first", "last")

# The regex lookahead overflows the tokenizer's stack at about 1M consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 2**18
_WHITESPACE_RUN_PATTERN = re.compile(r"\s{64,}")
_DOCS_PER_OUTPUT_BATCH = 512
_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def _make_section(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def split_sentences(text: Column) -> Column:
    """Split into sections at sentence terminators and newlines, keeping trailing whitespace."""
    sentences = regexp_extract_all(text, lit(r"(?s)(?=.)[^.!?\n]*[.!?\n]*\s*"), 0)
    return transform(
        sentences, lambda sentence: _make_section(lit("sentence"), sentence)
    )


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = [
        concat_ws("", name, lit(suffix)) for name, suffix in zip(columns, suffixes)
    ]
    return array(*map(_make_section, map(lit, columns), texts))


class OffsetEncoder:
    """Byte-level BPE tokenizer with offset mapping, built from a tiktoken rank file's contents."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._chars_begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._continues_char = np.zeros_like(self._chars_begun)
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token, rank in ranks.items():
            self._chars_begun[rank] = len(token.translate(None, continuation_bytes))
            self._continues_char[rank] = token[:1] in continuation_bytes

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points.

        A code point split across several tokens is included in each of their spans.
        """
        runs = (
            _WHITESPACE_RUN_PATTERN.finditer(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else ()
        )
        split_points = [
            pos for run in runs for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        ]
        tokens = np.concatenate(
            [
                self._encoding.encode_to_numpy(text[start:end], disallowed_special=())
                for start, end in pairwise([0, *split_points, len(text)])
            ]
        )
        char_counts = self._chars_begun.take(tokens)
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._continues_char.take(tokens), ends


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Assign token spans to the sections delimited by ``boundaries``.

    Returns the token count per section and the number of tokens that cross a boundary.
    """
    first_section = np.searchsorted(boundaries, starts, side="right") - 1
    last_section = np.searchsorted(boundaries, ends, side="left") - 1
    crossing = np.flatnonzero(first_section < last_section)
    assignments = last_section if rule == "last" else first_section
    if rule == "majority" and len(crossing):
        section_counts = last_section[crossing] - first_section[crossing] + 1
        offsets = np.cumsum(section_counts) - section_counts
        token_idx = np.repeat(crossing, section_counts)
        section_idx = (
            first_section[token_idx]
            + np.arange(len(token_idx))
            - np.repeat(offsets, section_counts)
        )
        overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1])
        overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
        assignments[crossing] = section_idx[
            np.lexsort((section_idx, -overlap, token_idx))[offsets]
        ]
    return np.bincount(assignments, minlength=len(boundaries) - 1), len(crossing)


def _attribute_batch(
    docs: pa.RecordBatch, encoder: OffsetEncoder, rule: str
) -> pa.RecordBatch:
    names, texts = docs["sections"].flatten().flatten()
    section_texts = [text.decode(errors="replace") for text in texts.to_pylist()]
    offsets = np.append(0, np.cumsum(docs["sections"].value_lengths())).astype(np.int32)
    starts, ends, token_counts = np.zeros((3, len(section_texts)), np.int64)
    totals, crossing_counts = np.zeros((2, docs.num_rows), np.int64)
    for row, (low, high) in enumerate(pairwise(offsets.tolist())):
        doc_sections = section_texts[low:high]
        boundaries = np.cumsum([0, *map(len, doc_sections)])
        spans = encoder.spans("".join(doc_sections))
        token_counts[low:high], crossing_counts[row] = allocate_tokens(
            *spans, boundaries, rule
        )
        starts[low:high], ends[low:high], totals[row] = (
            boundaries[:-1],
            boundaries[1:],
            len(spans[0]),
        )
    sections = pa.StructArray.from_arrays(
        [names, starts, ends, token_counts], ["name", "start", "end", "n_tokens"]
    )
    return pa.record_batch(
        [
            docs["doc_id"],
            totals,
            crossing_counts,
            pa.ListArray.from_arrays(offsets, sections),
        ],
        ["doc_id", "n_tokens", "n_crossing", "sections"],
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing`` and token counts in ``sections`` per row.

    ``sections`` is an array of (``name``, ``text``) structs whose texts concatenate to the document,
    as produced by ``split_sentences`` or ``fields``. ``vocabulary`` is the path to a rank file, by
    default in the ``TOKENIZER_DIR`` directory. It is read on the driver and shipped to executors.

    Each token is assigned to exactly one section. Depending on ``rule``, a token that crosses a
    boundary goes to the section containing the ``majority`` of its characters (the earlier one on a
    tie), its ``first`` character, or its ``last`` character. Special tokens are encoded as ordinary
    text.

    Null texts and sections are treated as empty and have no tokens. Long texts are encoded in full,
    except that they are split after every 262,144 consecutive whitespace characters. Rows are
    counted independently, even if their ids are null or duplicated. Empty input returns an empty
    result. Other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {ALLOCATION_RULES}")
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    rank_file = path.read_bytes()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or OffsetEncoder(rank_file)
            for offset in range(0, batch.num_rows, _DOCS_PER_OUTPUT_BATCH):
                yield _attribute_batch(
                    batch.slice(offset, _DOCS_PER_OUTPUT_BATCH), encoder, rule
                )

    def cast_to_binary(section: Column) -> Column:
        return _make_section(
            section["name"], coalesce(section["text"], lit("")).cast("binary")
        )

    binary_sections = coalesce(transform(sections, cast_to_binary), array()).alias(
        "sections"
    )
    return docs.select(document_id(), binary_sections).mapInArrow(
        count_tokens, _RESULT_SCHEMA
    )
