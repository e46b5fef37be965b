"""Group rare spelling variants under much more frequent words at edit distance 1.

Each word has hundreds of candidate edits, and very few of them are in the vocabulary. Candidates
are therefore probed against broadcast Bloom filters, and only the hits are shuffled for the exact
join. Each pair is generated in one direction only, by deleting a code point or replacing it with a
higher one; insertions and the remaining replacements are the same pairs reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    when,
)

from duebook.llm.documents import document_id, document_text
from duebook.llm.edit_filters import BloomFilters, ShardLayout, PackedWords
from duebook.operators.merging import among
from duebook.operators.skew import skew_join
from duebook.sources.scratch import iterate_until, materialize

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_FILTER_HIT_SCHEMA = "word_id long, place long, length long, hash long"


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased.
    """
    pattern = f"(?<!{LETTER_PATTERN}){LETTER_PATTERN}{{{min_length},}}"
    matches = regexp_extract_all(document_text(), lit(pattern), 0)
    lowercased = translate("run", ascii_uppercase, ascii_lowercase)
    # translate() is slow, so skip it for the majority of words that are already lowercase.
    word = when(lower("run") == col("run"), col("run")).otherwise(lowercased)
    exploded = docs.select(document_id(), explode(matches).alias("run"))
    return exploded.select("doc_id", word.alias("word"))


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    words = occurrences.select("word").filter(F.length("word") >= max(min_length, 1))
    return (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def _add_filter_entries(
    batches: Iterator[pa.RecordBatch], shards: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = PackedWords(batch["word"].to_pylist())
        new_columns = [
            column.view(np.int64) for column in (words.hashes, *shards.entries(words))
        ]
        names = [*batch.schema.names, "hash", "block", "mask"]
        yield pa.record_batch([*batch.columns, *new_columns], names)


def _build_filter_bits(entries: DataFrame, blocks: range) -> np.ndarray:
    """Build the Bloom filter bit array for ``blocks``.

    Masks are aggregated on the executors, so the driver collects at most one row per block.
    """
    block_bits = (
        entries.filter(col("block").between(blocks[0], blocks[-1]))
        .groupBy("block")
        .agg(bit_or("mask").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(len(blocks), np.int64)
    bits[block_bits["block"].to_numpy() - blocks[0]] = block_bits["bits"].to_numpy()
    return bits.view(np.uint64)


def _probe_filters(
    batches: Iterator[pa.RecordBatch],
    shards: ShardLayout,
    first_block: int,
    bits: Broadcast[np.ndarray],
    alphabet: list[int],
) -> Iterator[pa.RecordBatch]:
    filters = BloomFilters(shards, first_block, bits.value)
    for batch in batches:
        words = PackedWords(batch["word"].to_pylist())
        word_ids = batch["word_id"].to_numpy()
        for edits in chain([words.deletions()], words.replacements(alphabet)):
            hits = filters.positives(edits)
            columns = [
                word_ids[hits.words],
                hits.places,
                hits.lengths,
                hits.hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, ["word_id", "place", "length", "hash"])


def _collect_alphabet(words: DataFrame) -> list[int]:
    """Collect the distinct code points in ``words``. Unicode caps these at about a million."""
    letters = words.select(
        explode(regexp_extract_all("word", lit("(?s)."), 0))
    ).distinct()
    return sorted(ord(letter) for (letter,) in letters.collect())


def index_words(
    vocabulary: DataFrame, bits_per_word: int
) -> tuple[DataFrame, ShardLayout]:
    """Return the indexed words and the Bloom filter shard layout.

    Each word gets a ``word_id``, ``length``, ``hash`` and filter entry (``block``, ``mask``).
    """
    length = F.length("word").cast("long").alias("length")
    words = materialize(vocabulary.select("word", "n", length), "vocabulary")
    shards = ShardLayout.sized_for(
        dict(words.groupBy("length").count().collect()), bits_per_word
    )
    schema = "word string, n long, length long, hash long, block long, mask long"
    entries = words.mapInArrow(partial(_add_filter_entries, shards=shards), schema)
    # The ids are stable across task retries, which read the same files in the same order.
    with_ids = entries.withColumn("word_id", monotonically_increasing_id())
    return materialize(with_ids, "word_entries"), shards


def likely_edits(
    entries: DataFrame, shards: ShardLayout, broadcast_bytes: int
) -> DataFrame:
    """Return ``word_id``, ``place``, ``length`` and ``hash`` for each Bloom filter hit.

    Filters larger than ``broadcast_bytes`` are probed in multiple passes. Each pass broadcasts one
    range of blocks and scans the words whose edits can hash into it. An edit maps to a single
    block, so it is checked in exactly one pass.
    """
    sc = entries.sparkSession.sparkContext
    alphabet = _collect_alphabet(entries)
    pass_results = [
        entries.selectExpr("word_id", "0L AS place", "length", "hash").limit(0)
    ]
    for blocks in shards.stretches(broadcast_bytes):
        bits = sc.broadcast(_build_filter_bits(entries, blocks))
        min_length, max_length = shards.lengths_in(blocks)
        words = entries.filter(col("length").between(min_length, max_length + 1))
        probe = partial(
            _probe_filters,
            shards=shards,
            first_block=blocks[0],
            bits=bits,
            alphabet=alphabet,
        )
        hits = words.select("word_id", "word").mapInArrow(probe, _FILTER_HIT_SCHEMA)
        pass_results.append(materialize(hits, "likely_edits"))
        bits.destroy()
    return reduce(DataFrame.union, pass_results)


def find_edit_neighbours(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return all word pairs at edit distance 1 (``word``, ``near``, ``near_n``) in both directions.

    The join drops Bloom filter false positives, and applying the edit rules out hash collisions.
    """
    targets = entries.selectExpr("length", "hash", "word AS near", "n AS near_n")
    candidates = edits.join(targets, ["length", "hash"]).select(
        "word_id", "place", "near", "near_n"
    )
    replacement_expr = "substr(near, int(place) + 1, length(near) - length(word) + 1)"
    return (
        candidates.join(entries.select("word_id", "word", "n"), "word_id")
        .filter(f"overlay(word, {replacement_expr}, int(place) + 1, 1) = near")
        .selectExpr(
            "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
        )
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that is itself a variant of another form.

    Uses pointer jumping, so each iteration halves the chain length.
    """

    def jump_pointers(chains: DataFrame) -> DataFrame:
        next_hops = chains.selectExpr("form AS root", "root AS further")
        return skew_join(chains, next_hops, ["root"], "left").selectExpr(
            "form",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )

    intermediate_edges = among(edges, edges.selectExpr("form AS word").distinct())
    chains = intermediate_edges.selectExpr(
        "word AS form", "form AS root", "true AS has_moved"
    )
    resolved = iterate_until(
        chains,
        jump_pointers,
        lambda df: df.filter("has_moved").isEmpty(),
        "form_chains",
    )
    return resolved.drop("has_moved")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    bits_per_word: int = 32,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    A word is included if it has at least ``min_length`` code points and ``min_count`` occurrences
    (``n``). Two words are neighbours if they differ by one inserted, deleted or replaced code point.
    A word's ``form`` is its most frequent neighbour, provided that neighbour is at least
    ``dominance`` times as frequent; ties are broken by code-point order. Its ``root`` is the last
    word in the chain of forms. ``bits_per_word`` and ``broadcast_bytes`` affect performance only.

    Null and empty words (and therefore null and empty texts) are skipped; there is no maximum word
    length. Every row counts as an occurrence, including duplicates, and other columns are ignored.
    A word without a form has a null ``form_n`` and is its own root. Empty input returns an empty
    result.
    """
    if dominance <= 1 or bits_per_word < 1:
        raise ValueError(
            "dominance must exceed 1, and bits_per_word must be at least 1"
        )
    entries, shards = index_words(
        count_words(occurrences, min_length, min_count), bits_per_word
    )
    pairs = find_edit_neighbours(
        entries, likely_edits(entries, shards, broadcast_bytes)
    )
    is_variant = f"-best.rarity >= {dominance} * n"
    forms = materialize(
        entries.select("word", "n")
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            expr("max(n) AS n"),
            expr("count(near) AS n_near"),
            expr(
                "min(struct(-near_n AS rarity, near)) FILTER (WHERE near IS NOT NULL) AS best"
            ),
        )
        .selectExpr(
            *("word", "n", "n_near"),
            f"CASE WHEN {is_variant} THEN best.near END AS form",
            f"CASE WHEN {is_variant} THEN -best.rarity END AS form_n",
        ),
        "forms",
    )
    variants = forms.filter("form IS NOT NULL")
    with_roots = skew_join(
        variants, _resolve_roots(variants.select("word", "form")), ["form"], "left"
    )
    return with_roots.unionByName(
        forms.filter("form IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )
