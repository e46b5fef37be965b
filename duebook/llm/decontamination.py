"""Detect benchmark passages in training documents using winnowing.

Winnowing keeps the minimum hash in each sliding window of k-gram hashes (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Two texts that share a long enough
span select the same k-gram from it, so a join on these fingerprints has no false negatives. Each
match is then expanded to the surrounding word windows, which are verified against the benchmark
items' windows to make the result exact. Both steps deduplicate across items, so a phrase shared by
thousands of items adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from duebook.llm.documents import document_key, document_text, pack_row
from duebook.llm.spans import merge_adjacent_spans, span, total_length
from duebook.operators.key_sets import BloomFilter
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

# ASCII alphanumerics and all non-ASCII characters. Named classes match faster than ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Upper bound on the size of a broadcast row, excluding its text.
_ESTIMATED_ROW_BYTES = 96


def _tokenize() -> Column:
    lowercased = translate(document_text(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def winnow(
    texts: DataFrame, window_sizes: Mapping[int, int], span_words: int
) -> DataFrame:
    """Explode the ``words`` array into one row per fingerprint, with its surrounding words.

    ``gram`` is a row's k-gram length, and ``window_sizes`` maps each length to its window size.
    A fingerprint is the minimum hash in a window, the rightmost on a tie. ``after`` holds the words
    starting with the k-gram at ``position``; ``before`` holds the preceding words in reverse order.
    """
    passthrough_columns = [name for name in texts.columns if name != "words"]
    words, gram, window, hashes, window_start, position = map(
        col, ("words", "gram", "window", "hashes", "first", "position")
    )

    def index_range(count: Column) -> Column:
        return when(count > 0, sequence(lit(0), count - 1))

    def hash_grams(length: int) -> Column:
        def hash_gram_at(i: Column) -> Column:
            next_words = (get(words, i + step) for step in range(1, length))
            return xxhash64(get(words, i), *next_words)

        return transform(index_range(size(words) - length + 1), hash_gram_at)

    def lookup_by_gram(values: Mapping[int, Column | int]) -> Column:
        return coalesce(
            *(when(gram == length, value) for length, value in values.items())
        )

    steps = range(max(window_sizes.values()))
    window_hashes = [
        when(step < window, get(hashes, window_start + step)) for step in steps
    ]
    min_hash = least(*window_hashes) if len(steps) > 1 else window_hashes[0]
    min_offset = coalesce(
        *(when(window_hashes[i] == min_hash, i) for i in reversed(steps))
    )
    # The minimum is new if it just entered the window or the previous minimum just left it.
    incoming_hash = get(hashes, window_start + window - 1)
    outgoing_hash = get(hashes, window_start - 1)
    is_new_min = (
        (window_start == 0) | (incoming_hash == min_hash) | (outgoing_hash < min_hash)
    )
    lookback = least(position, span_words - gram)
    return (
        texts.withColumn("window", lookup_by_gram(window_sizes))
        .withColumn(
            "hashes",
            lookup_by_gram({length: hash_grams(length) for length in window_sizes}),
        )
        .withColumn("first", explode(index_range(size(hashes) - window + 1)))
        .filter(is_new_min)
        .select(
            *passthrough_columns,
            words,
            min_hash.alias("fingerprint"),
            (window_start + min_offset).alias("position"),
        )
        .withColumn(
            "before", reverse(F.slice(words, position - lookback + 1, lookback))
        )
        .withColumn("after", F.slice(words, position + 1, span_words))
        .drop("words")
    )


def _prepare_benchmark_items(benchmark: DataFrame, span_words: int) -> DataFrame:
    """Tokenize items and drop empty ones. A hit requires ``needed`` consecutive matching words."""
    match_length = least(size("words"), lit(span_words))
    return (
        benchmark.select("item_id", _tokenize())
        .withColumn("needed", match_length)
        .filter("needed > 0")
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    starts = items.withColumn(
        "start", expr("explode(sequence(1, size(words) - needed + 1))")
    )
    return starts.selectExpr(
        "item_id", "array_join(slice(words, start, needed), ' ') AS passage"
    )


def _match_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Join document fingerprints to benchmark item fingerprints.

    If the benchmark is too large to broadcast, a Bloom filter drops non-matches before the shuffle.
    """
    if item_fingerprints.count() * _ESTIMATED_ROW_BYTES <= broadcast_bytes:
        return doc_fingerprints.join(broadcast(item_fingerprints), "fingerprint")
    candidates = doc_fingerprints.filter(
        BloomFilter(item_fingerprints.select("fingerprint")).may_hold()
    )
    return skew_join(candidates, item_fingerprints, ["fingerprint"])


def _expand_matches_to_windows(matches: DataFrame) -> DataFrame:
    """Return every word window containing a matched k-gram, for each of its items' lengths."""
    words_sql = (
        "concat(reverse(slice(before, 1, lead)), slice(after, 1, needed - lead))"
    )
    return (
        matches.withColumn("needed", explode("lengths"))
        .withColumn(
            "lead",
            expr("explode(sequence(0, least(size(before), abs(needed - gram))))"),
        )
        .filter("needed >= gram AND size(after) >= needed - lead")
        .selectExpr(
            "key",
            f"array_join({words_sql}, ' ') AS passage",
            "position - lead AS start",
            "position - lead + needed AS end",
        )
    )


def shared_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = 10,
    gram_words: int = 5,
    broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return the word spans (``key``, ``passage``, ``start``, ``end``) shared with any item.

    The result has every occurrence of ``span_words`` consecutive words of an item, or of the whole
    item if it is shorter, and may contain duplicates. Documents are scanned and tokenized once,
    regardless of item lengths. The benchmark's fingerprints and windows are each broadcast if they
    fit in ``broadcast_bytes``. Otherwise only the words around matches are shuffled for the join.
    """
    if not 1 <= gram_words <= span_words:
        raise ValueError("gram_words must be from 1 to span_words")
    gram = least("needed", lit(gram_words))
    items = materialize(
        _prepare_benchmark_items(benchmark, span_words).withColumn("gram", gram),
        "items",
    )
    # Items shorter than a k-gram need shorter k-grams, and short items need smaller windows.
    min_match_lengths = dict(items.groupBy("gram").min("needed").collect()) or {
        gram_words: span_words
    }
    window_sizes = {
        gram: match_length - gram + 1
        for gram, match_length in sorted(min_match_lengths.items())
    }
    item_fingerprints = winnow(items, window_sizes, span_words).groupBy("fingerprint")
    item_fingerprints = materialize(
        item_fingerprints.agg(collect_set("needed").alias("lengths")),
        "item_fingerprints",
    )
    passages = materialize(
        _build_item_windows(items).select("passage").distinct(), "item_passages"
    )
    [passage_bytes] = passages.agg(
        F.sum(octet_length("passage") + _ESTIMATED_ROW_BYTES)
    ).first()
    if (passage_bytes or 0) <= broadcast_bytes:
        passages = broadcast(passages)
    texts = docs.select(document_key(), _tokenize()).withColumn(
        "gram", explode(lit([*window_sizes]))
    )
    matches = _match_fingerprints(
        winnow(texts, window_sizes, span_words), item_fingerprints, broadcast_bytes
    )
    return skew_join(_expand_matches_to_windows(matches), passages, ["passage"])


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10, **options: int
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and sorted
    ``item_ids``. Spans are zero-based word offsets. Matching is case-insensitive for A to Z only.
    ``options`` are passed to ``shared_spans``.

    Null and empty texts have no words in either input, and long texts are never truncated.
    Rows with a null or duplicate ``doc_id`` are evaluated on their own text. Duplicate item ids are
    listed once; items with a null id produce hits but are not listed. An empty benchmark produces
    no hits, and empty ``docs`` produce no rows. Other columns are ignored.
    """
    word_spans = transform(sort_array(collect_set("word")), lambda i: span(i, i + 1))
    spans = materialize(
        shared_spans(docs, benchmark, span_words, **options), "shared_spans"
    )
    item_windows = _build_item_windows(
        _prepare_benchmark_items(benchmark, span_words)
    ).distinct()
    matched_items = skew_join(
        spans.select("key", "passage").distinct(), item_windows, ["passage"]
    )
    hits = (
        spans.selectExpr("key", "explode(sequence(start, end - 1)) AS word")
        .unionByName(matched_items.drop("passage"), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            merge_adjacent_spans(word_spans).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = (
        regexp_count(document_text(), lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    hit_spans = coalesce("hit_spans", array())
    return skew_join(
        docs.select(document_key(), n_words), hits, ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        total_length(hit_spans).alias("n_hit"),
        hit_spans.alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``detect_contamination`` finds no hits."""
    contaminated_keys = materialize(
        shared_spans(docs, benchmark, **options).select("key").distinct(), "leaks"
    )
    return skew_join(
        pack_row(docs, document_key()), contaminated_keys, ["key"], "anti"
    ).select("doc.*")
