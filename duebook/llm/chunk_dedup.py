"""Deduplicate repeated passages using content-defined chunking.

Each text is split at the local minima of a rolling gear hash within a given radius. A boundary
depends only on nearby bytes, so a copied passage is chunked the same way at any offset.
Chunks are then compared by digest across the whole corpus, and the first occurrence is kept.
Each run of duplicate chunks is extended in both directions while it matches the first occurrence.

Chunks are shuffled once. A text is shuffled only if one of its runs could extend to a passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from duebook.llm.documents import document_id, document_text
from duebook.llm.spans import merge_adjacent_spans, once, span, total_length
from duebook.operators.key_sets import BloomFilter
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

# One pseudo-random number per byte value. The 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) >> 48 for value in range(256)], np.uint16
)

_CHUNK_SCHEMA = (
    "doc_id long, variant int, text_size int, start int, end int, digest long, flanks int,"
    " first_start int"
)
_TEXT_KEY = ["doc_id", "variant"]
_DOCS_PER_OUTPUT_BATCH = 512
# An edge is a chunk boundary plus the direction in which a match may be extended.
_EDGE_KEY = [*_TEXT_KEY, "place", "is_end"]
_HASH_WINDOW_BYTES = 16
_WHITESPACE_PATTERN = re.compile(r"[\x00-\x20]")

# A digest is a hot key at roughly 1,000 chunks or more. At the cap, their first chunks take 10 MB.
_HOT_SAMPLE_FRACTION = 1 / 128
_HOT_MIN_SAMPLE_COUNT = 8
_MAX_HOT_DIGESTS = 2**17


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``h = (h << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_chunk_boundaries(text: bytes, radius: int) -> list[int]:
    """Return the end offset of each chunk of a UTF-8 text.

    Chunks average about ``2 * radius`` bytes and are longer than ``radius``. Splitting at local
    minima gives much more uniform sizes than testing the hash against a mask, so a short passage is
    not lost inside one long chunk. Boundaries after whitespace are preferred over those inside a
    word, which in turn are preferred over those inside a multi-byte character.
    """
    if len(text) <= 2 * radius + 1:
        return [len(text)] if text else []
    data = np.frombuffer(text, np.uint8)
    penalty = (data[:-1] > 0x20).astype(np.uint32) + ((data[1:] & 0xC0) == 0x80)
    cost = (penalty << 16) | gear_hashes(data[:-1])
    window_min = _sliding_minimum(cost, radius)
    inner_cost = cost[radius:-radius]
    is_local_min = (inner_cost <= window_min[: -radius - 1]) & (
        inner_cost <= window_min[radius + 1 :]
    )
    ends = [0]
    for offset in (np.flatnonzero(is_local_min) + radius + 1).tolist():
        # Minima within one radius are ties (e.g. a repeated word); skipping them splits evenly.
        if offset - ends[-1] > radius:
            ends.append(offset)
    return [*ends[1:], len(text)]


def _compute_context_signatures(
    texts: list[bytes], chunks: dict[str, np.ndarray], min_bytes: int
) -> np.ndarray:
    """Pack two context bytes from each side of every chunk into one integer.

    To reach ``min_bytes``, a chunk must extend by at least half the shortfall on one side. The
    signature holds the outermost two bytes at that distance on each side, so a match between two
    occurrences that differ in both pairs cannot reach ``min_bytes``.
    """
    text_offsets = np.cumsum([0, *map(len, texts)])[chunks["owner"], None]
    half_shortfall = (
        np.maximum(min_bytes - (chunks["end"] - chunks["start"]) + 1, 0) // 2
    )
    low = chunks["start"] - half_shortfall
    high = chunks["end"] + half_shortfall
    positions = np.column_stack([low, low + 1, high - 2, high - 1])
    positions = text_offsets + positions.clip(0, chunks["text_size"][:, None] - 1)
    return np.frombuffer(b"".join(texts), np.uint8)[positions.ravel()].view("<i4")


def _chunk_batch(docs: pa.RecordBatch, radius: int, min_bytes: int) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    counts = []
    starts = []
    ends = []
    digests = []
    first_starts = []
    for text in texts:
        doc_ends = find_chunk_boundaries(text, radius)
        doc_starts = [0, *doc_ends][:-1]
        doc_digests = [
            xxh3_64_intdigest(text[start:end])
            for start, end in zip(doc_starts, doc_ends)
        ]
        first_starts += map({}.setdefault, doc_digests, doc_starts)
        counts.append(len(doc_digests))
        starts += doc_starts
        ends += doc_ends
        digests += doc_digests
    chunks = {
        "owner": np.repeat(np.arange(len(texts)), counts),
        "text_size": np.repeat(np.fromiter(map(len, texts), np.int32), counts),
        "start": np.array(starts, np.int32),
        "end": np.array(ends, np.int32),
        "digest": np.array(digests, np.uint64).view(np.int64),
    }
    chunks["flanks"] = _compute_context_signatures(texts, chunks, min_bytes)
    chunks["first_start"] = np.array(first_starts, np.int32)
    text_keys = docs.select(_TEXT_KEY).take(chunks.pop("owner"))
    return pa.record_batch(
        [*text_keys.columns, *chunks.values()], [*_TEXT_KEY, *chunks]
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``variant`` hash that distinguishes texts sharing an id.

    The hash is only 32 bits because it is stored on every chunk row.
    """
    return docs.select(
        document_id(), F.hash(document_text()).alias("variant"), document_text()
    )


def split_into_chunks(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100
) -> DataFrame:
    """Return one row per chunk with its byte span and digest.

    ``first_start`` is the offset of the first chunk with that digest in the same text.
    """
    if radius < 4:
        raise ValueError("the radius must cover a whole character: at least 4 bytes")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _DOCS_PER_OUTPUT_BATCH):
                yield _chunk_batch(
                    batch.slice(offset, _DOCS_PER_OUTPUT_BATCH), radius, min_bytes
                )

    return (
        _prepare_texts(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(chunk_partition, _CHUNK_SCHEMA)
    )


def _with_first_occurrence(chunks: DataFrame) -> DataFrame:
    """Keep chunks whose digest occurs more than once and add its first occurrence as ``first``.

    Chunks are compared in a window partitioned by digest. To avoid skew, the first occurrences of
    hot digests are precomputed with map-side aggregation and broadcast, so their windows can also
    be partitioned by document. Hot digests are detected by sampling, which does not affect the
    result.
    """
    first_chunk = F.min(struct(*_TEXT_KEY, "start", "flanks"))
    sample_counts = (
        chunks.sample(_HOT_SAMPLE_FRACTION, seed=0).groupBy("digest").count()
    )
    hot_digests = sample_counts.filter(col("count") >= _HOT_MIN_SAMPLE_COUNT).orderBy(
        desc("count"), "digest"
    )
    hot_digests = materialize(
        hot_digests.limit(_MAX_HOT_DIGESTS).select("digest"), "hot_digests"
    )
    hot_chunks = (
        chunks.filter(BloomFilter(hot_digests).may_hold())
        .groupBy("digest")
        .agg(first_chunk.alias("first"))
    )
    hot_chunks = materialize(
        hot_chunks.join(broadcast(hot_digests), "digest"), "hot_chunks"
    )
    is_hot = col("first").isNotNull()
    digest_window = Window.partitionBy("digest", when(is_hot, col("doc_id")))
    occurrence_columns = {
        "is_repeated": is_hot | (count("*").over(digest_window) > 1),
        "first": coalesce("first", first_chunk.over(digest_window)),
    }
    flagged = chunks.join(broadcast(hot_chunks), "digest", "left").withColumns(
        occurrence_columns
    )
    return flagged.filter("is_repeated").drop("is_repeated")


def _find_duplicate_chunks(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Collect each text's chunks that occur more than once in the corpus into sorted ``hits``.

    Later occurrences reference their source, and ``may_grow`` flags whether the chunk alone could
    extend to a passage. ``text_size`` is set only where needed: if the text is short or ends in a
    hit. Otherwise it is null.
    """
    context_matches = [
        f"(flanks ^ first.flanks) & {mask} = 0" for mask in (0xFFFF, ~0xFFFF)
    ]
    # A repeat within a text (``echo`` < 0) has its source in that text, but ``first`` may belong
    # to another text with the same id.
    is_other_variant = "NOT is_copied AND variant != first.variant"
    duplicate_exprs = {
        "source_id": "first.doc_id",
        "source_variant": "if(is_copied, first.variant, variant)",
        "shift": "if(is_copied, first.start - start, echo)",
        "may_grow": " OR ".join(
            [*context_matches, is_other_variant, f"text_size BETWEEN 1 AND {min_bytes}"]
        ),
    }
    fields = (
        f"if(is_copied OR echo < 0, {sql}, NULL) AS {name}"
        for name, sql in duplicate_exprs.items()
    )
    hits_sql = f"sort_array(collect_set(struct(start, start + length AS end, {', '.join(fields)})))"
    # Zeros and small integers compress well, which keeps the shuffle small.
    compact_chunks = chunks.selectExpr(
        *("digest", *_TEXT_KEY, "flanks", "start", "end - start AS length"),
        "first_start - start AS echo",
        f"if(end = text_size OR text_size < {min_bytes}, text_size, 0) AS text_size",
    )
    return (
        _with_first_occurrence(compact_chunks)
        .withColumn("is_copied", expr("doc_id > first.doc_id"))
        .groupBy(*_TEXT_KEY)
        .agg(
            expr("nullif(max(text_size), 0) AS text_size"), expr(f"{hits_sql} AS hits")
        )
    )


def _get_run_edges(duplicate_chunks: DataFrame) -> DataFrame:
    """Return both edges of each ``run`` of duplicate chunks that could extend to a passage.

    ``source`` is the corresponding edge in the first occurrence.
    """

    def get_run_endpoints(hits: Column) -> Column:
        heads = F.filter(
            hits, lambda hit, i: ~hit.start.eqNullSafe(get(hits, i - 1).end)
        )
        tails = F.filter(
            hits, lambda hit, i: ~hit.end.eqNullSafe(get(hits, i + 1).start)
        )
        return zip_with(
            heads, tails, lambda a, b: struct(a.alias("head"), b.alias("tail"))
        )

    later_hits = F.filter("hits", lambda hit: hit.source_id.isNotNull())
    return (
        duplicate_chunks.select(
            *_TEXT_KEY, "text_size", inline(once(later_hits, get_run_endpoints))
        )
        .filter("head.start != tail.start OR head.may_grow")
        .selectExpr(
            "struct(doc_id, variant, text_size, head.start, tail.end) AS run",
            "stack(2, head, head.start, false, tail, tail.end, true) AS (hit, place, is_end)",
        )
        .selectExpr(
            "run",
            "struct(run.doc_id, run.variant, place, is_end) AS edge",
            "struct(hit.source_id AS doc_id, hit.source_variant AS variant,"
            " place + hit.shift AS place, is_end) AS source",
        )
    )


def _get_edge_context(
    text: bytes, boundaries: list[int], offset: int, is_end: bool, radius: int
) -> str:
    """Return the text after an end edge, or the reversed text before a start edge.

    The context is long enough that any longer match would make the adjacent chunk match too.
    """
    margin = radius + _HASH_WINDOW_BYTES
    if is_end:
        next_boundary = boundaries[
            min(bisect_right(boundaries, offset), len(boundaries) - 1)
        ]
        return text[offset : next_boundary + margin].decode(errors="ignore")
    previous_boundary = boundaries[max(bisect_left(boundaries, offset) - 1, 0)]
    return text[max(previous_boundary - margin, 0) : offset].decode(errors="ignore")[
        ::-1
    ]


def _common_extension_length(own: str, source: str, is_end: bool) -> int:
    """Return the byte length of the common prefix of two edge contexts.

    In whitespace-delimited text, the prefix is trimmed so that no word is split.
    """
    prefix = commonprefix([own, source])
    if (
        prefix != own
        and not _WHITESPACE_PATTERN.match(own, len(prefix))
        and _WHITESPACE_PATTERN.search(own)
    ):
        partial_word = _WHITESPACE_PATTERN.split(prefix)[-1]
        # As with chunk boundaries, whitespace belongs to the preceding word.
        prefix = prefix.removesuffix(partial_word)[: None if is_end else -1]
    return len(prefix.encode())


def _might_contain_text(materialized_df: DataFrame) -> Column:
    """Return a Bloom filter predicate on the table's ``doc_id`` values, with few false positives."""
    return BloomFilter(materialized_df.select("doc_id")).may_hold()


def _with_match_extension(texts: DataFrame, edges: DataFrame, radius: int) -> DataFrame:
    """Add ``growth``, the number of bytes beyond each edge that also match its source."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = []
            for text, doc_edges in zip(batch["text"], batch["edges"].to_pylist()):
                data = text.as_py()
                boundaries = [0, *find_chunk_boundaries(data, radius)]
                contexts += [
                    _get_edge_context(
                        data, boundaries, edge["place"], edge["is_end"], radius
                    )
                    for edge in doc_edges
                ]
            context_array = pa.array(contexts, pa.string())
            yield pa.record_batch(
                {"edge": batch["edges"].flatten(), "beyond": context_array}
            )

    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch["beyond"],
                batch["original"],
                batch["edge"].field("is_end"),
            )
            lengths = pa.array(
                map(
                    _common_extension_length,
                    *(column.to_pylist() for column in columns),
                ),
                pa.int32(),
            )
            yield batch.select(["run", "edge", "source"]).append_column(
                "growth", lengths
            )

    is_interior = expr("edge.place > 0 AND NOT edge.place <=> run.text_size")
    interior_edges = edges.filter(is_interior)
    terminal_edges = edges.filter(~is_interior).withColumn("growth", lit(0))
    stacked_edges = interior_edges.selectExpr(
        "stack(2, edge, false, source, true) AS (edge, is_source)"
    )
    text_edges = stacked_edges.select("edge.*", "is_source").groupBy(*_TEXT_KEY)
    text_edges = text_edges.agg(
        collect_set(struct(*_EDGE_KEY, "is_source")).alias("edges")
    )
    text_edges, edge_type = (
        materialize(text_edges, "text_edges"),
        text_edges.schema["edges"].dataType,
    )
    edge_contexts = materialize(
        skew_join(texts.filter(_might_contain_text(text_edges)), text_edges, _TEXT_KEY)
        .select(col("text").cast("binary"), "edges")
        .mapInArrow(
            extract_contexts,
            f"edge {edge_type.elementType.simpleString()}, beyond string",
        )
        .select(
            col("edge").dropFields("is_source").alias("edge"),
            "beyond",
            "edge.is_source",
        )
        .distinct(),
        "beyond_edges",
    )
    source_contexts = edge_contexts.filter("is_source").selectExpr(
        "edge AS source", "beyond AS original"
    )
    context_pairs = interior_edges.join(
        edge_contexts.filter("NOT is_source").drop("is_source"), "edge"
    )
    context_pairs = skew_join(context_pairs, source_contexts, ["source"])
    return context_pairs.mapInArrow(
        compare_contexts, terminal_edges.schema.toNullable()
    ).union(terminal_edges)


def _get_passage_spans(extended_edges: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of extended runs that are long enough, plus their source-side extensions."""
    source_span_sql = """struct(
        source.doc_id, source.variant, source.place - if(source.is_end, 0, growth) AS start,
        source.place + if(source.is_end, growth, 0) AS end, false AS is_later
    )"""
    run_span_sql = "struct(run.doc_id, run.variant, start, end, true AS is_later)"
    return (
        extended_edges.groupBy("run")
        .agg(
            expr("min(edge.place - growth) FILTER (WHERE NOT edge.is_end) AS start"),
            expr("max(edge.place + growth) FILTER (WHERE edge.is_end) AS end"),
            expr(
                f"collect_list({source_span_sql}) FILTER (WHERE growth > 0) AS sources"
            ),
        )
        .filter(f"end - start >= least({min_bytes}, run.text_size)")
        .selectExpr(f"inline(concat(sources, array({run_span_sql})))")
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Sorting starts and ends separately preserves gaps."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(
                get(sorted_spans, i).end < get(sorted_spans, i + 1).start, lit(True)
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_after(i - 1))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap_after(i))
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    starts, ends = (sort_array(spans.getField(name)) for name in ("start", "end"))
    return once(zip_with(starts, ends, span), merge)


def _find_duplicate_spans(docs: DataFrame, radius: int, min_bytes: int) -> DataFrame:
    """Return one row per text that contains repeated passages.

    ``repeated`` holds the spans of all occurrences, and ``removed`` only those of later ones.
    """
    chunks = materialize(split_into_chunks(docs, radius, min_bytes), "chunks")
    duplicate_chunks = materialize(
        _find_duplicate_chunks(chunks, min_bytes), "repeated_chunks"
    )
    extended_edges = _with_match_extension(
        _prepare_texts(docs),
        materialize(_get_run_edges(duplicate_chunks), "edges"),
        radius,
    )
    runs = duplicate_chunks.select(
        *_TEXT_KEY, "text_size", inline(merge_adjacent_spans(col("hits")))
    )
    byte_span = span(col("start"), col("end"))
    min_length = least(lit(min_bytes), "text_size")
    return (
        runs.unionByName(
            _get_passage_spans(extended_edges, min_bytes), allowMissingColumns=True
        )
        .groupBy(*_TEXT_KEY)
        .agg(
            F.max("text_size").alias("text_size"),
            _merge_overlapping_spans(collect_set(byte_span)).alias("repeated"),
            _merge_overlapping_spans(
                collect_set(when(col("is_later"), byte_span))
            ).alias("removed"),
        )
        .withColumn(
            "repeated",
            F.filter("repeated", lambda run: run.end - run.start >= min_length),
        )
        .filter(size("repeated") > 0)
        .drop("text_size")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted byte spans from ``text``."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans.getField("end"), 0)
        ends = array_append(spans.getField("start"), length(data))
        segments = zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return array_join(segments, "")

    return when(size(spans) > 0, once(text.cast("binary"), concat_remaining)).otherwise(
        text
    )


def remove_repeated_passages(
    docs: DataFrame, radius: int = 20, min_bytes: int = 100
) -> DataFrame:
    """Remove passages that occur earlier in the same text or in a document with a smaller id.

    A passage is a run of duplicate chunks plus the surrounding words that also match. It must be at
    least ``min_bytes`` long or cover the whole text, so common phrases within a text are kept, as
    is an isolated chunk with a 64-bit digest collision. Duplicates that do not contain a complete
    chunk are not detected.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_spans`` (UTF-8 byte
    offsets into the original), ``removed_bytes``, and ``repeated_bytes``, which also counts the
    retained first occurrences. Other columns are ignored.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are not
    deduplicated against each other, so identical rows get the same result. Rows with a null id
    cannot be ordered and are returned unchanged. Empty input produces an empty result.
    """
    passages = materialize(_find_duplicate_spans(docs, radius, min_bytes), "passages")
    texts = _prepare_texts(docs)
    is_candidate = _might_contain_text(passages)
    candidates = skew_join(texts.filter(is_candidate), passages, _TEXT_KEY, "left")
    removed, repeated = (coalesce(name, array()) for name in ("removed", "repeated"))
    return candidates.unionByName(
        texts.filter(~is_candidate), allowMissingColumns=True
    ).select(
        "doc_id",
        _remove_spans(col("text"), removed).alias("text"),
        removed.alias("removed_spans"),
        total_length(removed).alias("removed_bytes"),
        total_length(repeated).alias("repeated_bytes"),
    )
