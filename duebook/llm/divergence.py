"""Measure term distribution divergence between corpus sources and find their distinctive terms.

Within a language, each source assigns every vocabulary term a smoothed probability (``share``), in
parts per billion. The divergence of two sources is the triangular discrimination: the sum over all
terms of (p - q)^2 / (p + q). All arithmetic is on integers, so results are independent of
partitioning.

Most terms are absent from most sources, and a source assigns all absent terms the same probability
(``floor``). A baseline is therefore computed by comparing each source with every other source's
floor, which needs only a histogram of its term probabilities. The baseline is wrong only for terms
that both sources contain. Corrections for those come from frequent-pattern trees (FP-trees) of the
term rows, so the dense source-by-term matrix is never materialized.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from duebook.llm.documents import document_text
from duebook.llm.pattern_tree import PatternTree
from duebook.operators.skew import fan_out_join, skew_join
from duebook.sources.scratch import materialize

PROBABILITY_SCALE = 10**9
SMOOTHING = 2

# Lowercases A to Z and maps all non-letter ASCII bytes to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_MAX_BUFFERED_COUNTS = 500_000

_GROUP_KEY = ("lang", "source")
_PAIR_KEY = ("lang", "place", "other_place")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate term counts within a task, flushing at ``_MAX_BUFFERED_COUNTS`` entries."""
    counts_by_group = defaultdict(lambda: (Counter(), Counter()))
    num_buffered = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_group:
            group, (term_freqs, doc_freqs) = counts_by_group.popitem()
            columns = [
                *(pa.repeat(name, len(term_freqs)) for name in group),
                pa.array(list(term_freqs), pa.binary()),
                pa.array(term_freqs.values(), pa.int64()),
                pa.array(map(doc_freqs.get, term_freqs), pa.int64()),
            ]
            yield pa.record_batch(
                columns, [*_GROUP_KEY, "term", "occurrences", "documents"]
            )

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            terms = text.as_py().translate(_TERM_TRANSLATION_TABLE).split()
            term_freqs, doc_freqs = counts_by_group[lang.as_py(), source.as_py()]
            previous_size = len(term_freqs)
            term_freqs.update(terms)
            doc_freqs.update(set(terms))
            num_buffered += len(term_freqs) - previous_size
            if num_buffered >= _MAX_BUFFERED_COUNTS:
                yield from flush()
                num_buffered = 0
    yield from flush()


def _group_columns() -> list[Column]:
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP_KEY
    ]


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count ``occurrences`` per language, source and term.

    Only terms found in at least ``min_documents`` documents of the language are kept.
    ``lang_occurrences`` is the total across all sources. Terms absent from a source have no row.
    """
    term_window = Window.partitionBy("lang", "term")
    counts_schema = (
        "lang string, source string, term binary, occurrences long, documents long"
    )
    return (
        docs.select(*_group_columns(), document_text().cast("binary"))
        .mapInArrow(_count_terms, counts_schema)
        .groupBy(*_GROUP_KEY, "term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
        .select(
            *_GROUP_KEY,
            col("term").cast("string"),
            "occurrences",
            F.sum("occurrences").over(term_window).alias("lang_occurrences"),
            F.sum("documents").over(term_window).alias("lang_documents"),
        )
        .filter(col("lang_documents") >= min_documents)
        .drop("lang_documents")
    )


def _probability_sql(occurrences: str, total: str) -> str:
    """Build the SQL expression for a smoothed, scaled term probability.

    The product is a decimal because it overflows 64 bits at about nine billion occurrences.
    """
    scaled = (
        f"CAST({occurrences} + {SMOOTHING} AS DECIMAL(20, 0)) * {PROBABILITY_SCALE}"
    )
    return f"(1 + ({scaled}) div greatest({total} + {SMOOTHING} * vocabulary, 1))"


def _term_divergence_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _term_divergences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _build_source_profiles(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each source's totals, ``floor`` probability and rank (``place``) in its language.

    The rank orders sources within term rows. Sources with more terms come first, so that more rows
    share a prefix.
    """
    source_rows = docs.select(*_group_columns()).unionByName(
        counts, allowMissingColumns=True
    )
    source_totals = source_rows.groupBy(*_GROUP_KEY).agg(
        count("occurrences").alias("terms"),
        expr("coalesce(sum(occurrences), 0) AS total"),
    )
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    lang_window = Window.partitionBy("lang")
    return (
        source_totals.join(vocab_sizes, "lang", "left")
        .fillna({"vocabulary": 0})
        .withColumn("lang_total", F.sum("total").over(lang_window))
        .withColumn(
            "place", row_number().over(lang_window.orderBy(desc("terms"), "source"))
        )
        .withColumn("floor", expr(_probability_sql("0", "total")))
    )


def _compute_tree_corrections(lang: str, tree: PatternTree) -> Iterator[pa.RecordBatch]:
    for ancestors, nodes, num_terms in tree.ancestor_pairs():
        (source_rank, p, p_floor), (other_rank, q, q_floor) = ancestors.T, nodes.T
        baseline = (
            _term_divergences(p, q_floor)
            + _term_divergences(p_floor, q)
            - _term_divergences(p_floor, q_floor)
        )
        correction = num_terms * (_term_divergences(p, q) - baseline)
        pairs = pa.table(
            {"place": source_rank, "other_place": other_rank, "part": correction}
        )
        sums = pairs.group_by(_PAIR_KEY[1:], use_threads=False).aggregate(
            [("part", "sum")]
        )
        sums = sums.select([*_PAIR_KEY[1:], "part_sum"]).rename_columns(
            {"part_sum": "part"}
        )
        yield from sums.add_column(0, "lang", pa.repeat(lang, len(sums))).to_batches()


def _compute_batch_corrections(
    batches: Iterator[pa.RecordBatch], tree_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Build FP-trees from term rows and yield their corrections.

    Corrections are additive across rows, so a tree can be flushed once it reaches ``tree_nodes``.
    """
    tree_lang, tree = "", PatternTree()
    for batch in batches:
        for lang, row, multiplicity in zip(*batch.columns, strict=True):
            if lang.as_py() != tree_lang or len(tree) >= tree_nodes:
                yield from _compute_tree_corrections(tree_lang, tree)
                tree_lang, tree = lang.as_py(), PatternTree()
            fields = (field.to_numpy().tolist() for field in row.values.flatten())
            tree.insert(zip(*fields, strict=True), multiplicity.as_py())
    yield from _compute_tree_corrections(tree_lang, tree)


def _compute_shared_term_corrections(
    term_probs: DataFrame, tree_nodes: int
) -> DataFrame:
    """Compute corrections to the baseline for terms that both sources of a pair contain.

    Identical term rows are merged, then range-partitioned and sorted to co-locate shared prefixes.
    """
    term_rows = (
        term_probs.groupBy("lang", "term")
        .agg(sort_array(collect_list(struct("place", "share", "floor"))).alias("row"))
        .groupBy("lang", "row")
        .agg(count("*").alias("multiplicity"))
    )
    corrections_schema = "lang string, place long, other_place long, part long"
    sorted_rows = term_rows.repartitionByRange("lang", "row").sortWithinPartitions(
        "lang", "row"
    )
    return sorted_rows.mapInArrow(
        partial(_compute_batch_corrections, tree_nodes=tree_nodes), corrections_schema
    )


def _compute_baseline_divergences(
    term_probs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each source's contribution to a pair's divergence, assuming no shared terms."""
    source_columns = ("lang", "place", "floor", "vocabulary")
    histogram = term_probs.groupBy(*source_columns, "share").agg(
        count("*").alias("terms")
    )
    absent_terms = profiles.selectExpr(
        *source_columns, "floor AS share", "vocabulary - terms AS terms"
    )
    floors = profiles.selectExpr("lang", "place AS other_place", "floor AS other_floor")
    # Both sources count every term, so subtract the floor-to-floor divergence on one side.
    overcount_sql = (
        f"if(place < other_place, {_term_divergence_sql('floor', 'other_floor')}, 0)"
    )
    return (
        fan_out_join(
            materialize(histogram.unionByName(absent_terms), "levels"), floors, ["lang"]
        )
        .filter("place != other_place")
        .selectExpr(
            *_PAIR_KEY,
            f"terms * ({_term_divergence_sql('share', 'other_floor')} - {overcount_sql}) AS part",
        )
    )


def _compute_pairwise_divergences(
    term_probs: DataFrame, profiles: DataFrame, tree_nodes: int
) -> DataFrame:
    contributions = _compute_baseline_divergences(term_probs, profiles).union(
        _compute_shared_term_corrections(term_probs, tree_nodes)
    )
    divergences = (
        contributions.selectExpr(
            "lang", "stack(2, place, other_place, other_place, place)", "part"
        )
        .toDF(*_PAIR_KEY, "part")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("part").alias("value"))
    )
    for rank_col, name_col in (("place", "source"), ("other_place", "item")):
        source_names = profiles.selectExpr(
            "lang", f"bigint(place) AS {rank_col}", f"source AS {name_col}"
        )
        divergences = skew_join(divergences, source_names, ["lang", rank_col])
    return divergences


def _find_overrepresented_terms(term_probs: DataFrame) -> DataFrame:
    return (
        term_probs.withColumn(
            "lang_share", expr(_probability_sql("lang_occurrences", "lang_total"))
        )
        .filter("share > lang_share")
        .selectExpr(
            *_GROUP_KEY,
            "term AS item",
            f"{_term_divergence_sql('share', 'lang_share')} AS value",
        )
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tree_nodes: int = 200_000,
) -> DataFrame:
    """Return two rankings of ``item``, ``value`` and ``rank`` per ``lang`` and ``source``.

    Rows whose ``part`` is ``pair`` give the divergence from every other source in the language.
    Rows whose ``part`` is ``term`` give the source's ``top_terms`` most overrepresented terms
    relative to its language. A term is a run of ASCII letters and non-ASCII characters, with A to Z
    lowercased, and is kept if it appears in at least ``min_documents`` documents of the language.
    ``tree_nodes`` limits memory per task and does not affect the result.

    A null text, language or source is treated as empty, and long texts are never truncated. Every
    row counts as a document, including duplicates; ``doc_id`` and other columns are ignored. A
    source with no vocabulary terms still has ``pair`` rows, with value 0 if the language's
    vocabulary is empty. A language with a single source has no ``pair`` rows. Ties are broken by
    item in UTF-8 order. Empty input produces an empty result.
    """
    counts = materialize(term_counts(docs, min_documents), "term_counts")
    profiles = materialize(_build_source_profiles(docs, counts), "source_profiles")
    probability = expr(_probability_sql("occurrences", "total"))
    term_probs = skew_join(counts, profiles, _GROUP_KEY).withColumn(
        "share", probability
    )
    ranked_pairs = _rank_items(
        _compute_pairwise_divergences(term_probs, profiles, tree_nodes), "pair"
    )
    ranked_terms = _rank_items(_find_overrepresented_terms(term_probs), "term").filter(
        col("rank") <= top_terms
    )
    return ranked_pairs.unionByName(ranked_terms)
