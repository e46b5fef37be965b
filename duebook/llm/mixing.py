"""Mix data sources to target weights using hash-based sampling.

Each document gets a deterministic sample hash (``draw``). A source is repeated for as many full
epochs as fit in its target, and documents that hash below the source's threshold get one more copy.
Thresholds come from histograms of word counts by hash, so documents are never sorted. Increasing
the budget only adds copies, so a smaller mix is always a subset of a larger one.

Per-source data stays in DataFrames throughout, so the number of sources is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duebook.llm.documents import document_id, document_text, pack_row
from duebook.operators.skew import row_number_within_groups, skew_join
from duebook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sample_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), document_id(), document_text())
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _copy_count() -> Column:
    return expr("epochs + int(draw < threshold)")


def compute_document_stats(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize the columns needed for mixing: ``doc_id``, ``origin``, ``size`` and ``draw``."""
    word_count = (
        regexp_count(document_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(
        docs.select(document_id(), _source_key(), word_count, _sample_hash(seed)),
        "sizes",
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = row_number_within_groups(sources, [], [asc_nulls_last("source")], "place")
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), weight_index).alias("weight")
    )


def _build_histogram(doc_stats: DataFrame, shift: int) -> DataFrame:
    return doc_stats.groupBy("origin", shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    max_size = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_size
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return least(col("weight") * words_per_weight, max_size.cast("double"))
        words_per_weight = next_words_per_weight


def _find_boundary_buckets(histogram: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search to the bucket where the cumulative word count exceeds ``missing``."""
    buckets = histogram.withColumn("prefix", shiftright("bucket", _BITS_PER_LEVEL))
    cumulative_words = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    )
    return (
        buckets.join(searches, ["origin", "prefix"])
        .withColumn("missing", col("missing") - (cumulative_words - col("words")))
        .filter("missing >= 0 AND missing < words")
        .withColumn("prefix", col("bucket"))
    )


def _find_sampling_thresholds(
    doc_stats: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Refine each boundary bucket to a single hash, including it if that is closer to the target."""
    searches = targets.selectExpr(
        "origin", "budget", "0L AS prefix", "target - epochs * source_size AS missing"
    ).filter("missing > 0")
    threshold_dfs = []
    shift = _SAMPLE_HASH_BITS - _BITS_PER_LEVEL
    while True:
        boundaries = materialize(
            _find_boundary_buckets(histogram, searches), "boundaries"
        )
        threshold_dfs.append(
            boundaries.filter("lowest = highest").selectExpr(
                "origin", "budget", "lowest + int(2 * missing >= words) AS threshold"
            )
        )
        searches = boundaries.filter("lowest < highest").select(searches.columns)
        if searches.isEmpty():
            return reduce(DataFrame.unionByName, threshold_dfs)
        doc_stats = doc_stats.withColumn("prefix", shiftright("draw", shift))
        doc_stats = materialize(
            doc_stats.join(searches, ["origin", "prefix"], "semi"), "boundary"
        )
        shift -= _BITS_PER_LEVEL
        histogram = _build_histogram(doc_stats, shift)


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` per budget and source.

    A budget is a multiple of the corpus word count. ``weights`` has ``source`` and ``weight``
    columns. Targets are capped at ``max_epochs`` times the source size, even if that leaves part of
    the budget unused. Sources without a positive weight get a target of zero. If a source has
    multiple weights, the largest is used.
    """
    histogram = materialize(
        _build_histogram(doc_stats, _SAMPLE_HASH_BITS - _BITS_PER_LEVEL), "histogram"
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0))),
        "sources",
    )
    budget_targets = [
        struct(
            lit(float(budget)).alias("budget"),
            _target_size(sources, budget, max_epochs).alias("target"),
        )
        for budget in sorted(set(budgets))
    ]
    targets = sources.select(
        "origin", "source_size", inline(array(*budget_targets))
    ).withColumn("epochs", expr("int(coalesce(try_divide(target, source_size), 0))"))
    plan = targets.join(
        _find_sampling_thresholds(doc_stats, histogram, targets),
        ["origin", "budget"],
        "left",
    )
    return materialize(plan.fillna({"threshold": 0}), "mix_plan")


def allocate_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the number of ``copies`` and sampled words (``taken``) per document and budget."""
    return skew_join(doc_stats, plan, ["origin"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "origin.source",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per copy, all input columns and a 1-based ``epoch``.

    Documents are never truncated, so a source deviates from its target by at most half the size of
    its boundary document. Null is treated as a separate source. Null or empty texts count as zero
    words and are sampled by hash as usual, but a source with only such texts is excluded. Documents
    with a null ID are hashed by text alone. Duplicate rows each count towards the target and share
    a hash, so they are included or excluded together. An existing ``epoch`` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    plan = plan_mix(compute_document_stats(docs, seed), weights, [budget], max_epochs)
    return (
        skew_join(pack_row(docs, _source_key(), _sample_hash(seed)), plan, ["origin"])
        .filter(_copy_count() > 0)
        .select("doc", explode(sequence(lit(1), _copy_count())).alias("epoch"))
        .select(col("doc").withField("epoch", col("epoch")).alias("doc"))
        .select("doc.*")
    )
