"""Queries that run the corpus operators with production settings on a directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from duebook.llm import mixing
from duebook.llm.chunk_dedup import remove_repeated_passages
from duebook.llm.decontamination import detect_contamination
from duebook.llm.divergence import compute_source_divergence
from duebook.llm.documents import document_text
from duebook.llm.host_rules import apply_quality_rules
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.labels import is_held_out, get_training_labels
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.llm.quality import score_quality
from duebook.llm.secret_scan import DETECTORS, scan_secrets
from duebook.llm.simhash import find_near_duplicate_groups
from duebook.llm.spelling import group_spelling_variants, extract_word_occurrences
from duebook.llm.token_counts import attribute_tokens, split_sentences
from duebook.llm.toxicity import fit_toxicity_model, score_toxicity

MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
MIN_VARIANT_LENGTH = 7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _to_predictions(scores: DataFrame, min_score: float) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document with cyclic source weights 1, 2, 3, preserving the total."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = mixing.compute_document_stats(docs)
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return mixing.allocate_copies(doc_stats, plan).drop("budget")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the matched items."""
    hits = detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and live/example verdict."""
    findings = col("findings")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter(findings, lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def format_spans(findings_col: Column) -> Column:
        spans = transform(
            findings_col,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.is_base
        ),
        sha2(
            format_spans(F.filter(findings, lambda finding: finding.is_base)), 256
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on labels outside the held-out fold."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return _to_predictions(scores, MIN_QUALITY_SCORE)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS).drop("partition")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a model trained on labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _to_predictions(score_toxicity(docs, model), MIN_TOXIC_SCORE)


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, with a breakdown by sentence."""
    return attribute_tokens(
        read_table(spark, data_dir, "documents"), split_sentences(document_text())
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's word divergence from same-language sources and ten distinctive terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes, given its source's track record."""
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    array_cols = ("failed_rules", "enforced_rules")
    return verdicts.withColumns({name: array_join(name, ",") for name in array_cols})


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word that occurs at least twice to its more frequent canonical spelling."""
    words = extract_word_occurrences(
        read_table(spark, data_dir, "documents"), MIN_VARIANT_LENGTH
    )
    return group_spelling_variants(words, MIN_VARIANT_LENGTH)
