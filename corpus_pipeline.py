"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. It preserves all input columns, including extra
ones, and returns no rows for empty input. Null text is treated as empty but stays null, and text
is never truncated before evaluation. See each operator for how it handles null ids, ties and
duplicate rows.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.decontamination import drop_contaminated
from duebook.llm.labels import get_training_labels
from duebook.llm.mixing import assign_cyclic_weights, mix_sources
from duebook.llm.quality import drop_low_quality, fit_quality_model
from duebook.llm.queries import MIN_QUALITY_SCORE, SOURCE_WEIGHT_CYCLE, read_table
from duebook.llm.secret_scan import redact_secrets
from duebook.llm.simhash import drop_near_duplicates
from duebook.session import build_session
from duebook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-scoring documents."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality(docs, model, MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, marking each as live or an example. No documents are dropped."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add an ``epoch`` column."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
