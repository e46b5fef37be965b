"""Classifier training labels and the 20% holdout split used for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from duebook.llm.documents import document_id

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null IDs are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % NUM_FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` outside the holdout fold.

    Drops null IDs, labels other than 0 or 1, and IDs with conflicting labels. Repeated labels are
    deduplicated.
    """
    return (
        labels.select(document_id(), col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
