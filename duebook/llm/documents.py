"""Shared schema conventions and column helpers for document tables.

A document has an integer ``doc_id`` and a ``text``. Neither is assumed to be clean: null text is
treated as empty, and ids may be null or duplicated. Results are therefore joined back to input rows
on a composite key of the id and a hash of the text. Rows with the same key are the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return the document join key as a struct, since structs with null fields still match.

    The key is cast to the nullable type it has once materialized. Joining on mismatched types would
    require a cast and an extra shuffle.
    """
    key = struct(document_id(), xxhash64(document_text()))
    return key.cast("struct<doc_id: long, text_hash: long>").alias("key")


def pack_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` plus the whole row as a ``doc`` struct, to avoid column name collisions."""
    return docs.select(*columns, struct("*").alias("doc"))
