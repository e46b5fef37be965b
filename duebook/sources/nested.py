"""Serialize array columns to and from JSON strings for sources without nested types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def _array_column_types(schema: StructType) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }


def flat_types(schema: StructType) -> dict[str, DataType]:
    """Return the serialized type of each column, with arrays mapped to strings."""
    types = {field.name: field.dataType for field in schema}
    return types | dict.fromkeys(_array_column_types(schema), StringType())


def flatten(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: to_json(name) for name in _array_column_types(df.schema)}
    )


def unflatten(df: DataFrame, schema: StructType) -> DataFrame:
    array_columns = {
        name: from_json(name, dtype)
        for name, dtype in _array_column_types(schema).items()
    }
    return df.withColumns(array_columns)
