"""Conform DataFrames to a target table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from ledgerload.errors import UnknownColumnsError
from ledgerload.functions.sql_text import identifier

_DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"


def get_column_defaults(schema: StructType) -> dict[str, Column]:
    """Return the schema's ``DEFAULT`` expressions, keyed by lowercase column name."""
    return {
        field.name.lower(): expr(field.metadata[_DEFAULT_METADATA_KEY]).cast(
            field.dataType
        )
        for field in schema
        if _DEFAULT_METADATA_KEY in field.metadata
    }


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``.

    Columns are matched by name, case-insensitively. Missing columns get their default value, or
    null. Columns not in the schema and values that cannot be cast raise an error.
    """
    source_columns = {name.lower(): name for name in df.columns}
    target_columns = {name.lower() for name in schema.names}
    if unknown_columns := [
        name for name in df.columns if name.lower() not in target_columns
    ]:
        raise UnknownColumnsError(unknown_columns)

    def build_cast_sql(field: StructField) -> str:
        name = source_columns.get(field.name.lower())
        value = (
            field.metadata.get(_DEFAULT_METADATA_KEY, "NULL")
            if name is None
            else identifier(name)
        )
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {identifier(field.name)}"

    return df.selectExpr(*map(build_cast_sql, schema))
