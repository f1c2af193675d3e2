"""Write DataFrames as delimited text that round-trips losslessly through the loaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, expr
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from ledgerload.errors import LoadError
from ledgerload.feeds import COMMA_UTF8, Dialect
from ledgerload.filesystem import count_visible
from ledgerload.functions import delimited
from ledgerload.functions.money import format_decimal
from ledgerload.functions.sql_text import identifier
from ledgerload.session import configure


def write_delimited(
    df: DataFrame,
    folder: str,
    dialect: Dialect = COMMA_UTF8,
    *,
    records_per_file: int = 0,
) -> None:
    """Overwrite ``folder`` with delimited files that have headers and LF line endings.

    Nulls and empty strings become empty fields, whitespace is preserved, and unencodable characters
    become ``?``. Raises ``LoadError`` if the folder contains anything other than ``.csv`` files.
    Each task writes one file, rolling over to a new one after ``records_per_file`` records if set.
    """
    spark = configure(df.sparkSession)
    if count_visible(spark, folder) > count_visible(spark, folder, ".csv"):
        raise LoadError(f"{folder} holds more than earlier output")
    # With a single column, an unquoted empty field would be an empty line, which readers skip.
    empty_field = '""' if len(df.columns) == 1 else ""
    formatted_df = df.select(
        [_format_field(field).alias(field.name) for field in df.schema]
    )
    formatted_df.write.option("maxRecordsPerFile", records_per_file).csv(
        folder,
        mode="overwrite",
        header=True,
        sep=dialect.separator,
        encoding=dialect.encoding,
        lineSep="\n",
        escape='"',
        emptyValue=empty_field,
        nullValue=empty_field,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def format_record(schema: StructType, separator: str = ",") -> Column:
    """Serialize a row as :func:`write_delimited` would, without the line ending."""

    def serialize_field(field: StructField) -> Column:
        text = _format_field(field)
        return (
            delimited.escape(text, separator)
            if field.dataType == StringType()
            else text
        )

    return array_join(
        array(*map(serialize_field, schema)), separator, null_replacement=""
    )


def _format_field(field: StructField) -> Column:
    if isinstance(field.dataType, DecimalType):
        return format_decimal(field.name)
    return expr(f"CAST({identifier(field.name)} AS STRING)")
