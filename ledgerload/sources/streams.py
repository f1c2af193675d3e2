"""Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerload.session import configure

# By default, Spark ignores new files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from every file that lands in a folder, including late-arriving files."""
    reader = configure(spark).readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.load(folder, format=file_format, schema=schema)
