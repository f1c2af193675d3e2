"""Read a folder of delivered files as an inbox, in batch or streaming mode.

A file named ``17.rd_product.csv`` has ID 17 and belongs to the feed ``rd_product``. Without a
numeric prefix, the ID is a hash of the file name, so ``rd_product.csv`` is also accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from ledgerload.session import configure
from ledgerload.sources.files import find_empty_files
from ledgerload.sources.streams import read_file_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = r"\A(?:(-?[0-9]+)\.)?([^.]*)"


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_id``, ``feed``, ``file_name`` and ``content`` for every non-empty file."""
    return _to_inbox_rows(configure(spark).read.format("binaryFile").load(folder))


def stream_inbox(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Like :func:`read_inbox`, but stream each new file once. Files must arrive atomically.

    Files larger than ``max_bytes`` are not opened and have a ``large_path`` instead of content.
    """
    files = read_file_stream(spark, folder, _FILE_SCHEMA, "binaryFile")
    if max_bytes is None:
        return _to_inbox_rows(files)
    large_files = files.filter(col("length") > max_bytes).selectExpr(
        "path", "path AS large_path"
    )
    small_files = files.filter(col("length") <= max_bytes)
    return _to_inbox_rows(
        small_files.unionByName(large_files, allowMissingColumns=True), "large_path"
    )


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zero-byte files that :func:`read_inbox` and :func:`stream_inbox` skip."""
    paths = find_empty_files(spark.read.format("binaryFile").load(folder))
    return _to_inbox_rows(paths.withColumn("content", lit(b"")))


def file_id(path_column: str) -> Column:
    """Derive the file ID from the path in ``path_column``."""
    name = substring_index(path_column, "/", -1)
    return coalesce(
        regexp_extract(name, _FILE_NAME_PATTERN, 1).try_cast("bigint"), xxhash64(name)
    )


def _to_inbox_rows(files: DataFrame, *extra_columns: str) -> DataFrame:
    name = substring_index("path", "/", -1)
    return files.select(
        file_id("path").alias("file_id"),
        regexp_extract(name, _FILE_NAME_PATTERN, 2).alias("feed"),
        name.alias("file_name"),
        "content",
        *extra_columns,
    )
