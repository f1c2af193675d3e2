"""Compact the small files produced by repeated appends to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from ledgerload.session import temporary_settings
from ledgerload.tables.catalog import CatalogTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compute_file_stats(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the count (``data_files``) and total size (``byte_count``) of a table's files."""
    files_df = df.select(
        *group_columns, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(*group_columns).agg(
        count("*").alias("data_files"),
        zeroifnull(F.sum("file_size")).alias("byte_count"),
    )


def compact(table: CatalogTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the table, or each partition, if its average file size is under half the target.

    The data is unchanged, and an interruption at any point neither loses nor duplicates rows.
    """
    table.recover()
    file_count = col("data_files")
    total_bytes = col("byte_count")
    needs_compaction = (file_count > 1) & (2 * total_bytes < file_count * target_bytes)
    if column := table.partition_column:
        partitions = table.partitions_of(
            compute_file_stats(table.read(), column).filter(needs_compaction)
        )
        size_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)
        }
        with temporary_settings(table.spark, size_settings):
            table.rewrite(table.read_partitions(partitions), partitions)
    elif stats := compute_file_stats(table.read()).filter(needs_compaction).first():
        table.rewrite(table.read().coalesce(stats["byte_count"] // target_bytes + 1))
