"""Write marts so that a rerun overwrites only the data it recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerload.tables.catalog import CatalogTable


def overwrite_day_partitions(
    mart: DataFrame, table: CatalogTable, date_column: str, *, grouped: bool = False
) -> DataFrame:
    """Overwrite the day partitions present in ``mart`` and return the full table.

    Set ``grouped`` if each task already holds only a few days, to write without a shuffle.
    """
    table.create_if_missing(mart.schema, partition_by=date_column)
    table.overwrite_partitions(mart, grouped=grouped)
    return table.read().select(*mart.columns)


def overwrite_table(mart: DataFrame, table: CatalogTable) -> DataFrame:
    """Overwrite and return the full table. Existing rows are preserved if the mart fails."""
    table.create_if_missing(mart.schema)
    table.rewrite(mart)
    return table.read().select(*mart.columns)
