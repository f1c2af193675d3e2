"""Queries that run the writers on a raw-layer folder. Output goes to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerload.feeds import POSTINGS
from ledgerload.sinks.delimited import write_delimited
from ledgerload.sources.files import read_record_texts
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed postings as comma-separated UTF-8 and return the exported records."""
    folder = CatalogWarehouse.scratch(spark).path("export")
    write_delimited(RawTables(spark, data_dir).typed(POSTINGS), folder)
    return read_record_texts(spark, folder)
