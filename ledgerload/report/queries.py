"""Form 101 queries over a raw-layer directory. Any writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    LEDGER_ACCOUNTS,
    POSTINGS,
    RATES,
    RETURNED_FORM,
)
from ledgerload.report import checks
from ledgerload.report.period_files import export_by_period
from ledgerload.report.returns import diff_cells
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse


def export_report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored form as one sorted file per period and return the manifest."""
    output_dir = CatalogWarehouse.scratch(spark).path("export")
    return export_by_period(RawTables(spark, data_dir).form(), output_dir)


def report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored totals that differ from the sum of their rouble and foreign-currency parts."""
    return checks.find_total_mismatches(RawTables(spark, data_dir).form())


def report_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored periods whose opening balance differs from the previous closing balance."""
    return checks.find_continuity_breaks(RawTables(spark, data_dir).form())


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored form's subtotals by account group, by chapter and overall."""
    return checks.compute_subtotals(RawTables(spark, data_dir).form())


def report_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff between the stored and returned forms."""
    tables = RawTables(spark, data_dir)
    return diff_cells(tables.form(), tables.raw(RETURNED_FORM))
