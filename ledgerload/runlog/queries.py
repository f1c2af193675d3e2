"""Run log queries over a raw-layer directory. Any writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerload.runlog import health
from ledgerload.runlog.events import runs
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts and durations per job and day."""
    return health.summarize_daily_runs(_runs(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an office's daily job had no finished run."""
    return health.find_run_gaps(_runs(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while the same office's job was still running."""
    return health.find_overlapping_runs(_runs(spark, data_dir))


def forecast_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration of each office's jobs 30 days after their last run."""
    return health.forecast_duration(_runs(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs(RawTables(spark, data_dir).run_events())
