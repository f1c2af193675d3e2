"""Data quality queries over a raw-layer directory. Any writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerload.feeds import (
    ACCOUNTS,
    ALL_FEEDS,
    DEALS,
    DETAIL_FEEDS,
    LEDGER_ACCOUNTS,
    POSTINGS,
    PRODUCTS,
    VERSIONED_FEEDS,
)
from ledgerload.quality import columns, keys, postings, repairs
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse

_NAME_COLUMNS = (
    (ACCOUNTS, "holder_name"),
    (LEDGER_ACCOUNTS, "ledger_name"),
    (DEALS, "deal_name"),
    (PRODUCTS, "product_name"),
)


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null tokens in each feed column."""
    return columns.count_null_tokens(RawTables(spark, data_dir).raw_feeds(ALL_FEEDS))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column for missing and invalid values, cardinality, skew and length."""
    return columns.profile_columns(RawTables(spark, data_dir).raw_feeds(ALL_FEEDS))


def coerce_all_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss from coercing the detail feeds' string columns to timestamps."""
    return columns.profile_timestamp_coercion(
        RawTables(spark, data_dir).raw_feeds(DETAIL_FEEDS)
    )


def repair_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates that use a different known format from the rest of their column."""
    return repairs.parse_mixed_format_dates(
        RawTables(spark, data_dir).raw_feeds(ALL_FEEDS)
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invalid dates in any common format, resolving ambiguity from the rest of the column."""
    return repairs.infer_free_form_dates(
        RawTables(spark, data_dir).raw_feeds(ALL_FEEDS)
    )


def repair_formatted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts that have spreadsheet display formatting."""
    return repairs.parse_formatted_amounts(
        RawTables(spark, data_dir).raw_feeds(ALL_FEEDS)
    )


def repair_garbled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and repair Cyrillic names that were decoded with the wrong code page."""
    tables = RawTables(spark, data_dir)
    return repairs.repair_mojibake_names(
        {feed.name: tables.raw(feed).select(column) for feed, column in _NAME_COLUMNS}
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each feed, whether their rows are identical or conflict."""
    return keys.find_duplicate_keys(RawTables(spark, data_dir).typed_feeds(ALL_FEEDS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from their dimension."""
    return keys.find_orphan_keys(RawTables(spark, data_dir).raw)


def version_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between validity intervals in the versioned feeds."""
    return keys.find_gaps_and_overlaps(
        RawTables(spark, data_dir).typed_feeds(VERSIONED_FEEDS)
    )


def account_code_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions whose numbers or codes were corrupted in transit."""
    tables = RawTables(spark, data_dir)
    return keys.find_invalid_account_codes(
        tables.typed(ACCOUNTS), tables.typed(LEDGER_ACCOUNTS)
    )


def quarantine_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid postings and return them unchanged, with all their reject reasons."""
    target = CatalogWarehouse.scratch(spark).table(f"ds.{POSTINGS.name}")
    quarantine = target.companion("quarantine")
    postings.quarantine_postings(
        RawTables(spark, data_dir).raw(POSTINGS), target, quarantine
    )
    return quarantine.read()


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments booked under different ids."""
    return postings.find_duplicate_postings(RawTables(spark, data_dir).typed(POSTINGS))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting entry lag per booking date."""
    return postings.compute_entry_lags(RawTables(spark, data_dir).typed(POSTINGS))


def posting_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag booking dates with unusually low or high posting volume."""
    return postings.detect_volume_anomalies(RawTables(spark, data_dir).typed(POSTINGS))
