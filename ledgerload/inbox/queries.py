"""Run the inbox jobs on a raw-layer directory, writing any output tables to a scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerload.feeds import ACCOUNTS, DETAIL_FEEDS, PRODUCTS, Feed
from ledgerload.inbox import archive, contents, loading, salvage, validation
from ledgerload.operators.frames import union_all
from ledgerload.plans.attempts import run_steps_with_retries
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.base import BATCH_COLUMN
from ledgerload.tables.catalog import CatalogWarehouse

_OFFICE_ACCOUNTS = """
    file_id BIGINT,
    record_no BIGINT,
    account_rk BIGINT,
    valid_from DATE,
    valid_to DATE,
    account_number STRING,
    characteristic STRING,
    currency_rk BIGINT,
    currency_code STRING DEFAULT '810',
    client_rk BIGINT,
    holder_name STRING,
    source_system STRING DEFAULT 'office'
"""


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file, quarantine invalid ones and return the stored results."""
    warehouse = CatalogWarehouse.scratch(spark)
    results_table = warehouse.table("inbox.verdicts")
    validation.validate(
        _inbox(spark, data_dir), results_table, warehouse.table("inbox.quarantine")
    )
    return results_table.read().drop(BATCH_COLUMN)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header has missing, unknown, duplicate or reordered columns."""
    return validation.header_drift(_inbox(spark, data_dir))


def sniff_file_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's actual encoding and separator, and flag dialect mismatches."""
    return validation.sniff_dialects(_inbox(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each valid file's schema from its header and all its values."""
    return contents.infer_schemas(_inbox(spark, data_dir))


def detect_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date format of each column in each valid file."""
    return contents.detect_date_formats(_inbox(spark, data_dir))


def transcode_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all decodable files as plain UTF-8 and return the archive manifest."""
    table = CatalogWarehouse.scratch(spark).table("inbox.archive")
    archive.transcode(_inbox(spark, data_dir), table)
    return table.read().select("file_id", "bytes_in", "bytes_out", "sha256")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical files resent by an office."""
    return archive.find_duplicate_files(_inbox(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account or product extract with the same office's previous extract."""
    return archive.changes(_inbox(spark, data_dir), [ACCOUNTS, PRODUCTS])


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offices' account files into a table with defaults, matching columns by name."""
    table = CatalogWarehouse.scratch(spark).table("ds.office_accounts")
    table.create_if_missing(_OFFICE_ACCOUNTS)
    loading.append_deliveries(
        _inbox(spark, data_dir), ACCOUNTS, table, coerce_dates=True
    )
    return table.read()


def load_with_date_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail feeds, guessing invalid dates, and return all stored dates and timestamps."""
    files = _inbox(spark, data_dir)
    warehouse = CatalogWarehouse.scratch(spark)

    def load_and_unpivot_dates(feed: Feed) -> DataFrame:
        table = warehouse.table(f"ds.{feed.name}")
        table.create_if_missing(
            f"file_id BIGINT, record_no BIGINT, {feed.schema.toDDL()}"
        )
        loading.append_deliveries(
            files, feed, table, coerce_dates=True, guess_dates=True
        )
        temporal_cols = [
            name for name, col_type in feed.columns.items() if col_type.is_temporal
        ]
        df = table.read().withColumns(
            {c: col(c).cast("timestamp_ntz") for c in temporal_cols}
        )
        return df.unpivot(
            list(loading.RECORD_ID), temporal_cols, "column_name", "stored_value"
        )

    steps = {feed.name: partial(load_and_unpivot_dates, feed) for feed in DETAIL_FEEDS}
    return union_all(
        outcome.result
        for outcome in run_steps_with_retries(spark, steps, retries=0).values()
    )


def refresh_from_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each office's products from its latest valid file."""
    table = CatalogWarehouse.scratch(spark).table("rd.office_products")
    loading.refresh_offices(_inbox(spark, data_dir), table)
    return table.read().select("office_rk", *loading.RECORD_ID, *PRODUCTS.columns)


def salvage_faulty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intact records and corrupt segments of files that cannot be loaded in full."""
    warehouse = CatalogWarehouse.scratch(spark)
    recovered = warehouse.table("inbox.recovered")
    damaged = warehouse.table("inbox.damaged")
    return salvage.salvage_records(_inbox(spark, data_dir), recovered, damaged)


def _inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).inbox()
