"""Load one table: read, parse, quarantine rejects, then overwrite or append.

The input is parsed once into a staging copy. The target is not modified until all input has been
read without file-level errors, so a missing or malformed file never causes data loss. In a full
refresh of a plain Parquet table, the staged files then become the table's data files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from ledgerload.errors import MalformedFileError, RejectedRowsError
from ledgerload.feeds import Feed
from ledgerload.operators import date_guessing
from ledgerload.operators.screening import (
    REJECT_REASON_COLUMN,
    REJECTED_RECORD_COLUMN,
    get_rejected_rows,
    validate_rows,
)
from ledgerload.sources.deliveries import with_defaults
from ledgerload.sources.files import SOURCE_COLUMNS, highest_priority_fault, scan_feed
from ledgerload.sources.undeclared import infer_columns
from ledgerload.tables.base import ASIDE, Table, generate_batch_label


@dataclass(frozen=True)
class LoadResult:
    """Counts of the rows written to the target table and to its rejects table."""

    loaded_rows: int
    rejected_rows: int


def create_table_if_missing(feed: Feed, table: Table) -> None:
    """Create a missing table from the feed's schema. No-op if the feed declares no columns."""
    if feed.columns:
        table.create_if_missing(feed.schema)


def refresh_table(
    path: str,
    feed: Feed,
    table: Table,
    *,
    coerce_dates: bool = False,
    guess_dates: bool = False,
    batch: str | None = None,
    allow_rejects: bool = True,
) -> LoadResult:
    """Overwrite an existing table with the rows from the files at ``path``.

    Values are parsed using the table's schema. ``guess_dates`` also accepts other common date
    formats, and ``coerce_dates`` stores invalid dates and times as null. Rows with any other
    invalid value go to ``table.rejects`` under the label ``batch``. If ``allow_rejects`` is false,
    such rows also fail the load, leaving the table unchanged.
    """
    validated_df = _validate_files(
        path, feed, table, table.schema, coerce_dates, guess_dates
    )
    return _write_validated_rows(
        validated_df, table, batch, replace=True, allow_rejects=allow_rejects
    )


def append_files(
    path: str,
    feed: Feed,
    table: Table,
    *,
    coerce_dates: bool = False,
    guess_dates: bool = False,
    batch: str | None = None,
) -> LoadResult:
    """Load files like :func:`refresh_table`, but append the rows, creating the table if needed."""
    schema = _schema_or_default(table, feed)
    validated_df = _validate_files(path, feed, table, schema, coerce_dates, guess_dates)
    return _write_validated_rows(validated_df, table, batch, replace=False)


def refresh_from_rows(
    raw_df: DataFrame, feed: Feed, table: Table, *, coerce_dates: bool = False
) -> LoadResult:
    """Overwrite a table from a DataFrame of raw rows. See :func:`refresh_table`."""
    validated_df = validate_rows(
        raw_df, feed.stored_as(table.schema), coerce_dates=coerce_dates
    )
    return _write_validated_rows(validated_df, table, None, replace=True)


def append_rows(
    raw_df: DataFrame, feed: Feed, table: Table, *, coerce_dates: bool = False
) -> LoadResult:
    """Append a DataFrame of raw rows to a table. See :func:`append_files`."""
    feed = feed.stored_as(_schema_or_default(table, feed))
    return _write_validated_rows(
        validate_rows(raw_df, feed, coerce_dates=coerce_dates),
        table,
        None,
        replace=False,
    )


def _schema_or_default(table: Table, feed: Feed) -> StructType:
    return table.schema if table.exists() else feed.schema


def _validate_files(
    path: str,
    feed: Feed,
    table: Table,
    schema: StructType,
    coerce_dates: bool,
    guess_dates: bool,
) -> DataFrame:
    if not feed.columns:
        detect_dates = coerce_dates or guess_dates
        feed = infer_columns(table.spark, path, feed, schema, detect_dates=detect_dates)
    feed = feed.stored_as(schema)
    raw_df = scan_feed(table.spark, path, feed)
    if guess_dates:
        raw_df = date_guessing.guess_dates(raw_df, feed, "_path")
    validated_df = validate_rows(
        raw_df, feed, coerce_dates=coerce_dates, untraced=["_places"]
    )
    return with_defaults(validated_df, feed, schema, col("_places"))


def _write_validated_rows(
    validated_df: DataFrame,
    table: Table,
    batch: str | None,
    *,
    replace: bool,
    allow_rejects: bool = True,
) -> LoadResult:
    if "_fault" not in validated_df.columns:
        null_string = lit(None).cast("string")
        validated_df = validated_df.withColumns(
            {"_path": null_string, "_fault": null_string}
        )
    is_invalid = isnotnull(REJECT_REASON_COLUMN) | isnotnull("_fault")
    error_details = when(
        is_invalid,
        struct(REJECT_REASON_COLUMN, REJECTED_RECORD_COLUMN, "_path", "_fault"),
    )
    output_df = validated_df.withColumn(ASIDE, error_details).drop(
        REJECT_REASON_COLUMN, REJECTED_RECORD_COLUMN, *SOURCE_COLUMNS
    )
    with table.receiving(output_df, replace=replace) as status_df:
        status_df = status_df.select(f"{ASIDE}.*")
        total_count, reject_count, fault_count = status_df.agg(
            count("*"), count(REJECT_REASON_COLUMN), count("_fault")
        ).first()
        if fault_count:
            malformed_files_df = (
                status_df.filter(isnotnull("_fault"))
                .groupBy("_path")
                .agg(highest_priority_fault("_fault"))
            )
            raise MalformedFileError(*malformed_files_df.orderBy("_path").first())
        # Write rejects first: a retry overwrites them, and a failure here adds no rows to the target.
        if reject_count:
            table.rejects.append_batch(
                get_rejected_rows(status_df).hint("rebalance"),
                batch or generate_batch_label(),
            )
        else:
            table.rejects.create_for_batches(get_rejected_rows(status_df).schema)
        if reject_count and not allow_rejects:
            raise RejectedRowsError(table.name, reject_count)
    return LoadResult(total_count - reject_count, reject_count)
