"""Load tables from the inbox, skipping invalid files instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from ledgerload.feeds import DEALS, PRODUCTS, Feed
from ledgerload.operators import date_guessing
from ledgerload.operators.frames import broadcast_if_small
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.screening import (
    get_valid_rows,
    as_rejects,
    get_rejected_rows,
    validate_rows,
)
from ledgerload.operators.upsert import upsert_top_ranked
from ledgerload.scratch import materialize, staged
from ledgerload.sources import deliveries
from ledgerload.tables.base import Table, derive_batch_label, generate_batch_label
from ledgerload.tables.catalog import CatalogTable

RECORD_ID = ("file_id", "record_no")

# The number of offices keeps growing, so they are bucketed into a fixed number of partitions.
# This value must not change for an existing table.
OFFICE_BUCKETS = 64


def get_rejected_files(inspected: DataFrame) -> DataFrame:
    """Return reject rows with the IDs of inspected files that failed validation."""
    invalid_files = deliveries.faulty(inspected).select("file_id", "fault")
    return as_rejects(invalid_files, col("fault"))


def append_deliveries(
    files: DataFrame,
    feed: Feed,
    table: Table,
    *,
    coerce_dates: bool = False,
    guess_dates: bool = False,
    lineage_cols: Sequence[str] = RECORD_ID,
) -> None:
    """Append records from a feed's valid files, applying the table's types and defaults.

    Fields are matched by header name, and ``lineage_cols`` identify each record's source.
    Rejected records and files are recorded in the rejects table. The date options are the same as
    in :func:`~ledgerload.plans.load.refresh_table`.
    """
    schema = table.schema
    feed = feed.stored_as(schema)
    inspected = deliveries.inspect_feed(files, feed)
    with_file_key = inspected.withColumn("_file", col("file_id"))
    raw = deliveries.extract_raw_rows(
        with_file_key, feed, [*lineage_cols, "places", "_file"]
    )
    if guess_dates:
        raw = date_guessing.guess_dates(raw, feed, "_file")
    validated = validate_rows(
        raw.drop("_file"), feed, coerce_dates=coerce_dates, untraced=["places"]
    )
    with_defaults = deliveries.with_defaults(validated, feed, schema, col("places"))
    with staged(with_defaults.drop("places")) as rows:
        table.rejects.append_batch(
            get_rejected_rows(rows).union(get_rejected_files(inspected)),
            generate_batch_label(),
        )
        table.append(get_valid_rows(rows))


def refresh_offices(
    files: DataFrame, table: CatalogTable, feed: Feed = PRODUCTS
) -> None:
    """Replace each office's rows with its latest valid file. Every file is a full extract.

    Only buckets containing an office with a new file are rewritten. The ``_sources`` table tracks
    the source file of each office's rows, so an invalid or stale delivery has no effect.
    """
    valid_files = deliveries.sound(deliveries.inspect_feed(files, feed))
    file_metadata = valid_files.select("office_rk", "received_at", "file_id")
    sources = table.companion("sources")
    sources.create_if_missing(file_metadata.schema)
    sources.recover()
    latest_files = get_top_row_per_key(
        file_metadata.unionByName(sources.read()), ["office_rk"]
    )

    with staged(latest_files.join(sources.read(), "file_id", "left_anti")) as new_files:
        file_ids = broadcast_if_small(new_files.select("file_id"))
        inspected = deliveries.inspect_feed(
            files.join(file_ids, "file_id", "left_semi"), feed
        )
        raw = deliveries.extract_raw_rows(inspected, feed, ["office_rk", *RECORD_ID])
        with staged(validate_rows(raw, feed)) as rows:
            bucket = pmod("office_rk", lit(OFFICE_BUCKETS)).alias("bucket")
            new_rows = get_valid_rows(rows).select("*", bucket)
            offices = new_files.select("office_rk", bucket)
            table.create_if_missing(new_rows.schema, partition_by="bucket")
            table.recover()
            table.rejects.append_batch(
                get_rejected_rows(rows), derive_batch_label(new_files)
            )
            affected_buckets = table.partitions_of(offices)
            unchanged_rows = table.read_partitions(affected_buckets).join(
                broadcast_if_small(offices), "office_rk", "left_anti"
            )
            table.rewrite(unchanged_rows.unionByName(new_rows), affected_buckets)
        # Record the source files last, so that the next run reloads them if this one fails earlier.
        upsert_top_ranked(
            sources, new_files.select(*file_metadata.columns), ["office_rk"]
        )


def backfill(files: DataFrame, table: Table, feed: Feed = DEALS) -> DataFrame:
    """Append the latest record for each key that is in the files but missing from the table.

    Existing rows are never modified. Returns the appended rows with their source ``file_id``.
    """
    order_cols = ["received_at", *RECORD_ID]
    raw = deliveries.extract_raw_rows(
        deliveries.inspect_feed(files, feed), feed, order_cols
    )
    latest_rows = get_top_row_per_key(
        get_valid_rows(validate_rows(raw, feed, required=feed.key)),
        feed.key,
        order_cols,
    )
    existing_keys = table.read().select(*feed.key).distinct()
    missing_rows = materialize(
        latest_rows.join(existing_keys, list(feed.key), "left_anti")
    )
    table.append(missing_rows.select(*feed.columns))
    return missing_rows.select(*feed.columns, "file_id")
