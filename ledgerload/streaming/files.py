"""Ingest each delivered file exactly once, even across job retries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from ledgerload.feeds import ALL_FEEDS, DEALS, Feed
from ledgerload.inbox.loading import RECORD_ID
from ledgerload.operators.frames import broadcast_if_small, union_all
from ledgerload.operators.screening import (
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
)
from ledgerload.plans.attempts import run_steps_with_retries
from ledgerload.scratch import materialize, staged
from ledgerload.sources import deliveries
from ledgerload.sources.files import (
    MAX_WHOLE_FILE_BYTES,
    highest_priority_fault,
    scan_with_record_numbers,
)
from ledgerload.sources.inbox_folder import file_id, read_empty_files, stream_inbox
from ledgerload.streaming.runner import StreamOptions, start
from ledgerload.tables.base import Table, Warehouse

QUARANTINE_TABLE = "landing.quarantine"
FILES_TABLE = "landing.files"

# Spark's file stream skips zero-byte files. They are written under this batch label on each start,
# and again with every micro-batch of a long-running stream.
_EMPTY_FILES_BATCH = "empty"


def append_new_files(
    folder: str,
    table: Table,
    options: StreamOptions,
    feed: Feed = DEALS,
    *,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Stream new files from a single-feed folder and append their records to ``table``.

    Rejected records go to its rejects table, and invalid files to its ``_quarantine`` table. Files
    over ``whole_file_bytes`` are read in parallel and, if invalid, quarantined without content.
    """
    spark = table.spark
    quarantine = table.companion("quarantine")
    record_id_fields = [StructField(name, LongType()) for name in RECORD_ID]
    table.create_for_batches(StructType([*record_id_fields, *feed.schema]))

    def inspect_feed_files(files_df: DataFrame) -> DataFrame:
        return deliveries.inspect_files(
            files_df.withColumn("feed", lit(feed.name)), [feed]
        )

    def quarantine_empty_files() -> None:
        empty_files_df = inspect_feed_files(read_empty_files(spark, folder))
        quarantine.append_batch(deliveries.faulty(empty_files_df), _EMPTY_FILES_BATCH)

    def write_batch(files_df: DataFrame, batch: str) -> None:
        files_df = _deduplicate_files(files_df)
        inspected_df, large_files_df = (
            files_df.filter(f"large_path IS {null_check}")
            for null_check in ("NULL", "NOT NULL")
        )
        raw = deliveries.extract_raw_rows(inspected_df, feed, RECORD_ID)
        if paths := [
            row["large_path"] for row in large_files_df.select("large_path").collect()
        ]:
            faults_df, records_df = _scan_large_files(spark, paths, feed)
            inspected_df = inspected_df.unionByName(
                large_files_df.drop("fault").join(faults_df, "large_path")
            )
            raw = raw.unionByName(records_df)
        quarantine.append_batch(
            deliveries.faulty(inspected_df).drop("large_path"), batch
        )
        _write_landing_batch(raw, feed, table, batch)
        if options.interval:
            quarantine_empty_files()

    quarantine_empty_files()
    inbox_df = stream_inbox(spark, folder, whole_file_bytes)
    return start(
        _drop_redundant_content(inspect_feed_files(inbox_df)), write_batch, options
    )


def route_deliveries(
    files_df: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    feeds: Sequence[Feed] = ALL_FEEDS,
    *,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Route a stream of inbox rows: valid files to ``landing.<feed>``, invalid ones to quarantine.

    ``landing.files`` lists every file with its status.
    """

    def write_batch(inspected_df: DataFrame, batch: str) -> None:
        inspected_df = _deduplicate_files(inspected_df)
        steps = {
            FILES_TABLE: partial(
                _append_file_statuses, inspected_df.drop("route"), warehouse, batch
            )
        }
        routes = {
            row["route"] for row in inspected_df.select("route").distinct().collect()
        }
        for feed in (feed for feed in feeds if feed.name in routes):
            raw = deliveries.extract_raw_rows(
                inspected_df.filter(col("route") == feed.name), feed, RECORD_ID
            )
            steps[feed.name] = partial(
                _write_landing_batch, raw, feed, landing(warehouse, feed), batch
            )
        run_steps_with_retries(warehouse.spark, steps, retries=0)
        if after_batch:
            after_batch()

    # Partition the staged batch by route so that each feed's step reads only its own files.
    route = when(isnull("fault"), col("feed"))
    routed_df = _drop_redundant_content(
        deliveries.inspect_files(files_df, feeds)
    ).withColumn("route", route)
    return start(routed_df, write_batch, options, stage_by=["route"])


def route_folder(
    folder: str,
    warehouse: Warehouse,
    options: StreamOptions,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> StreamingQuery:
    """Run :func:`route_deliveries` on new files in a folder, including empty files."""

    def record_empty_files() -> None:
        empty_files_df = deliveries.inspect_files(
            read_empty_files(warehouse.spark, folder), feeds
        )
        _append_file_statuses(empty_files_df, warehouse, _EMPTY_FILES_BATCH)

    record_empty_files()
    files_df = stream_inbox(warehouse.spark, folder)
    after_batch = record_empty_files if options.interval else None
    return route_deliveries(
        files_df, warehouse, options, feeds, after_batch=after_batch
    )


def landing(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the landing table that :func:`route_deliveries` writes a feed's records to."""
    return warehouse.table(f"landing.{feed.name}")


def summarize_routing(
    warehouse: Warehouse, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Count files, stored rows and rejected rows by feed and status."""
    metric_dfs = [
        table.read().select(
            lit(feed.name).alias("feed"),
            lit(deliveries.VALID_STATUS).alias("status"),
            lit(metric).alias("figure"),
        )
        for feed in feeds
        for metric, table in (
            ("stored_rows", landing(warehouse, feed)),
            ("rejected_rows", landing(warehouse, feed).rejects),
        )
        if table.exists()
    ]
    files_df = warehouse.table(FILES_TABLE).read()
    metric_dfs.append(files_df.select("feed", "status", lit("files").alias("figure")))
    metrics = ("files", "stored_rows", "rejected_rows")
    return (
        union_all(metric_dfs)
        .groupBy("feed", "status")
        .agg(*[count_if(col("figure") == metric).alias(metric) for metric in metrics])
    )


def _deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Drop the duplicates that Spark's file stream emits when a file name looks like a glob."""
    if files_df.filter(col("file_name").rlike(r"[\\*?\[\]{}]")).isEmpty():
        return files_df
    return files_df.dropDuplicates(["file_id", "file_name"])


def _drop_redundant_content(inspected_df: DataFrame) -> DataFrame:
    """Keep only the decoded text of valid files and only the raw bytes of invalid ones."""
    is_valid = isnull("fault")
    return inspected_df.withColumns(
        {
            "text": when(is_valid, col("text")),
            "content": when(~is_valid, col("content")),
        }
    )


def _append_file_statuses(
    inspected_df: DataFrame, warehouse: Warehouse, batch: str
) -> None:
    warehouse.table(QUARANTINE_TABLE).append_batch(
        deliveries.faulty(inspected_df), batch
    )
    statuses_df = inspected_df.select(
        "file_id", "feed", deliveries.status().alias("status")
    )
    warehouse.table(FILES_TABLE).append_batch(statuses_df, batch)


def _scan_large_files(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return the ``fault`` of each invalid ``large_path`` and the raw rows of the valid files."""
    records_df = scan_with_record_numbers(spark, paths, feed).withColumnRenamed(
        "path", "large_path"
    )
    faults_by_file = records_df.filter(isnotnull("fault")).groupBy("large_path")
    faults_df = materialize(
        faults_by_file.agg(highest_priority_fault("fault").alias("fault"))
    )
    valid_df = records_df.join(broadcast_if_small(faults_df), "large_path", "left_anti")
    with_file_id_df = valid_df.withColumn("file_id", file_id("large_path"))
    return faults_df, with_file_id_df.drop("large_path", "fault")


def _write_landing_batch(raw: DataFrame, feed: Feed, table: Table, batch: str) -> None:
    with staged(validate_rows(raw, feed)) as validated_df:
        table.rejects.append_batch(get_rejected_rows(validated_df), batch)
        table.append_batch(get_valid_rows(validated_df), batch)
