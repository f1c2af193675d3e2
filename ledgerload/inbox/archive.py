"""Delivery history: UTF-8 transcoding, duplicate file detection and diffs between extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    isnull,
    least,
    length,
    lit,
    replace,
    sha2,
    struct,
    when,
)

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions.dates import MICROS_PER_SECOND, micros_between
from ledgerload.functions.digests import digest, row_digest
from ledgerload.operators.frames import all_not_null, union_all
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.operators.screening import as_rejects, typed
from ledgerload.scratch import materialize
from ledgerload.sources import deliveries
from ledgerload.tables.base import Table, generate_batch_label

_SENDER_KEYS = ["feed", "office_rk"]
_ARRIVAL_ORDER = ["received_at", "file_id"]


def transcode(
    files: DataFrame, archive: Table, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Archive each file by ``file_id`` as UTF-8 with LF line endings, with sizes and a checksum.

    Files with an unknown feed or invalid bytes are recorded in the archive's rejects table.
    """
    batch_label = generate_batch_label()
    decoded = deliveries.with_decoded_text(files, feeds)
    undecodable = decoded.filter(isnull("text")).select("file_id", "feed", "encoding")
    reason = when(isnull("encoding"), "unknown_feed").otherwise("bad_encoding")
    archive.rejects.append_batch(as_rejects(undecodable, reason), batch_label)

    transcoded = decoded.filter(all_not_null("text")).select(
        "file_id",
        length("content").cast("bigint").alias("bytes_in"),
        replace("text", lit("\r\n"), lit("\n")).cast("binary").alias("content"),
    )
    checksums = {
        "bytes_out": length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
    archive.append_batch(transcoded.withColumns(checksums), batch_label)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find byte-identical files resent by an office, with the original file's ID and the delay.

    Only digests are shuffled, and numbering is distributed across tasks even for a file with
    millions of duplicates.
    """
    duplicate_keys = [*_SENDER_KEYS, "digest"]
    digests = materialize(
        files.select(*_SENDER_KEYS, *_ARRIVAL_ORDER, digest("content").alias("digest"))
    )
    numbered = with_preceding_aggregates(
        digests,
        duplicate_keys,
        _ARRIVAL_ORDER,
        sums={"earlier": lit(1)},
        minima={"first": struct(*_ARRIVAL_ORDER)},
    )
    delay_micros = micros_between(col("first.received_at"), col("received_at"))
    return numbered.filter(col("earlier") > 0).select(
        "file_id",
        col("first.file_id").alias("first_file_id"),
        (col("earlier") + 1).alias("copy_no"),
        call_function("div", delay_micros, lit(MICROS_PER_SECOND)).alias(
            "delay_seconds"
        ),
    )


def changes(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count unchanged, added and removed records between consecutive valid full extracts.

    Files are compared as multisets of typed records, ignoring column order, quoting and line
    endings.
    """
    feed_files = files.filter(col("feed").isin([feed.name for feed in feeds]))
    valid_files = deliveries.sound(deliveries.inspect_files(feed_files, feeds))
    # Keep only each record's digest so that later steps are independent of the feed's width.
    record_digests = materialize(
        union_all(
            typed(
                deliveries.extract_raw_rows(valid_files, feed, ["file_id"]), feed
            ).select("file_id", row_digest(list(feed.columns)).alias("record"))
            for feed in feeds
        )
    )
    file_metadata = materialize(valid_files.select(*_SENDER_KEYS, *_ARRIVAL_ORDER))
    file_pairs = (
        with_preceding_aggregates(
            file_metadata,
            _SENDER_KEYS,
            _ARRIVAL_ORDER,
            maxima={"previous": struct(*_ARRIVAL_ORDER)},
        )
        .filter(all_not_null("previous"))
        .select("file_id", col("previous.file_id").alias("previous_file_id"))
    )
    unpivoted_pairs = file_pairs.selectExpr(
        "*", "stack(2, file_id, true, previous_file_id, false) AS (id, is_new)"
    )
    record_counts = (
        unpivoted_pairs.join(
            record_digests.withColumnRenamed("file_id", "id"), "id", "left"
        )
        .groupBy(*file_pairs.columns, "record")
        .agg(
            count_if(all_not_null("record") & col("is_new")).alias("now"),
            count_if(all_not_null("record") & ~col("is_new")).alias("before"),
        )
    )
    unchanged_count = F.sum(least("now", "before"))
    return record_counts.groupBy(*file_pairs.columns).agg(
        unchanged_count.alias("kept"),
        (F.sum("now") - unchanged_count).alias("added"),
        (F.sum("before") - unchanged_count).alias("removed"),
    )
