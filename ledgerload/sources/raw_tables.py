"""Read the raw layer: a folder with one Parquet table, ``<name>.parquet``, per feed and log."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerload.feeds import RETURNED_FORM, Feed
from ledgerload.operators.frames import ensure_min_partitions
from ledgerload.operators.screening import typed
from ledgerload.runlog.events import EVENT_SCHEMA
from ledgerload.session import configure

INBOX_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("feed", StringType()),
        StructField("office_rk", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)


@dataclass(frozen=True)
class RawTables:
    """Reads the tables of one raw-layer folder with their declared schemas."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows as delivered."""
        return self._read(feed.name, feed.raw_schema)

    def typed(self, feed: Feed) -> DataFrame:
        """Read a feed cast to its declared types. Blank and unparseable values become null."""
        return typed(self.raw(feed), feed)

    def raw_feeds(self, feeds: Iterable[Feed]) -> list[tuple[Feed, DataFrame]]:
        """Return each feed paired with its raw DataFrame."""
        return [(feed, self.raw(feed)) for feed in feeds]

    def typed_feeds(self, feeds: Iterable[Feed]) -> list[tuple[Feed, DataFrame]]:
        """Return each feed paired with its typed DataFrame."""
        return [(feed, self.typed(feed)) for feed in feeds]

    def form(self) -> DataFrame:
        """Read the stored Form 101."""
        return self._read("dm_f101_round_f", RETURNED_FORM.schema)

    def run_events(self) -> DataFrame:
        """Read the start and end events from the offices' run logs."""
        return self._read("run_events", EVENT_SCHEMA)

    def inbox(self) -> DataFrame:
        """Read delivered files, one per row, partitioned across all cores as parsing is costly."""
        return ensure_min_partitions(self._read("inbox_files", INBOX_SCHEMA))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return (
            configure(self.spark)
            .read.schema(schema)
            .parquet(f"{self.folder}/{name}.parquet")
        )
