"""Storage-independent table interface used by the load jobs."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, to_json, xxhash64, zeroifnull
from pyspark.sql.types import StringType, StructField, StructType

from ledgerload.errors import MissingTableError
from ledgerload.scratch import staged, generate_unique_name

BATCH_COLUMN = "batch"
ASIDE = "_aside"


class Table(ABC):
    """A fixed-schema table that allows duplicate rows. Writes resolve columns by name."""

    spark: SparkSession
    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the full table. Row order is not guaranteed."""

    @abstractmethod
    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table from their schema if needed. A failure adds no rows."""

    @abstractmethod
    def append_batch(self, df: DataFrame, batch: str) -> None:
        """Append rows labeled in the ``batch`` column, replacing any rows with the same label.

        This makes the append idempotent. The table is created on first use.
        """

    @abstractmethod
    def extend_batch(self, df: DataFrame, batch: str) -> None:
        """Like :meth:`append_batch`, but keep the batch's rows. Safe for concurrent writers."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, keeping the table definition. No change if computing ``df`` fails."""

    @abstractmethod
    def truncate(self) -> None:
        """Remove all rows, keeping the table definition."""

    @abstractmethod
    def companion(self, suffix: str) -> Table:
        """Return the sibling table named ``<name>_<suffix>``."""

    @contextmanager
    def receiving(self, df: DataFrame, *, replace: bool) -> Iterator[DataFrame]:
        """Stage ``df`` once and yield its ``ASIDE`` column.

        If the ``with`` block succeeds, write the rows where ``ASIDE`` is null, overwriting the
        table if ``replace`` is set and appending otherwise.
        """
        with staged(df) as staged_df:
            yield staged_df.select(ASIDE)
            write = self.overwrite if replace else self.append
            write(staged_df.filter(isnull(ASIDE)).drop(ASIDE))

    def create_for_batches(self, schema: StructType) -> None:
        """Create an empty table for :meth:`append_batch` if it does not exist."""
        self.create_if_missing(with_batch_column(schema))

    @property
    def schema(self) -> StructType:
        """The names, types and defaults of the columns."""
        return self.read().schema

    @property
    def rejects(self) -> Table:
        """The companion table that stores rejected rows and their rejection reasons."""
        return self.companion("rejects")

    def require(self) -> None:
        """Raise ``MissingTableError`` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(self.name)


class Warehouse(Protocol):
    """A collection of tables addressed as ``layer.table``."""

    spark: SparkSession

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""


def with_batch_column(schema: StructType) -> StructType:
    """Return ``schema`` extended with the batch column used by ``append_batch``."""
    return StructType([*schema, StructField(BATCH_COLUMN, StringType())])


def validate_batch_label(batch: str) -> str:
    """Check that a batch label is safe to use in paths and SQL, and return it."""
    if not re.fullmatch("[A-Za-z0-9-]+", batch):
        raise ValueError(
            f"a batch label has only letters, digits and hyphens, not {batch!r}"
        )
    return batch


def derive_batch_label(delivery_df: DataFrame) -> str:
    """Derive a label from the row count and checksum, so a rerun overwrites the same batch."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    count, checksum = delivery_df.agg(F.count("*"), zeroifnull(F.sum(row_hash))).first()
    return f"rows-{count}-{int(checksum) % 2**64:016x}"


def generate_batch_label() -> str:
    """Generate a unique batch label that sorts chronologically."""
    return generate_unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S}-")
