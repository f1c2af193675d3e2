"""Parquet tables in Spark's catalog."""

from __future__ import annotations

import json
import secrets
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from ledgerload import filesystem
from ledgerload.errors import UnfinishedRewriteError
from ledgerload.filesystem import ManagedDirectory
from ledgerload.functions.sql_text import identifier, literal, literals
from ledgerload.operators.conform import conform_to_schema
from ledgerload.operators.frames import create_local_df
from ledgerload.scratch import (
    register_cleanup,
    create_scratch_folder,
    generate_unique_name,
)
from ledgerload.session import configure, temporary_settings
from ledgerload.tables.base import (
    ASIDE,
    BATCH_COLUMN,
    Table,
    validate_batch_label,
    with_batch_column,
)

# Job steps run concurrently and must not see a table that another step is still creating.
_DDL_LOCK = threading.Lock()

_FOLDER_KEY = "table"
_KEPT_COLUMN = "_kept"
_KEPT_ROWS_PATH = f"rows/{_KEPT_COLUMN}=true"
_EMPTIED_PARTITIONS_FILE = "emptied.json"
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"
# Opening a file has a fixed overhead, so spread even tiny partitions across tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Letting a task keep both output files open avoids a sort on the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class CatalogTable(Table):
    """An external table at ``location``, or a managed table if no location is given.

    It is either unpartitioned or partitioned by a single non-null column.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def exists(self) -> bool:
        with _DDL_LOCK:
            if self.spark.catalog.tableExists(self.name):
                return True
            # Without a metastore, only the data files outlive a session, so re-register the table.
            if has_data := self._folder_has_data():
                existing_df = self.spark.read.parquet(self.location)
                columns_ddl = f"({existing_df.drop(ASIDE).schema.toDDL()})"
                self._define(columns_ddl if ASIDE in existing_df.columns else "")
            return has_data

    def read(self) -> DataFrame:
        if self._unpublished_copies():
            raise UnfinishedRewriteError(self.name)
        self.spark.catalog.refreshTable(self.name)
        return configure(self.spark).table(self.name)

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        predicate = f"{identifier(self.partition_column)} IN ({literals(values)})"
        return self.read().filter(predicate if values else "false")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, at most as many as the catalog tracks."""
        values_df = df.select(col(self.partition_column).cast("string")).distinct()
        return [row[0] for row in values_df.collect()]

    @property
    def schema(self) -> StructType:
        self.require()
        return configure(self.spark).table(self.name).schema

    @property
    def partition_column(self) -> str | None:
        """The partition column, or ``None`` if the table is unpartitioned."""
        return next(iter(self._description.get("partition_columns", ())), None)

    @property
    def folder(self) -> str:
        """The storage location registered in the catalog."""
        return self._description["location"]

    def create_if_missing(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create the table from a schema or DDL string if it does not exist."""
        with _DDL_LOCK:
            if not self.spark.catalog.tableExists(self.name):
                columns_ddl = (
                    schema if isinstance(schema, str) else schema.toNullable().toDDL()
                )
                self._define(f"({columns_ddl})", partition_by)

    def create_for_batches(self, schema: StructType) -> None:
        self.create_if_missing(with_batch_column(schema), partition_by=BATCH_COLUMN)

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self.create_if_missing(df.schema)
        self.recover()
        self._insert(self._laid_out(df), "INTO")

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append to an unpartitioned table, using ``label`` as an idempotency key."""
        self.recover()
        if not self._takes_files():
            raise ValueError(f"{self.name} is not a plain, unpartitioned Parquet table")
        # The marker files stay in the staging directory to record that this label was committed.
        staging_path = f"{self._pending_folder()}/{validate_batch_label(label)}"
        if not filesystem.exists(self.spark, f"{staging_path}/{_READY}"):
            self._laid_out(df).write.mode("overwrite").parquet(
                f"{staging_path}/{_KEPT_ROWS_PATH}"
            )
            for marker in (_CLEARED, _READY):
                filesystem.touch(self.spark, f"{staging_path}/{marker}")
            self._publish(staging_path)

    def append_batch(self, df: DataFrame, batch: str) -> None:
        # Each batch has its own partition directory, so writers of different batches never conflict.
        with self._batch(df, batch) as (conformed_df, partition_path):
            conformed_df.write.mode("overwrite").parquet(partition_path)

    def extend_batch(self, df: DataFrame, batch: str) -> None:
        # Spark writers cannot share an output directory, so each stages its files and moves them.
        with (
            self._batch(df, batch) as (conformed_df, partition_path),
            ManagedDirectory(self.spark, self._pending_folder()) as staging_dir,
        ):
            conformed_df.write.parquet(f"{staging_dir.path}/rows")
            filesystem.move_files(
                self.spark, f"{staging_dir.path}/rows", partition_path
            )

    def overwrite(self, df: DataFrame) -> None:
        self.recover()
        with self._replacement() as staging_path:
            self._laid_out(df).write.parquet(f"{staging_path}/{_KEPT_ROWS_PATH}")

    def receiving(
        self, df: DataFrame, *, replace: bool
    ) -> AbstractContextManager[DataFrame]:
        if replace and self._takes_files():
            return self._receiving_files(df)
        return super().receiving(df, replace=replace)

    def overwrite_partitions(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``grouped`` to skip the shuffle when each task already holds few partition values.
        """
        self.recover()
        if self.partition_column is None:
            raise ValueError(f"{self.name} is not partitioned")
        self._insert(self._laid_out(df, grouped), "OVERWRITE", mode="dynamic")

    def truncate(self) -> None:
        # TRUNCATE TABLE fails on external tables; an empty overwrite works for any table type.
        self.recover()
        self._insert(create_local_df(self.spark, [], self.schema), "OVERWRITE")

    def truncate_partitions(self, values: Iterable[str]) -> None:
        """Remove all rows from the given partitions."""
        self.recover()
        self._clear(values)

    def rewrite(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Replace the table, or the given partitions, with ``df``, which may read from the table.

        An overwrite deletes old files before the new ones are in place, so the rows are first
        written to a staging directory next to the table and kept until published. A failure during
        staging leaves the table unchanged. A later failure is repaired by :meth:`recover`, which
        runs before every write. Until then, reads raise ``UnfinishedRewriteError``.
        """
        if partitions is not None and not partitions:
            return
        self.recover()
        # With no existing rows to protect, staging would only double the write cost.
        if partitions is None and self.read().isEmpty():
            self.append(df)
        elif partitions is not None and self.read_partitions(partitions).isEmpty():
            self.overwrite_partitions(df)
        else:
            with self._replacement() as staging_path:
                self._laid_out(df).write.parquet(f"{staging_path}/{_KEPT_ROWS_PATH}")
                if partitions is not None:
                    emptied_partitions = set(partitions) - set(
                        self.partitions_of(self._rows_of(staging_path))
                    )
                    filesystem.write_text(
                        self.spark,
                        f"{staging_path}/{_EMPTIED_PARTITIONS_FILE}",
                        json.dumps([*emptied_partitions]),
                    )

    def recover(self) -> None:
        """Complete any rewrite that was interrupted during publishing."""
        for staging_path in self._unpublished_copies():
            self._publish(staging_path)

    def companion(self, suffix: str) -> CatalogTable:
        location = self.location and f"{self.location.rstrip('/')}_{suffix}"
        return CatalogTable(self.spark, f"{self.name}_{suffix}", location)

    def _unpublished_copies(self) -> list[str]:
        self.require()
        markers = filesystem.glob_paths(
            self.spark, f"{self._pending_folder()}/*/{_READY}"
        )
        staging_paths = [marker.removesuffix(f"/{_READY}") for marker in markers]
        return [
            path
            for path in staging_paths
            if not filesystem.exists(self.spark, f"{path}/{_PUBLISHED}")
        ]

    @contextmanager
    def _batch(self, df: DataFrame, batch: str) -> Iterator[tuple[DataFrame, str]]:
        """Yield the conformed rows and the batch's partition path, then register the partition."""
        self.create_for_batches(df.schema)
        if self.partition_column != BATCH_COLUMN:
            raise ValueError(f"{self.name} is not partitioned by {BATCH_COLUMN}")
        partition_path = f"{self.folder}/{BATCH_COLUMN}={validate_batch_label(batch)}"
        yield conform_to_schema(df, self.schema).drop(BATCH_COLUMN), partition_path
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {literal(batch)})"
        )

    @contextmanager
    def _receiving_files(self, df: DataFrame) -> Iterator[DataFrame]:
        """Write ``df`` once, with accepted rows in separate files that then replace the table's."""
        self.recover()
        conformed_df = conform_to_schema(
            df, StructType([*self.schema, df.schema[ASIDE]])
        )
        with self._replacement() as staging_path:
            with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                writer = conformed_df.withColumn(_KEPT_COLUMN, isnull(ASIDE)).write
                writer.parquet(f"{staging_path}/rows", partitionBy=_KEPT_COLUMN)
            yield self.spark.read.schema(conformed_df.schema).parquet(
                f"{staging_path}/rows"
            ).select(ASIDE)

    @contextmanager
    def _replacement(self) -> Iterator[str]:
        """Yield a staging path next to the table and publish its contents if the block succeeds."""
        staging_dir = ManagedDirectory(self.spark, self._pending_folder())
        try:
            yield staging_dir.path
        except BaseException:
            staging_dir.remove()
            raise
        filesystem.touch(self.spark, f"{staging_dir.path}/{_READY}")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def _publish(self, staging_path: str) -> None:
        if filesystem.exists(self.spark, f"{staging_path}/{_EMPTIED_PARTITIONS_FILE}"):
            self._insert(self._rows_of(staging_path), "OVERWRITE", mode="dynamic")
            self._clear(
                json.loads(
                    filesystem.read_text(
                        self.spark, f"{staging_path}/{_EMPTIED_PARTITIONS_FILE}"
                    )
                )
            )
        elif self._takes_files():
            if not filesystem.exists(self.spark, f"{staging_path}/{_CLEARED}"):
                self._insert(create_local_df(self.spark, [], self.schema), "OVERWRITE")
                filesystem.touch(self.spark, f"{staging_path}/{_CLEARED}")
            filesystem.move_files(
                self.spark, f"{staging_path}/{_KEPT_ROWS_PATH}", self.folder
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            self._insert(self._rows_of(staging_path), "OVERWRITE")
        filesystem.touch(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _takes_files(self) -> bool:
        """Return whether Parquet files with a matching schema can be moved directly into the table."""
        self.require()
        is_parquet = self._description.get("provider", "").lower() == "parquet"
        return (
            is_parquet
            and not self.partition_column
            and "num_buckets" not in self._description
        )

    def _clear(self, partitions: Iterable[str]) -> None:
        for value in partitions:
            empty_df = create_local_df(self.spark, [], self.schema).drop(
                self.partition_column
            )
            target = (
                f"PARTITION ({identifier(self.partition_column)} = {literal(value)})"
            )
            self._insert(empty_df, "OVERWRITE", target=target)

    def _rows_of(self, staging_path: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            f"{staging_path}/{_KEPT_ROWS_PATH}"
        )
        # Spark would skip its own sort while another step has ``_CONCURRENT_WRITER_SETTINGS`` set.
        return (
            df.sortWithinPartitions(self.partition_column)
            if self.partition_column
            else df
        )

    def _insert(
        self, df: DataFrame, insert_type: str, mode: str = "static", target: str = ""
    ) -> None:
        # Without a unique attempt ID, a write would also commit files left by a failed write.
        options = (
            f"partitionOverwriteMode = '{mode}', "
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        statement = f"INSERT {insert_type} TABLE {self.name} WITH ({options}) {target}"
        with temporary_settings(
            df.sparkSession, _SMALL_PARTITION_SETTINGS if self.partition_column else {}
        ):
            df.sparkSession.sql(f"{statement} SELECT * FROM {{rows}}", rows=df)

    def _laid_out(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Conform and rebalance ``df`` so small partitions get one file and skewed ones many tasks."""
        conformed_df = conform_to_schema(df, self.schema)
        column = self.partition_column
        if column is None:
            return conformed_df
        clustered_df = (
            conformed_df if grouped else conformed_df.hint("rebalance", column)
        )
        return clustered_df.sortWithinPartitions(column)

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _pending_folder(self) -> str:
        return f"{self.folder}.pending"

    def _folder_has_data(self) -> bool:
        return (
            bool(self.location)
            and filesystem.count_visible(self.spark, self.location) > 0
        )

    def _define(self, columns_ddl: str = "", partition_by: str | None = None) -> None:
        """Create the table, inferring the schema from its files if ``columns_ddl`` is empty.

        A missing namespace is also created, located at the table's parent directory.
        """
        table_location_clause = namespace_location_clause = ""
        if self.location:
            filesystem.make_directory(self.spark, self.location)
            table_location_clause = f"LOCATION {literal(self.location)}"
            namespace_location_clause = (
                f"LOCATION {literal(self.location.rstrip('/').rpartition('/')[0])}"
            )
        if namespace := self.name.rpartition(".")[0]:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} {namespace_location_clause}"
            )
        partition_clause = (
            f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {columns_ddl} USING parquet {partition_clause} {table_location_clause}"
        )
        if self._folder_has_data() and self.partition_column:
            self.spark.catalog.recoverPartitions(self.name)


@dataclass(frozen=True)
class CatalogWarehouse:
    """Catalog tables under one root: ``rd.product`` is stored at ``root/rd/table=product``.

    ``prefix`` is prepended to every namespace so that several warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create an empty warehouse in shared scratch storage, cleaned up with other scratch data."""
        prefix = f"{generate_unique_name('w')}_"

        def drop_namespaces() -> None:
            for namespace in spark.catalog.listDatabases(f"{prefix}*"):
                spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")

        register_cleanup(drop_namespaces)
        return cls(spark, create_scratch_folder(spark).path, prefix)

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the table ``layer.table``, which may not exist yet."""
        layer, table = name.lower().split(".")
        location = self.path(layer, f"{_FOLDER_KEY}={table}")
        return CatalogTable(self.spark, f"{self.prefix}{layer}.{table}", location)

    def path(self, *parts: str) -> str:
        """Return a fully qualified path under the root.

        The catalog would resolve a relative path against its own warehouse directory.
        """
        return filesystem.qualify_path(self.spark, "/".join([self.root, *parts]))
