"""Upsert rows into a table by key, rewriting as little as its partitioning allows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerload.operators.conform import conform_to_schema
from ledgerload.operators.frames import broadcast_if_small
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.scratch import materialize
from ledgerload.tables.catalog import CatalogTable


def merge(
    table: CatalogTable,
    incoming_df: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``combine`` to the existing rows that ``incoming_df`` can affect and rewrite them.

    If the table is partitioned by a key column, only the partitions present in ``incoming_df`` are
    rewritten; otherwise the whole table is. An interruption at any point loses no data.
    ``incoming_df`` is read more than once, so it should be materialized.
    """
    table.recover()
    if table.partition_column in key:
        affected_partitions = table.partitions_of(incoming_df)
        table.rewrite(
            combine(table.read_partitions(affected_partitions)), affected_partitions
        )
    else:
        table.rewrite(combine(table.read()))


def upsert_by_key(
    table: CatalogTable, incoming_df: DataFrame, key: Sequence[str]
) -> None:
    """Insert the incoming rows, replacing all existing rows with a matching key."""

    def combine(existing_df: DataFrame) -> DataFrame:
        # Materialize first, because AQE cannot split a skewed join fed by an aggregate.
        keys_df = materialize(incoming_df.select(*key).distinct())
        unmatched_df = existing_df.join(
            broadcast_if_small(keys_df), list(key), "left_anti"
        )
        return unmatched_df.unionByName(
            conform_to_schema(incoming_df, existing_df.schema)
        )

    merge(table, incoming_df, key, combine)


def upsert_top_ranked(
    table: CatalogTable,
    incoming_df: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str] = (),
) -> None:
    """Keep the top-ranked row per key across the existing and incoming rows.

    The operation is idempotent, and the result does not depend on the order of merges.
    """

    def combine(existing_df: DataFrame) -> DataFrame:
        return get_top_row_per_key(incoming_df.unionByName(existing_df), key, first_by)

    merge(table, incoming_df, key, combine)
