"""Incrementally update deals, balances and turnover from streams of raw rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerload.feeds import BALANCES, DEALS, POSTINGS
from ledgerload.functions.dates import month_start
from ledgerload.functions.money import total
from ledgerload.marts.turnover import compute_ledger_daily_turnover
from ledgerload.operators.frames import all_not_null
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.screening import (
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    typed,
)
from ledgerload.operators.upsert import upsert_top_ranked, merge
from ledgerload.scratch import staged
from ledgerload.streaming.runner import StreamOptions, deduplicate_stream, start
from ledgerload.tables.base import BATCH_COLUMN, Table
from ledgerload.tables.catalog import CatalogTable

# Balance changes are compacted into the base table once they exceed this fraction of its row count.
COMPACTION_RATIO = 0.1

_TURNOVER_KEY = ("month", "oper_date", "ledger_account")
_TURNOVER_COLUMNS = """
    oper_date DATE,
    ledger_account STRING,
    sides BIGINT,
    debit_roubles DECIMAL(38, 8),
    credit_roubles DECIMAL(38, 8),
    last_batch STRING,
    month DATE
"""


def append_new_deals(
    raw_df: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append new deal rows, deduplicating across extracts regardless of ``sent_on``."""
    feed = DEALS.without("sent_on")
    validated_df = validate_rows(raw_df.select(*feed.columns), feed)
    output_df = deduplicate_stream(get_valid_rows(validated_df)).unionByName(
        get_rejected_rows(validated_df), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.rejects.append_batch(get_rejected_rows(batch_df), batch)
        table.append_batch(get_valid_rows(batch_df), batch)

    return start(output_df, write_batch, options, output_mode="update")


def track_latest_balances(
    raw_df: DataFrame,
    table: CatalogTable,
    options: StreamOptions,
    compaction_ratio: float = COMPACTION_RATIO,
) -> StreamingQuery:
    """Maintain one row per account with its latest balance and report count (``reports``).

    Batches append to the companion ``_changes`` table, so read with :func:`read_current_balances`.
    Compaction runs once changes exceed ``compaction_ratio`` of the table; 0 compacts every batch.
    """
    balances = typed(raw_df, BALANCES).filter(
        all_not_null(*BALANCES.key, "balance_out")
    )
    latest_balances = get_top_row_per_key(
        balances, ["account_rk"], ["on_date", "entered_at"], reports=count("*")
    )
    changes = table.companion("changes")
    table.create_if_missing(latest_balances.schema)
    changes.create_for_batches(latest_balances.schema)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.recover()
        changes.append_batch(batch_df, batch)
        if changes.read().count() > compaction_ratio * table.read().count():
            upsert_top_ranked(
                table, changes.read().drop(BATCH_COLUMN), ["account_rk"], ["reports"]
            )
            changes.truncate()

    return start(latest_balances, write_batch, options, output_mode="update")


def read_current_balances(table: CatalogTable) -> DataFrame:
    """Read the :func:`track_latest_balances` table, merging in any uncompacted changes."""
    # Every update increases an account's report count, so it serves as a version number.
    changes = table.companion("changes").read().drop(BATCH_COLUMN)
    return get_top_row_per_key(
        table.read().unionByName(changes), ["account_rk"], ["reports"]
    )


def track_ledger_turnover(
    raw_df: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    table: CatalogTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain daily rouble turnover per ledger account, deduplicating resent postings.

    The table is partitioned by month. Each batch adds its totals to the affected partitions and
    records its ID in ``last_batch``, so replaying the batch after a restart is idempotent.
    """
    postings = deduplicate_stream(typed(raw_df, POSTINGS).drop("purpose"))
    table.create_if_missing(_TURNOVER_COLUMNS, partition_by="month")

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        turnover = compute_ledger_daily_turnover(batch_df, accounts, rates)
        with staged(
            turnover.withColumn("month", month_start("oper_date"))
        ) as increments:
            merge(
                table,
                increments,
                _TURNOVER_KEY,
                partial(_merge_turnover_idempotently, increments, batch),
            )

    return start(postings, write_batch, options, output_mode="update")


def _merge_turnover_idempotently(
    increments: DataFrame, batch: str, existing_df: DataFrame
) -> DataFrame:
    committed_months = (
        existing_df.filter(col("last_batch") == batch).select("month").distinct()
    )
    return (
        increments.join(committed_months, "month", "left_anti")
        .unionByName(existing_df.drop("last_batch"))
        .groupBy(*_TURNOVER_KEY)
        .agg(
            F.sum("sides").alias("sides"),
            total("debit_roubles").alias("debit_roubles"),
            total("credit_roubles").alias("credit_roubles"),
            lit(batch).alias("last_batch"),
        )
    )
