"""Incremental merge and deduplication jobs that keep tables current without a full reload.

Every job is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ledgerload.feeds import BALANCES, DEALS, POSTINGS
from ledgerload.functions.money import sum_or_zero
from ledgerload.operators.frames import all_not_null, broadcast_if_small, union_all
from ledgerload.operators.greatest import get_top_row_per_key, build_ranking_key
from ledgerload.operators.screening import (
    get_valid_rows,
    as_rejects,
    get_rejected_rows,
    validate_rows,
)
from ledgerload.operators.upsert import upsert_top_ranked
from ledgerload.scratch import materialize, staged
from ledgerload.tables.base import derive_batch_label, generate_batch_label
from ledgerload.tables.catalog import CatalogTable


def upsert_balances(raw_df: DataFrame, table: CatalogTable) -> None:
    """Upsert raw balances by account and date, keeping the latest entry in any arrival order.

    The table is partitioned by date, and only the dates present in the input are rewritten.
    """
    table.create_if_missing(BALANCES.schema, partition_by="on_date")
    required = (*BALANCES.key, "balance_out")
    with staged(
        validate_rows(raw_df, BALANCES, coerce_dates=True, required=required)
    ) as validated_df:
        table.rejects.append_batch(
            get_rejected_rows(validated_df), derive_batch_label(validated_df)
        )
        upsert_top_ranked(
            table, get_valid_rows(validated_df), BALANCES.key, first_by=["entered_at"]
        )


def merge_postings(increment_df: DataFrame, table: CatalogTable) -> DataFrame:
    """Merge typed postings by ``posting_rk`` into a table partitioned by booking date.

    The latest entry is kept, which may move a posting to another partition. Unchanged partitions
    are not rewritten. Returns ``merged_rows`` and ``replaced_rows`` for each changed partition.
    """
    table.create_if_missing(POSTINGS.schema, partition_by="oper_date")
    table.recover()
    is_valid = all_not_null("posting_rk", "oper_date")
    reason = when(col("posting_rk").isNull(), "missing:posting_rk")
    rejects_df = as_rejects(
        increment_df.filter(~is_valid), reason.otherwise("missing:oper_date")
    )
    table.rejects.append_batch(rejects_df, derive_batch_label(increment_df))
    with (
        staged(
            get_top_row_per_key(
                increment_df.filter(is_valid), POSTINGS.key, ["entered_at"]
            )
        ) as incoming_df,
        staged(_resolve_merge_conflicts(incoming_df, table)) as conflicts_df,
    ):

        def exclude_postings(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
            ids_df = broadcast_if_small(excluded_df.select("posting_rk"))
            return df.join(ids_df, "posting_rk", "left_anti")

        upserts_df = exclude_postings(incoming_df, conflicts_df.filter("NOT won"))
        replaced_df = conflicts_df.filter("won")
        changes_df = materialize(_count_changes_by_day(upserts_df, replaced_df))
        partitions = table.partitions_of(changes_df)
        table.rewrite(
            exclude_postings(
                table.read_partitions(partitions), replaced_df
            ).unionByName(upserts_df),
            partitions,
        )
    return changes_df


def summarize_merge(table: CatalogTable, changes_df: DataFrame) -> DataFrame:
    """Summarize each booking date before and after the merge that returned ``changes_df``."""
    after_df = (
        table.read()
        .groupBy("oper_date")
        .agg(
            count("*").alias("rows_after"),
            sum_or_zero("debit_amount").alias("debit_sum"),
        )
    )
    summary_df = after_df.join(changes_df, "oper_date", "full").fillna(0)
    rows_before = col("rows_after") - col("merged_rows") + col("replaced_rows")
    return summary_df.select(
        "oper_date",
        rows_before.alias("rows_before"),
        "rows_after",
        "merged_rows",
        "replaced_rows",
        "debit_sum",
    )


def deduplicate_deals(table: CatalogTable) -> None:
    """Remove duplicates left by appends, keeping the most recently sent row per deal version.

    Duplicates and rows with a null key go to the rejects table, with identical rows collapsed into
    one record and counted in ``copies``. If the table itself has a ``copies`` column, it is set to
    the number of original rows that each remaining row represents.
    """
    table.recover()
    existing_df, key = table.read(), list(DEALS.key)
    columns = existing_df.drop("copies").columns
    copy_count = (
        coalesce("copies", lit(1)) if "copies" in existing_df.columns else lit(1)
    )
    has_key = all_not_null(*key)
    latest_df = get_top_row_per_key(
        existing_df.filter(has_key),
        key,
        ["sent_on"],
        _rows=count("*"),
        _copies=F.sum(copy_count),
    )
    with staged(latest_df) as deduplicated_df:
        # Removed rows = all rows of duplicated keys - the row retained for each + null-key rows.
        retained_df = deduplicated_df.filter(col("_rows") > 1)
        duplicates_df = existing_df.join(
            broadcast_if_small(retained_df.select(*key)), key, "left_semi"
        )
        signed_df = union_all(
            df.select(*columns, lit(sign).alias("sign"))
            for df, sign in (
                (duplicates_df, 1),
                (retained_df, -1),
                (existing_df.filter(~has_key), 1),
            )
        )
        removed_df = (
            signed_df.groupBy(*columns)
            .agg(F.sum("sign").alias("copies"))
            .filter("copies > 0")
        )
        reason = when(has_key, "superseded").otherwise("missing_key")
        table.rejects.append_batch(
            as_rejects(removed_df, reason), generate_batch_label()
        )
        table.rewrite(
            deduplicated_df.withColumn("copies", col("_copies")).select(
                *existing_df.columns
            )
        )


def _resolve_merge_conflicts(incoming_df: DataFrame, table: CatalogTable) -> DataFrame:
    """Return each matched posting's ID and stored date, and whether the incoming row ``won``."""
    ranking_key = build_ranking_key(list(POSTINGS.columns), ["entered_at"])
    # The full-table scan reads only IDs. Complete rows are read only from partitions with a match.
    ids_df = broadcast_if_small(incoming_df.select("posting_rk"))
    partitions = table.partitions_of(
        table.read().join(ids_df, "posting_rk", "left_semi")
    )
    matched_df = table.read_partitions(partitions).join(
        ids_df, "posting_rk", "left_semi"
    )
    incoming_ranks_df = incoming_df.select(
        "posting_rk", ranking_key.alias("challenger")
    )
    return matched_df.join(incoming_ranks_df, "posting_rk").select(
        "posting_rk", "oper_date", (col("challenger") > ranking_key).alias("won")
    )


def _count_changes_by_day(merged_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
    dfs_by_metric = {"merged_rows": merged_df, "replaced_rows": replaced_df}
    changes_df = union_all(
        df.select("oper_date", lit(name).alias("part"))
        for name, df in dfs_by_metric.items()
    )
    return changes_df.groupBy("oper_date").agg(
        *[count_if(col("part") == name).alias(name) for name in dfs_by_metric]
    )
