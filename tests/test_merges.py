"""Tests for in-place table updates: idempotency, out-of-order data and crash recovery."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import dayofmonth, lit

from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    DEALS,
    POSTINGS,
    PRODUCTS,
    RATES,
    RETURNED_FORM,
)
from ledgerload.marts.history import clean_history, unusable_versions
from ledgerload.plans import mart_layer, merges
from ledgerload.report import period_files
from ledgerload.report.returns import apply_corrections, with_outcomes
from ledgerload.sources.raw_tables import RawTables
from tests.comparison import assert_rows_equal
from tests.failures import SimulatedCrash, stopping_after, stopping_while_publishing
from tests.rows import raw_rows, create_typed_df

EARLY = "2024-02-01 00:00:00"
LATE = "2024-06-01 00:00:00"


def test_upsert_does_not_overwrite_newer_balance(spark, warehouse):
    table = warehouse.table("ds.balances")
    columns = "account_rk on_date balance_out entered_at"
    newer_df = raw_rows(
        spark, BALANCES, columns, (1, "31.01.2024", "5", LATE), (1, "never", "6", LATE)
    )
    older_df = raw_rows(
        spark,
        BALANCES,
        columns,
        (1, "31.01.2024", "9", EARLY),
        (2, "29.02.2024", "7", None),
    )
    merges.upsert_balances(newer_df, table)
    with stopping_while_publishing(), pytest.raises(SimulatedCrash):
        merges.upsert_balances(older_df, table)
    merges.upsert_balances(older_df, table)
    merges.upsert_balances(newer_df, table)

    assert_rows_equal(
        table.read().select("account_rk", "balance_out"), [(1, 5), (2, 7)]
    )
    assert_rows_equal(
        table.rejects.read().select("reject_reason"), [("missing:on_date",)]
    )


def test_late_postings_rewrite_only_affected_partitions(spark, warehouse):
    table = warehouse.table("ds.postings")
    columns = "posting_rk oper_date debit_amount entered_at"

    def get_file_paths():
        return dict(table.read().select("posting_rk", "_metadata.file_path").collect())

    initial_rows = [
        (1, "01-01-2024", "1", EARLY),
        (2, "02-01-2024", "2", EARLY),
        (3, "03-01-2024", "3", LATE),
    ]
    merges.merge_postings(
        create_typed_df(spark, POSTINGS, columns, *initial_rows), table
    )
    paths_before = get_file_paths()
    moved_row = (1, "02-01-2024", "10", LATE)
    stale_row = (3, "03-01-2024", "30", EARLY)
    null_key_row = (None, None, None, None)
    updates_df = create_typed_df(
        spark, POSTINGS, columns, moved_row, moved_row, stale_row, null_key_row
    )

    summary_df = merges.summarize_merge(table, merges.merge_postings(updates_df, table))
    expected = [(1, 1, 0, 0, 1, 0), (2, 1, 2, 1, 0, 12), (3, 1, 1, 0, 0, 3)]
    assert_rows_equal(
        summary_df, [(date(2024, 1, day), *metrics) for day, *metrics in expected]
    )
    paths_after = get_file_paths()
    assert paths_after[3] == paths_before[3]

    assert merges.merge_postings(updates_df, table).isEmpty()
    assert get_file_paths() == paths_after
    assert_rows_equal(
        table.rejects.read().select("reject_reason"), [("missing:posting_rk",)]
    )


def test_deduplicate_deals_recovers_from_crash_and_stores_rejects(spark, warehouse):
    table = warehouse.table("rd.deal_info")
    rows = [(1, "2024-01-01", "z", "2024-01-02")] * 2 + [
        (1, "2024-01-01", None, "2024-01-03"),
        (2, "2024-01-01", "only", None),
        (None, "2024-01-01", "keyless", None),
    ]
    deals_df = create_typed_df(
        spark, DEALS, "deal_rk valid_from deal_name sent_on", *rows
    )
    table.append(deals_df.withColumn("copies", lit(None).cast("bigint")))

    with stopping_while_publishing(), pytest.raises(SimulatedCrash):
        merges.deduplicate_deals(table)
    merges.deduplicate_deals(table)

    deduplicated_df = table.read().select("deal_rk", "deal_name", "copies")
    assert_rows_equal(deduplicated_df, [(1, None, 3), (2, "only", 1)])
    rejects = [(row[0], json.loads(row[1])) for row in table.rejects.read().collect()]
    actual = [
        (reason, record["deal_name"], record["copies"]) for reason, record in rejects
    ]
    assert_rows_equal(actual, [("superseded", "z", 2), ("missing_key", "keyless", 1)])


def test_corrections_replace_all_rows_with_matching_key(spark, warehouse):
    table = warehouse.table("dm.form")
    columns = "from_date to_date ledger_account turn_deb_rub"

    def build_rows(*entries):
        return [("2023-01-01", "2023-01-31", *entry) for entry in entries]

    initial_rows = build_rows(
        ("1", "10"), ("1", "11"), ("2", "20"), ("2", "20"), (None, "30")
    )
    table.append(create_typed_df(spark, RETURNED_FORM, columns, *initial_rows))
    corrections = build_rows(
        ("1", None), ("3", "5"), ("3", "6"), ("2", "2,5"), (None, "1")
    )
    corrections = raw_rows(spark, RETURNED_FORM, columns, *corrections)

    outcomes_df = apply_corrections(corrections, table)
    corrected_df = with_outcomes(table.read(), outcomes_df)
    expected = [("1", None, "replaced"), ("3", 6, "inserted"), (None, 30, "kept")]
    expected += [("2", 20, "kept")] * 2
    assert_rows_equal(
        corrected_df.select("ledger_account", "turn_deb_rub", "outcome"), expected
    )
    assert table.rejects.read().count() == 2

    first_run_rows = table.read().collect()
    apply_corrections(corrections, table)
    assert_rows_equal(table.read(), first_run_rows)
    assert table.rejects.read().count() == 2


def test_interrupted_period_export_leaves_no_stale_manifest(spark, tmp_path):
    def count_manifest_entries():
        return spark.read.csv(
            list(map(str, tmp_path.glob("_manifest/*.csv"))), header=True
        ).count()

    old_df, new_df = (
        create_typed_df(spark, RETURNED_FORM, "chapter", (text,))
        for text in ("old", "new")
    )
    period_files.export_by_period(old_df, str(tmp_path))
    assert count_manifest_entries() == 1
    with stopping_after(period_files, "write_named_files"), pytest.raises(
        SimulatedCrash
    ):
        period_files.export_by_period(new_df, str(tmp_path))
    assert count_manifest_entries() == 0


def test_builds_marts_from_source_tables_since_cutoff_date(spark, warehouse):
    postings = [("05-01-2024", 1, "1"), ("05-02-2024", 1, "2")]
    source_tables = {
        "ds.ft_posting_f": (
            POSTINGS,
            "oper_date debit_account_rk debit_amount",
            *postings,
        ),
        "ds.md_account_d": (ACCOUNTS, ""),
        "ds.md_exchange_rate_d": (RATES, ""),
        "rd.deal_info": (DEALS, "deal_rk valid_from product_rk", (7, "2024-01-01", 3)),
        "rd.product": (PRODUCTS, "product_rk valid_from", (3, "2023-01-01")),
    }
    for name, table_spec in source_tables.items():
        warehouse.table(name).append(create_typed_df(spark, *table_spec))

    marts = (mart_layer.ACCOUNT_TURNOVER, mart_layer.DEAL_PRODUCTS)
    mart_layer.build_marts(warehouse, marts, since=date(2024, 2, 1))

    turnover_df, deal_products_df = (
        warehouse.table(mart.table).read() for mart in marts
    )
    assert_rows_equal(
        turnover_df.select("oper_date", "debit_amount"), [(date(2024, 2, 5), 2)]
    )
    assert_rows_equal(deal_products_df.select("deal_rk", "to_date"), [(7, date.max)])


def test_clean_history_trims_overlaps_merges_versions_and_preserves_gaps(spark):
    versions_df = create_typed_df(
        spark,
        ACCOUNTS,
        "account_rk valid_from valid_to holder_name",
        (1, "2024-01-01", None, None),
        (1, "2024-01-10", "2024-01-19", None),
        (1, "2024-01-15", "2024-01-02", "backwards"),
        (1, "2024-01-21", None, None),
        (1, "2024-01-25", None, "renamed"),
    )
    history_df = clean_history(versions_df, "account_rk")
    intervals_df = history_df.select(
        dayofmonth("valid_from"), dayofmonth("valid_to"), "holder_name"
    )
    assert_rows_equal(
        intervals_df, [(1, 19, None), (21, 24, None), (25, 31, "renamed")]
    )
    rejects_df = unusable_versions(versions_df, "account_rk").select("reject_reason")
    assert_rows_equal(rejects_df, [("ends_before_start",)])


def test_clean_history_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_history(
        RawTables(spark, awkward_dir).typed(ACCOUNTS), "account_rk"
    )
    assert_rows_equal(clean_history(cleaned_df, "account_rk"), cleaned_df)
