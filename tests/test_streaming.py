"""Tests for restarting streams that crash between a batch write and its checkpoint commit.

The rows and corrupt files are synthetic.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    DEALS,
    POSTINGS,
    PRODUCTS,
    RATES,
)
from ledgerload.operators.frames import create_local_df, union_all
from ledgerload.runlog.events import EVENT_SCHEMA
from ledgerload.session import configure, temporary_settings
from ledgerload.sources.files import scan_with_record_numbers
from ledgerload.sources.streams import read_file_stream
from ledgerload.streaming import alerts, facts, files, runner
from ledgerload.streaming.runner import StreamOptions
from tests.comparison import assert_rows_equal
from tests.failures import stopping_after
from tests.rows import create_inbox_df, put, raw_rows, create_typed_df

OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


def crash_and_restart_stream(start_query):
    """Process a micro-batch, crash before the checkpoint commit, then restart the query."""
    with stopping_after(runner, "_deliver"), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def play(spark, tmp_path):
    """Return a helper that runs a job on two batches, replaying the second after a crash."""
    folder = str(tmp_path / "arrivals")

    def run_batches(job, first_df, second_df, between_batches=lambda: None):
        first_df.write.parquet(folder)
        job(read_file_stream(spark, folder, first_df.schema)).awaitTermination()
        between_batches()
        second_df.write.parquet(folder, mode="append")
        crash_and_restart_stream(
            lambda: job(read_file_stream(spark, folder, first_df.schema))
        )

    return run_batches


def test_each_file_is_loaded_exactly_once(tmp_path, warehouse, options):
    folder = tmp_path / "in"
    table = warehouse.table("rd.deal_info")

    def start_query():
        return files.append_new_files(str(folder), table, options)

    folder.mkdir()
    start_query().awaitTermination()
    assert table.read().isEmpty()

    contents = [
        b"deal_rk\n7\nseven\n7\n",
        b"deal_rk\n7\nseven\n7\n",
        b'deal_rk\n"8\n',
        b"",
    ]
    for file_id, content in enumerate(contents):
        put(folder / f"{file_id}.csv", content)
    crash_and_restart_stream(start_query)
    os.utime(put(folder / "4.csv", b"deal_rk\n9\n"), (OLD_TIMESTAMP, OLD_TIMESTAMP))
    for _ in range(2):
        start_query().awaitTermination()

    loaded_df = table.read().select("file_id", "record_no")
    assert_rows_equal(loaded_df, [(0, 1), (0, 3), (1, 1), (1, 3), (4, 1)])
    assert table.rejects.read().count() == 2
    quarantined_df = (
        table.companion("quarantine").read().select("file_id", "fault", "content")
    )
    assert_rows_equal(
        quarantined_df, [(2, "bad_quoting", contents[2]), (3, "no_header", b"")]
    )


def test_large_file_is_split_across_tasks(
    spark, tmp_path, warehouse, options, at_scale
):
    folder = tmp_path / "in"
    table = warehouse.table("rd.deal_info")
    names = {n: "two\nlines" if n % 7 == 0 else "one" for n in range(1, 1001)}
    records = "".join(f'{n},"{name}"\n\n' for n, name in names.items()).encode()
    put(folder / "1.a [b]+c%.csv", b"deal_rk,deal_name\n" + records)
    put(folder / "2.csv", b"deal_rk\n" + records)
    put(folder / "3.csv", b"deal_rk\n1\n")
    with temporary_settings(
        configure(spark), {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        crash_and_restart_stream(
            lambda: files.append_new_files(
                str(folder), table, options, whole_file_bytes=99
            )
        )

    actual_df = table.read().select("file_id", "record_no", "deal_rk", "deal_name")
    assert_rows_equal(
        actual_df, [(3, 1, 1, None), *((1, n, n, name) for n, name in names.items())]
    )
    quarantined_df = (
        table.companion("quarantine").read().select("file_name", "fault", "content")
    )
    assert_rows_equal(quarantined_df, [("2.csv", "long_record", None)])
    assert (
        table.read()
        .filter("file_id = 1")
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 2
    )


def test_record_numbering_uses_all_shuffle_partitions(spark, tmp_path, at_scale):
    path, numbers = tmp_path / "1.csv", range(1, 1001)
    put(path, b"deal_rk\n" + "".join(f"{n}\n" for n in numbers).encode())
    records_df = scan_with_record_numbers(spark, [str(path)], DEALS)
    rows = records_df.selectExpr(
        "record_no", "deal_rk", "spark_partition_id() AS task"
    ).collect()
    assert_rows_equal([row[:2] for row in rows], [(n, str(n)) for n in numbers])
    assert len({row.task for row in rows}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_files_are_routed_exactly_once(spark, warehouse, options, play):
    feeds = (PRODUCTS, CURRENCIES)
    first_df = create_inbox_df(
        spark, PRODUCTS, [{"file_id": 1, "content": b"product_rk\n1\nx\n"}]
    )
    second_df = union_all(
        create_inbox_df(spark, feed, [{"file_id": file_id, "content": content}])
        for feed, file_id, content in (
            (PRODUCTS, 2, b"product_rk\n1\n"),
            (CURRENCIES, 3, b"currency_rk"),
            (CURRENCIES, 4, b"\x81"),
            (DEALS, 5, b"deal_rk\n1\n"),
        )
    )
    play(
        lambda stream: files.route_deliveries(stream, warehouse, options, feeds),
        first_df,
        second_df,
    )

    expected = [
        ("rd_product", "sound", 2, 2, 1),
        ("md_currency_d", "sound", 1, 0, 0),
        ("md_currency_d", "bad_encoding", 1, 0, 0),
        ("rd_deal_info", "unknown_feed", 1, 0, 0),
    ]
    assert_rows_equal(files.summarize_routing(warehouse, feeds), expected)
    quarantined_df = (
        warehouse.table(files.QUARANTINE_TABLE).read().select("file_id", "content")
    )
    assert_rows_equal(quarantined_df, [(4, b"\x81"), (5, b"deal_rk\n1\n")])


def test_deals_are_deduplicated_across_batches(spark, warehouse, options, play):
    table = warehouse.table("rd.deal_info")
    columns = "deal_rk deal_sum sent_on"
    first_batch = [(1, "5.5", "2024-01-01"), (None, None, None), (2, "5,5", None)]
    second_batch = [
        (1, "5.50", "bad"),
        (None, "NA", None),
        (1, "6", None),
        (1, "6", None),
    ]
    play(
        lambda stream: facts.append_new_deals(stream, table, options),
        raw_rows(spark, DEALS, columns, *first_batch),
        raw_rows(spark, DEALS, columns, *second_batch),
    )
    actual_df = table.read().select("deal_rk", "deal_sum")
    assert_rows_equal(actual_df, [(1, Decimal("5.5")), (None, None), (1, 6)])
    assert table.rejects.read().count() == 1


def test_late_report_does_not_overwrite_newer_balance(spark, warehouse, options, play):
    table = warehouse.table("dm.balances")
    columns = "account_rk on_date balance_out"
    second_batch = [(1, "31.01.2024", "9"), (2, "31.03.2024", "2"), (3, "", "9")]
    play(
        lambda stream: facts.track_latest_balances(stream, table, options),
        raw_rows(
            spark, BALANCES, columns, *[(n, "29.02.2024", "1") for n in (1, 2, 3)]
        ),
        raw_rows(spark, BALANCES, columns, *second_batch),
    )
    actual_df = facts.read_current_balances(table).select(
        "account_rk", "balance_out", "reports"
    )
    assert_rows_equal(actual_df, [(1, 1, 2), (2, 2, 2), (3, 1, 1)])


def test_small_balance_batch_does_not_rewrite_table_files(
    spark, warehouse, options, play
):
    table = warehouse.table("dm.balances")
    columns = "account_rk on_date balance_out"
    files_before = []
    play(
        lambda stream: facts.track_latest_balances(stream, table, options),
        raw_rows(
            spark, BALANCES, columns, *[(n, "29.02.2024", "1") for n in range(100)]
        ),
        raw_rows(spark, BALANCES, columns, (7, "31.03.2024", "2")),
        between_batches=lambda: files_before.extend(sorted(table.read().inputFiles())),
    )
    assert sorted(table.read().inputFiles()) == files_before
    actual_df = facts.read_current_balances(table).select("account_rk", "balance_out")
    assert_rows_equal(actual_df, [(n, 2 if n == 7 else 1) for n in range(100)])


def test_turnover_counts_duplicate_postings_once(spark, warehouse, options, play):
    table = warehouse.table("dm.turnover")
    columns = "account_rk valid_from account_number currency_rk"
    accounts_df = create_typed_df(
        spark, ACCOUNTS, columns, (1, "2020-01-01", "30102", 2)
    )
    rates_df = create_typed_df(
        spark, RATES, "currency_rk valid_from rate", (2, "2020-01-01", "10")
    )
    create_postings = partial(
        raw_rows, spark, POSTINGS, "oper_date debit_account_rk debit_amount purpose"
    )
    play(
        lambda stream: facts.track_ledger_turnover(
            stream, accounts_df, rates_df, table, options
        ),
        create_postings(("05-01-2024", 1, "1", "a"), ("05-03-2024", 1, "4", "a")),
        create_postings(("05-01-2024", 1, "1.0", "b"), ("05-01-2024", 1, "2", "a")),
    )
    actual_df = table.read().select(
        "oper_date", "sides", "debit_roubles", "credit_roubles"
    )
    assert_rows_equal(
        actual_df, [(date(2024, 1, 5), 2, 30, 0), (date(2024, 3, 5), 1, 40, 0)]
    )


def test_alerts_fire_on_timeout_and_clear_on_late_events(
    spark, warehouse, options, play
):
    table = warehouse.table("logs.alerts")

    def create_events(*events):
        midnight = datetime(2024, 3, 10)
        rows = [
            (log_id, "load", 1, phase, midnight + timedelta(minutes=minutes), None)
            for log_id, phase, minutes in events
        ]
        return create_local_df(spark, rows, EVENT_SCHEMA)

    def assert_alerts(*expected):
        assert_rows_equal(
            alerts.read_current_alerts(table).select("log_id", "alert"), expected
        )

    play(
        lambda stream: alerts.monitor_runs(stream, table, options),
        create_events(
            (1, "start", 0),
            (2, "end", 90),
            (3, "start", 30),
            (4, "start", 0),
            (4, "end", 60),
        ),
        create_events(
            (1, "end", 10), (2, "start", 95), (4, "end", 61), (5, "start", 35)
        ),
        between_batches=lambda: assert_alerts((1, "hanging"), (2, "no_start")),
    )
    assert_alerts((2, "reversed"), (3, "hanging"), (4, "slow"))
