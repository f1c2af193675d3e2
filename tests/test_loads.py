"""Tests for single-table loads and the logged jobs built on them. Input files are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest

from ledgerload.errors import (
    MalformedFileError,
    LoadError,
    MissingFilesError,
    MissingTableError,
    UnknownColumnsError,
)
from ledgerload.feeds import (
    BALANCES,
    CURRENCIES,
    POSTINGS,
    PRODUCTS,
    RATES,
    SEMICOLON_UTF8,
    Feed,
)
from ledgerload.plans.attempts import attempt
from ledgerload.plans.control_totals import compute_control_totals
from ledgerload.plans.load import LoadResult, append_files, refresh_table
from ledgerload.quality.postings import quarantine_postings
from ledgerload.sources.files import MAX_WHOLE_FILE_BYTES
from ledgerload.tables.catalog import CatalogWarehouse
from tests.comparison import assert_rows_equal
from tests.metrics import counting_rows
from tests.rows import create_df, put, raw_rows, create_typed_df

DETAIL_FILES = {
    "ft_balance_f": "account_rk;on_date;balance_out\n1;31.12.2023;100\n1;31.01.2024;#####\n",
    "ft_posting_f": (
        "oper_date;debit_account_rk;credit_account_rk;debit_amount;credit_amount\n"
        "15-01-2024;1;2;90;1\n"
    ),
    "md_account_d": (
        "account_rk;valid_from;account_number;currency_rk;currency_code\n"
        "1;2020-01-01;30102810;1;810\n2;2020-01-01;30110840;2;840\n"
    ),
    "md_currency_d": "currency_rk\n1\n",
    "md_exchange_rate_d": "currency_rk;valid_from;rate\n2;2024-01-01;90.5\n",
    "md_ledger_account_s": "ledger_account;valid_from;chapter\n30102;2020-01-01;А\n",
}


def write_feed_files(directory, *feeds):
    for feed in feeds:
        put(
            directory / f"{feed.name}.csv",
            DETAIL_FILES[feed.name].encode(feed.dialect.encoding),
        )
    return str(directory)


def test_refresh_overwrites_rows_and_stores_rejects(spark, tmp_path, warehouse):
    table = warehouse.table("ds.ft_balance_f")
    table.append(create_typed_df(spark, BALANCES, "account_rk", (-1,)))
    path = put(
        tmp_path / "f.csv",
        b"balance_out;account_rk;on_date\n1.5;1.0;31.12.2999\n;2;30.02.2024\n1,5;3;01.01.2024\n",
    )
    for _ in range(2):
        result = refresh_table(path, BALANCES, table, coerce_dates=True, batch="b")
        assert result == LoadResult(2, 1)

    stored_df = table.read().select("account_rk", "on_date", "balance_out")
    assert_rows_equal(
        stored_df, [(1, date(2999, 12, 31), Decimal("1.5")), (2, None, None)]
    )
    ((reason, record, _),) = table.rejects.read().collect()
    assert reason == "bad_amount:balance_out"
    assert json.loads(record)["balance_out"] == "1,5"
    assert json.loads(record)["_path"].endswith("f.csv")


def test_refresh_overwrites_table_only_when_files_are_valid(spark, tmp_path, warehouse):
    table = warehouse.table("ds.md_currency_d")
    header_only_path = put(tmp_path / "h", b"currency_rk")
    with pytest.raises(MissingTableError):
        refresh_table(header_only_path, CURRENCIES, table)
    table.append(create_typed_df(spark, CURRENCIES, "currency_rk", (-1,)))

    with pytest.raises(MissingFilesError):
        refresh_table(str(tmp_path / "absent"), CURRENCIES, table)
    put(tmp_path / "undefined", b"currency_name\nx\x81\n")
    with pytest.raises(MalformedFileError, match="bad_encoding in .*undefined"):
        refresh_table(str(tmp_path), CURRENCIES, table)
    assert table.read().count() == 1

    refresh_table(header_only_path, CURRENCIES, table)
    assert table.read().isEmpty()


@pytest.mark.parametrize("size", [10_000, MAX_WHOLE_FILE_BYTES], ids=["small", "large"])
def test_fault_detection_is_independent_of_file_size(spark, tmp_path, warehouse, size):
    table = warehouse.table("rd.product")
    table.append(create_typed_df(spark, PRODUCTS, "product_rk", (-1,)))
    body = f"{'Вклад' * 100}\n".encode() * (size // 1000 + 1)
    for content, fault in (
        (b"\xef\xbb\xbfproduct_name\n" + body, "bad_header"),
        (b"product_name\n" + body + b"last\r", "bad_quoting"),
        (b"unknown\n" + body + b'"x"y\n', "bad_quoting"),
    ):
        with pytest.raises(MalformedFileError, match=fault):
            refresh_table(put(tmp_path / "f.csv", content), PRODUCTS, table)
    assert_rows_equal(table.read().select("product_rk"), [(-1,)])


def test_refresh_writes_each_accepted_row_once(spark, tmp_path, warehouse):
    table = warehouse.table("ds.ft_posting_f")
    table.create_if_missing(POSTINGS.schema)
    path = put(tmp_path / "f.csv", b"debit_amount\n" + b"1\n" * 1000 + b"1,5\n")
    with counting_rows(spark) as row_counts:
        assert refresh_table(path, POSTINGS, table) == LoadResult(1000, 1)
    assert row_counts.written == 1000 + 2

    reopened_warehouse = CatalogWarehouse(
        spark, warehouse.root, f"{warehouse.prefix}again_"
    )
    assert reopened_warehouse.table("ds.ft_posting_f").read().schema == POSTINGS.schema


def test_date_format_inference_is_opt_in(tmp_path, warehouse):
    day_first = {
        "2018/01/31": date(2018, 1, 31),
        "1.2.2018": date(2018, 2, 1),
        "12/31/18T23:59:59": date(2018, 12, 31),
        "31-1-18": date(2018, 1, 31),
        "5 НОЯ 2023": date(2023, 11, 5),
        "9 мая 24": date(2024, 5, 9),
        **dict.fromkeys(
            ["1.2-2018", " 1.2.2018", "30.02.2018", "1.2.2018 24:00:00", "1/2/0000"]
        ),
    }
    month_first = {"1/2/2018": date(2018, 1, 2), "1/13/2018": date(2018, 1, 13)}
    for name, dates in (("a", day_first), ("b", month_first)):
        records = "".join(f"{text};{text};10.3.2024 02:30:00\n" for text in dates)
        put(tmp_path / name, f"purpose;oper_date;entered_at\n{records}".encode())
    strict_table = warehouse.table("ds.strict")
    lenient_table = warehouse.table("ds.guessing")

    assert append_files(str(tmp_path), POSTINGS, strict_table).loaded_rows == 0
    append_files(
        str(tmp_path), POSTINGS, lenient_table, coerce_dates=True, guess_dates=True
    )
    expected = [
        (*pair, datetime(2024, 3, 10, 2, 30))
        for pair in (day_first | month_first).items()
    ]
    assert_rows_equal(
        lenient_table.read().select("purpose", "oper_date", "entered_at"), expected
    )


def test_refresh_applies_target_types_and_defaults(tmp_path, warehouse):
    table = warehouse.table("ds.rates")
    table.create_if_missing(
        "rate DECIMAL(4, 2) DEFAULT 1, currency_rk SMALLINT, valid_from DATE, valid_to DATE, "
        "origin STRING DEFAULT 'file'"
    )
    put(tmp_path / "a.csv", b"currency_rk;rate\n1;\n2;0.125\n70000;2\n")
    put(tmp_path / "b.csv", b"currency_rk\n3\n")

    assert refresh_table(str(tmp_path), RATES, table) == LoadResult(2, 2)
    stored_df = table.read().select("currency_rk", "rate", "origin")
    assert_rows_equal(stored_df, [(1, None, "file"), (3, 1, "file")])


def test_schemaless_feed_uses_target_or_inferred_schema(tmp_path, warehouse):
    feed = Feed("anything", SEMICOLON_UTF8)
    path = put(
        tmp_path / "f.csv",
        b"ID;ON_DATE;code;a.b c;flag\n1;01.02.2018;036;1.5;true\nNA;31.01.2018;840;2;False\n",
    )
    inferred_table = warehouse.table("ds.created")
    append_files(path, feed, inferred_table, coerce_dates=True)
    types = [dtype for _, dtype in inferred_table.read().dtypes]
    assert types == ["bigint", "date", "string", "double", "boolean"]
    assert (1, date(2018, 2, 1), "036", 1.5, True) in inferred_table.read().collect()

    predefined_table = warehouse.table("ds.defined")
    predefined_table.create_if_missing("id INT, on_date TIMESTAMP_NTZ, code STRING")
    with pytest.raises(UnknownColumnsError):
        refresh_table(path, feed, predefined_table, coerce_dates=True)
    subset_path = put(tmp_path / "g.csv", b"ON_DATE;ID\n31-01-2018;7\nsoon;8\n")
    refresh_table(subset_path, feed, predefined_table, coerce_dates=True)
    assert_rows_equal(
        predefined_table.read(), [(7, datetime(2018, 1, 31), None), (8, None, None)]
    )


def test_stores_valid_postings_and_quarantines_invalid_unchanged(spark, warehouse):
    valid_row = (1, "31-01-2024", 1, 2, "-0", "5", "NA", " as sent ")
    invalid_row = (None, "31.01.2024", 1, 2, "NA", "5,5", None, "NA")
    raw_df = raw_rows(
        spark, POSTINGS, " ".join(POSTINGS.columns), valid_row, invalid_row, invalid_row
    )
    valid_table = warehouse.table("ds.usable")
    quarantine_table = warehouse.table("ds.quarantine")

    quarantine_postings(raw_df, valid_table, quarantine_table)
    assert_rows_equal(
        valid_table.read(), [(1, date(2024, 1, 31), 1, 2, 0, 5, None, " as sent ")]
    )
    assert_rows_equal(
        quarantine_table.read(),
        [(*invalid_row, "no_id,bad_date,no_amount,bad_amount")] * 2,
    )

    with pytest.raises(LoadError, match="3 postings came in, but 4"):
        quarantine_postings(raw_df, quarantine_table, quarantine_table)


def test_retries_step_until_success():
    step = mock.Mock(side_effect=[OSError(), OSError(), "done"])
    outcome = attempt("step", step)
    assert (outcome.attempts, outcome.unwrap()) == (3, "done")


def test_control_totals_handle_all_types_and_empty_tables(spark):
    schema = "id bigint, day date, at timestamp_ntz, text string"
    non_null_row = (2**63 - 1, date(1970, 1, 3), datetime(1970, 1, 1, 1), "я🧾")
    df = create_df(spark, schema, non_null_row, (1, None, None, None))
    expected = [
        ("id", 2, 2, 2**63),
        ("day", 2, 1, 2),
        ("at", 2, 1, 3600),
        ("text", 2, 1, 2),
    ]
    assert_rows_equal(compute_control_totals(df), expected)
    assert_rows_equal(
        compute_control_totals(create_df(spark, schema)),
        [(row[0], 0, 0, 0) for row in expected],
    )
