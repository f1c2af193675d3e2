"""Tests for repairing values and files. The garbled text and corrupt files are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from ledgerload.feeds import (
    ACCOUNTS,
    ALL_FEEDS,
    BALANCES,
    DEALS,
    LEDGER_ACCOUNTS,
    PRODUCTS,
)
from ledgerload.inbox import salvage
from ledgerload.quality import queries, repairs
from ledgerload.sources.raw_tables import RawTables
from tests import awkward, by_hand
from tests.comparison import assert_rows_equal
from tests.rows import create_inbox_df, raw_rows


def test_parses_free_form_dates(spark):
    expected = {
        "5 янв 2024": datetime(2024, 1, 5),
        "«05» Января 2024 г.": datetime(2024, 1, 5),
        "3 мая 2024": datetime(2024, 5, 3),
        "Friday, January 5th, 2024": datetime(2024, 1, 5),
        "05-JAN-24": datetime(2024, 1, 5),
        "20240105": datetime(2024, 1, 5),
        " 2024/1/5 ": datetime(2024, 1, 5),
        "2024-01-05T10:20:30.5+03:00": datetime(2024, 1, 5, 10, 20, 30),
        "1/13/2024 12:05 AM": datetime(2024, 1, 13, 0, 5),
        "31/12/99": datetime(2999, 12, 31),
        "31.12.98": datetime(1998, 12, 31),
        **dict.fromkeys(
            ["30.02.2024", "00.00.0000", "30102", "5 marks 2024", "2024-01-05 25:00"]
        ),
    }
    texts = ["2024-01-20", "2999-12-31", None, "NA", *expected]
    raw_df = raw_rows(spark, PRODUCTS, "valid_to", *[(text,) for text in texts])
    actual_df = repairs.infer_free_form_dates([(PRODUCTS, raw_df)]).select(
        "raw_value", "parsed"
    )
    assert_rows_equal(actual_df, expected.items())


def test_infers_day_month_order_per_column(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(365)]
    formats = {"valid_from": "%m/%d/%y", "valid_to": "%d/%m/%y"}
    rows = [(day.isoformat(),) * 2 for day in days[::9]]
    rows += [tuple(day.strftime(fmt) for fmt in formats.values()) for day in days]
    raw_df = raw_rows(spark, PRODUCTS, " ".join(formats), *rows)

    actual_rows = repairs.infer_free_form_dates([(PRODUCTS, raw_df)]).collect()

    assert len(actual_rows) == 2 * len(days)
    for row in actual_rows:
        assert row.parsed == datetime.strptime(row.raw_value, formats[row.column_name])
        assert row.ambiguous == (
            row.parsed.day <= 12 and row.parsed.day != row.parsed.month
        )


def test_parses_formatted_amounts(spark):
    expected = {
        "12,50": Decimal("12.5"),
        "1\N{NO-BREAK SPACE}234 567,891": Decimal("1234567.891"),
        "(115.26)": Decimal("-115.26"),
        " 200.00 РУБ.": Decimal(200),
        "0,125": Decimal("0.125"),
        **dict.fromkeys(["1,234", "8 59.81", "#####", "17300.00.0", "(-5)", "9" * 16]),
    }
    raw_df = raw_rows(
        spark, BALANCES, "balance_out", *[(text,) for text in ["5", "NA", *expected]]
    )
    actual_df = repairs.parse_formatted_amounts([(BALANCES, raw_df)]).select(
        "raw_value", "repaired"
    )
    assert_rows_equal(actual_df, expected.items())


def test_repairs_mojibake_in_names(spark, data_dir):
    name_columns = (
        (ACCOUNTS, "holder_name"),
        (LEDGER_ACCOUNTS, "ledger_name"),
        (DEALS, "deal_name"),
        (PRODUCTS, "product_name"),
    )
    expected = Counter()
    for feed, column in name_columns:
        for (name,) in (
            RawTables(spark, data_dir).raw(feed).select(column).dropna().collect()
        ):
            repaired = name.encode("cp1251", "ignore").decode(errors="ignore")
            if (
                not name.isascii()
                and repaired.encode().decode("cp1251", "ignore") == name
            ):
                expected[feed.name, name, repaired] += 1
    actual_df = queries.repair_garbled_text(spark, data_dir)
    assert expected
    assert_rows_equal(actual_df, [(*key, count) for key, count in expected.items()])


def test_empty_feeds_are_still_profiled(spark, empty_dir):
    empty_stats = (0, 0, 0, 0, 0, None)
    expected = [
        (feed.name, name, *empty_stats) for feed in ALL_FEEDS for name in feed.columns
    ]
    assert_rows_equal(queries.profile_feed_columns(spark, empty_dir), expected)


def test_corrupt_record_does_not_affect_other_records(spark):
    rng = Random(8)
    header = ["product_rk", "terms", "product_name"]
    texts = [
        "plain",
        "a, b",
        'say "hi"',
        "two\nlines",
        "three\r\nshort\nlines",
        "Вклад",
    ]
    files, expected = [], []
    for file_id in range(150):
        records = [[str(n), *rng.choices(texts, k=2)] for n in range(8)]
        lines = [
            awkward.render_delimited([row], ",").encode("cp1251")
            for row in [header, *records]
        ]
        corrupt_index = rng.randrange(len(records))
        bad_prefix = rng.choice([b'"', b'"x"y', b"\x98", b"\r", b"1,2,"])
        lines[corrupt_index + 1] = bad_prefix + lines[corrupt_index + 1]
        files.append({"file_id": file_id, "content": b"".join(lines)})
        expected += [
            (file_id, *row) for row in records if row is not records[corrupt_index]
        ]

    recovered_df = salvage.pieces(create_inbox_df(spark, PRODUCTS, files)).filter(
        "outcome = 'recovered'"
    )
    actual_rows = [
        (row.file_id, *json.loads(row.fields).values())
        for row in recovered_df.collect()
    ]
    assert_rows_equal(actual_rows, expected)


def test_recovers_short_records_and_alternate_delimiters(spark):
    contents = [
        b'product_rk,terms\n1\n2,b\n3,"open\ntail\n4,d',
        b'product_rk\tterms\n5\t"a,b"\n',
        b'what,ever\n6,"open\n',
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    inbox_df = create_inbox_df(spark, PRODUCTS, files)
    expected = {
        b"1\n": None,
        b"2,b\n": None,
        b'3,"open\n': "bad_quoting",
        b"tail\n": "fragment",
        b"4,d": None,
        b'5\t"a,b"\n': None,
        b"what,ever\n": "bad_header",
        b'6,"open\n': "bad_header",
    }
    assert_rows_equal(
        salvage.pieces(inbox_df).select("content", "damage"), expected.items()
    )


def test_salvage_accounts_for_every_byte(spark, awkward_dir, warehouse):
    recovered_table = warehouse.table("inbox.recovered")
    quarantine_table = warehouse.table("inbox.damaged")
    segments = salvage.salvage_records(
        RawTables(spark, awkward_dir).inbox(), recovered_table, quarantine_table
    ).collect()

    files = by_hand.read_inbox(awkward_dir)
    contents = {
        file.file_id: file.content
        for file in files
        if file.status in salvage.SALVAGEABLE
    }
    for row in quarantine_table.read().collect():
        assert contents[row.file_id][row.byte_offset :][: row.byte_count] == row.content
    assert recovered_table.read().count() + quarantine_table.read().count() == len(
        segments
    )

    remaining_bytes = {
        file_id: bytearray(content) for file_id, content in contents.items()
    }
    for row in segments:
        byte_range = slice(row.byte_offset, row.byte_offset + row.byte_count)
        remaining_bytes[row.file_id][byte_range] = b"\n" * row.byte_count
    for content in remaining_bytes.values():
        assert (
            len(content.removeprefix(b"\xef\xbb\xbf").split()) <= 1
        ), "only a header may be left"
