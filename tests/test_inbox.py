"""Test inbox jobs against a pure-Python reference implementation. Malformed files are synthetic."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from datetime import datetime

import pytest

from ledgerload.feeds import ACCOUNTS, DEALS, DETAIL_FEEDS, PRODUCTS
from ledgerload.functions.dates import DATE_FORMATS
from ledgerload.inbox import archive, loading, queries, validation
from ledgerload.inbox.contents import field_values
from ledgerload.sources.inbox_folder import read_empty_files, read_inbox
from ledgerload.sources.raw_tables import RawTables
from tests import by_hand
from tests.comparison import assert_rows_equal
from tests.rows import create_inbox_df, create_typed_df


def test_validation_results(spark, data_dir):
    def build_expected_row(file):
        if file.status != "sound":
            return file.file_id, file.status, None, None, None
        short_record_count = sum(
            len(record) < len(file.header) for record in file.records
        )
        invalid_value_count = sum(
            len(invalid_kinds) for _, _, invalid_kinds in file.rows()
        )
        return (
            file.file_id,
            "sound",
            len(file.records),
            short_record_count,
            invalid_value_count,
        )

    expected = map(build_expected_row, by_hand.read_inbox(data_dir))
    assert_rows_equal(queries.validate_deliveries(spark, data_dir), expected)


def test_quarantine_preserves_raw_bytes_for_every_fault_type(
    spark, awkward_dir, warehouse
):
    quarantine_table = warehouse.table("inbox.quarantine")
    inbox_df = RawTables(spark, awkward_dir).inbox()
    validation.validate(inbox_df, warehouse.table("inbox.verdicts"), quarantine_table)

    invalid_files = [
        file for file in by_hand.read_inbox(awkward_dir) if file.status != "sound"
    ]
    assert len({file.status for file in invalid_files}) == 6
    expected = [(file.file_id, file.status, file.content) for file in invalid_files]
    assert_rows_equal(
        quarantine_table.read().select("file_id", "fault", "content"), expected
    )


def test_field_values(spark, data_dir):
    expected = [
        (file.file_id, record_no, name, value)
        for file in by_hand.read_valid_files(data_dir)
        for name in file.header
        for record_no, value in enumerate(file.column(name), start=1)
    ]
    assert_rows_equal(field_values(RawTables(spark, data_dir).inbox()), expected)


def test_schema_inference(spark, data_dir):
    def all_match(pattern, values):
        return all(
            re.fullmatch(pattern, value, re.ASCII | re.IGNORECASE) for value in values
        )

    def infer_type(values):
        if not values:
            return "unknown"
        if all_match(r"[+-]?\d+", values):
            return (
                "bigint"
                if all(-(2**63) <= int(v) < 2**63 for v in values)
                else "string"
            )
        if all_match(r"[+-]?(\d+|\d*\.\d+|\d+\.)(e[+-]?\d+)?", values):
            return "double"
        return "boolean" if all_match("true|false", values) else "string"

    expected = []
    for file in by_hand.read_valid_files(data_dir):
        for position, name in enumerate(file.header, start=1):
            values = list(filter(None, file.column(name)))
            dtype = infer_type(values)
            has_leading_zeros = dtype in ("bigint", "double") and any(
                re.match("0[0-9]", v) for v in values
            )
            expected.append((file.file_id, name, position, dtype, has_leading_zeros))
    assert_rows_equal(queries.csv_infer_schema(spark, data_dir), expected)


def test_date_format_detection(spark, data_dir):
    expected = []
    for file in by_hand.read_valid_files(data_dir):
        for name in file.header:
            values = list(filter(None, file.column(name)))
            match_counts = [
                sum(bool(by_hand.parse_date(v, fmt)) for v in values)
                for fmt in DATE_FORMATS
            ]
            if max_matches := max(match_counts):
                fmt = DATE_FORMATS[match_counts.index(max_matches)]
                expected.append(
                    (
                        file.file_id,
                        name,
                        fmt,
                        len(values),
                        max_matches,
                        match_counts.count(max_matches) > 1,
                    )
                )
    assert_rows_equal(queries.detect_date_format(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    expected = []
    for file in by_hand.read_inbox(data_dir):
        if file.header and file.header != (declared := list(file.declared.columns)):
            column_diffs = (
                set(declared) - set(file.header),
                set(file.header) - set(declared),
                {name for name in file.header if file.header.count(name) > 1},
            )
            positions = [
                declared.index(n) for n in dict.fromkeys(file.header) if n in declared
            ]
            formatted_diffs = ["|".join(sorted(names)) for names in column_diffs]
            expected.append(
                (
                    file.file_id,
                    file.feed,
                    *formatted_diffs,
                    positions != sorted(positions),
                )
            )
    assert_rows_equal(queries.header_drift(spark, data_dir), expected)


def test_dialect_detection(spark, data_dir):
    def detect_encoding(content):
        if content.isascii():
            return "ascii"
        if content.decode(errors="ignore").encode() == content:
            return "utf-8"
        return "cp1251" if re.search(b"[\xc0-\xff]{3}", content) else "cp1252"

    expected = []
    for file in by_hand.read_inbox(data_dir):
        line = file.content.split(b"\n")[0].decode("latin-1")
        separator = max(";,\t", key=line.count)
        separator_name = (
            {";": "semicolon", ",": "comma", "\t": "tab"}[separator]
            if separator in line
            else None
        )
        encoding = detect_encoding(file.content)
        mismatch = None
        if file.status != "unknown_feed":
            dialect = file.declared.dialect
            separator_mismatch = (
                separator_name is not None and separator != dialect.separator
            )
            mismatch = encoding not in ("ascii", dialect.encoding) or separator_mismatch
        has_bom = file.content.startswith(b"\xef\xbb\xbf")
        expected.append((file.file_id, encoding, separator_name, has_bom, mismatch))
    assert_rows_equal(queries.sniff_file_dialect(spark, data_dir), expected)


def test_transcoded_archive(spark, data_dir, warehouse):
    table = warehouse.table("inbox.archive")
    files = by_hand.read_inbox(data_dir)
    archive.transcode(RawTables(spark, data_dir).inbox(), table)

    expected = []
    for file in (file for file in files if file.text is not None):
        content = file.text.replace("\r\n", "\n").encode()
        checksum = hashlib.sha256(content).hexdigest()
        expected.append(
            (file.file_id, len(file.content), content, len(content), checksum)
        )
    assert_rows_equal(table.read().drop("batch"), expected)
    rejects = [
        (json.loads(row[1])["file_id"], row[0])
        for row in table.rejects.read().collect()
    ]
    assert_rows_equal(
        rejects, [(file.file_id, file.status) for file in files if file.text is None]
    )


def test_changes_between_extracts(spark, data_dir):
    expected, latest_extracts = [], {}
    for file in by_hand.read_valid_files(data_dir, ACCOUNTS, PRODUCTS):
        current = Counter(values for _, values, _ in file.rows())
        if previous := latest_extracts.get((file.feed, file.office_rk)):
            counts = current & previous[1], current - previous[1], previous[1] - current
            expected.append(
                (file.file_id, previous[0], *(count.total() for count in counts))
            )
        latest_extracts[file.feed, file.office_rk] = file.file_id, current
    assert_rows_equal(queries.delivery_changes(spark, data_dir), expected)


def test_files_conform_to_target_types_and_defaults(spark, data_dir):
    expected = []
    for file in by_hand.read_valid_files(data_dir, ACCOUNTS):
        for record_no, values, invalid_kinds in file.rows():
            row = dict(zip(ACCOUNTS.columns, values))
            if "currency_code" not in file.header:
                row["currency_code"] = "810"
            if all(kind.is_temporal for kind in invalid_kinds):
                expected.append((file.file_id, record_no, *row.values(), "office"))
    assert_rows_equal(queries.conform_to_target(spark, data_dir), expected)


def test_refresh_uses_latest_valid_file_per_office(spark, data_dir):
    latest_by_office = {
        file.office_rk: file for file in by_hand.read_valid_files(data_dir, PRODUCTS)
    }
    expected = [
        (office, file.file_id, record_no, *values)
        for office, file in latest_by_office.items()
        for record_no, values, invalid_kinds in file.rows()
        if not invalid_kinds
    ]
    assert_rows_equal(queries.refresh_from_latest_delivery(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("day", "content", "products"),
    [
        (9, b"product_rk\n11\n", [11]),
        (9, b"product_rk\n", []),
        (9, b'product_rk\n"11\n', [10]),
        (1, b"product_rk\n11\n", [10]),
    ],
    ids=["newer", "header only", "faulty", "outdated"],
)
def test_refresh_leaves_other_office_partitions_unchanged(
    spark, warehouse, day, content, products
):
    table = warehouse.table("rd.office_products")
    first_batch = [
        {"file_id": n, "office_rk": n, "content": b"product_rk\n%d0\n" % n}
        for n in (1, 2)
    ]
    loading.refresh_offices(
        create_inbox_df(spark, PRODUCTS, first_batch, datetime(2024, 1, 5)), table
    )
    other_office_files = (
        table.read_partitions(["2"]).select("_metadata.file_path").collect()
    )

    second_batch = [{"file_id": 3, "office_rk": 1, "content": content}]
    loading.refresh_offices(
        create_inbox_df(spark, PRODUCTS, second_batch, datetime(2024, 1, day)), table
    )

    expected = [(1, product) for product in products] + [(2, 20)]
    assert_rows_equal(table.read().select("office_rk", "product_rk"), expected)
    assert_rows_equal(
        table.read_partitions(["2"]).select("_metadata.file_path"), other_office_files
    )


def test_infers_day_month_order_per_file_and_column(spark, data_dir):
    expected = []
    for file in by_hand.read_valid_files(data_dir, *DETAIL_FEEDS):
        accepted_record_nos = [
            record_no
            for record_no, _, invalid_kinds in file.rows()
            if all(kind.is_temporal for kind in invalid_kinds)
        ]
        for name, kind in file.declared.columns.items():
            if not kind.is_temporal:
                continue
            texts = [text or "" for text in file.column(name)]
            unparsed = [
                text for text in texts if not by_hand.parse_date(text, kind.date_form)
            ]
            match_counts = [
                sum(bool(by_hand.guess_date(t, order)) for t in unparsed)
                for order in (False, True)
            ]
            for record_no in accepted_record_nos:
                text, month_first = (
                    texts[record_no - 1],
                    match_counts[True] > match_counts[False],
                )
                candidates = (
                    by_hand.guess_date(text, o) for o in (month_first, not month_first)
                )
                value = by_hand.parse_date(text, kind.date_form) or next(
                    filter(None, candidates), None
                )
                if value and kind.name == "date":
                    value = value.replace(hour=0, minute=0, second=0)
                expected.append((file.file_id, record_no, name, value))
    assert_rows_equal(queries.load_with_date_guessing(spark, data_dir), expected)


def test_backfill_inserts_latest_record_per_missing_key_idempotently(spark, warehouse):
    table = warehouse.table("rd.deal_info")
    table.append(
        create_typed_df(
            spark, DEALS, "deal_rk valid_from deal_num", (1, "2024-01-01", "kept")
        )
    )
    header = b"deal_num,deal_rk,valid_from\n"
    contents = (
        header + b"differs,1,2024-01-01\nolder file,2,2024-01-01\nno key,,2024-01-01\n",
        header + b"first,2,2024-01-01\nlast,2.0,2024-01-01\nbad date,3,01.01.2024\n",
    )
    inbox_df = create_inbox_df(
        spark, DEALS, [{"file_id": n, "content": c} for n, c in enumerate(contents)]
    )

    assert_rows_equal(
        loading.backfill(inbox_df, table).select("deal_num", "file_id"), [("last", 1)]
    )
    assert loading.backfill(inbox_df, table).isEmpty()
    assert_rows_equal(
        table.read().select("deal_rk", "deal_num"), [(1, "kept"), (2, "last")]
    )


def test_parses_id_and_feed_from_file_name(spark, tmp_path):
    contents_by_name = {
        "17.rd_product.csv": b"a",
        "rd_deal_info.csv": b"b",
        "-4.a b+c%.csv": b"",
    }
    for name, content in contents_by_name.items():
        (tmp_path / name).write_bytes(content)

    files_by_feed = {
        row.feed: row for row in read_inbox(spark, str(tmp_path)).collect()
    }
    assert (
        files_by_feed["rd_product"].file_id,
        files_by_feed["rd_product"].content,
    ) == (17, b"a")
    assert files_by_feed["rd_deal_info"].file_id is not None
    assert_rows_equal(
        read_empty_files(spark, str(tmp_path)).select("file_id", "feed"),
        [(-4, "a b+c%")],
    )
