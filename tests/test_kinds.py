"""Tests for type parsing, row validation and conforming to a target schema."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.types import StructType

from ledgerload.errors import UnknownColumnsError
from ledgerload.feeds import BALANCES, COMMA_UTF8, Dialect, Feed
from ledgerload.functions import kinds
from ledgerload.functions.dates import DATE_FORMATS
from ledgerload.functions.money import convert_total, format_decimal
from ledgerload.operators.conform import conform_to_schema
from ledgerload.operators.inference import detect_date_columns, normalize_dates
from ledgerload.operators.screening import (
    REJECT_REASON_COLUMN,
    REJECTED_RECORD_COLUMN,
    validate_rows,
    typed,
)
from tests import awkward, by_hand
from tests.comparison import assert_rows_equal
from tests.rows import create_df, raw_rows

TEXTS = (
    *awkward.TEXTS,
    *awkward.BLANKS,
    *awkward.AMOUNTS,
    *awkward.HUGE_AMOUNTS,
    *awkward.BAD_NUMBERS,
    *awkward.BAD_DATES,
    *kinds.NULL_TOKENS,
    *("17.0", "17.00", str(2**63 - 1), str(2**63), f"{-(2**63)}.0"),
    *(
        "2999-12-31",
        "1582-10-10",
        "0001-01-01",
        "29.02.2024",
        "29-02-2024",
        "02.29.2024",
    ),
    *("2024-03-10 02:30:00", "2024-01-01 23:59:60"),
)


def test_type_parsing_matches_reference_parser(spark):
    column_kinds = [
        kinds.TEXT,
        kinds.ID,
        kinds.AMOUNT,
        kinds.RATE,
        *map(kinds.date_kind, DATE_FORMATS),
    ]
    raw_df = create_df(spark, "text string", *[(text,) for text in TEXTS])
    parsed_df = raw_df.select(
        "text",
        *[kind.parse("text") for kind in column_kinds],
        *[k.is_bad("text") for k in column_kinds],
    )

    def build_expected_row(text):
        values = [by_hand.read_value(text, kind) for kind in column_kinds]
        return (
            text,
            *values,
            *[bool(by_hand.filled(text)) and value is None for value in values],
        )

    assert_rows_equal(parsed_df, map(build_expected_row, TEXTS))


def test_feed_from_schema_parses_declared_types(spark):
    schema = StructType.fromDDL(
        "n smallint, x double, b boolean, d decimal(4,1), day timestamp_ntz, at timestamp_ntz"
    )
    feed = Feed.from_schema("any", COMMA_UTF8, schema, {"day": "dd/MM/yyyy"})
    raw_df = create_df(
        spark,
        ", ".join(f"{name} string" for name in schema.names),
        ("7.0", "1e3", "TRUE", "123.4", "31/01/2024", "2024-01-31T10:00:00.25"),
        ("70000", "1,5", "yes", "1.25", "2024-01-31", "10:00"),
    )
    expected_prefix = (7, 1e3, True, Decimal("123.4"), datetime(2024, 1, 31))
    assert typed(raw_df, feed).schema == schema
    assert_rows_equal(
        typed(raw_df, feed),
        [(*expected_prefix, datetime(2024, 1, 31, 10, 0, 0, 250_000)), (None,) * 6],
    )


@pytest.mark.parametrize(
    "make", [lambda: kinds.date_kind("d.M.yy"), lambda: Dialect('"')]
)
def test_unsupported_date_formats_and_dialects_raise(make):
    with pytest.raises(ValueError):
        make()


def test_validation_reports_all_reject_reasons_and_raw_record(spark):
    raw_df = raw_rows(
        spark,
        BALANCES,
        "account_rk on_date balance_out",
        (1, "31.01.2024", "NA"),
        (2, "30.02.2024", "5"),
        (None, "2024-01-31", "12,50"),
    )
    strict_df = validate_rows(raw_df, BALANCES, required=["account_rk"])
    assert [row[REJECT_REASON_COLUMN] for row in strict_df.collect()] == [
        None,
        "bad_date:on_date",
        "missing:account_rk,bad_date:on_date,bad_amount:balance_out",
    ]
    record = json.loads(strict_df.collect()[2][REJECTED_RECORD_COLUMN])
    assert record == {"on_date": "2024-01-31", "balance_out": "12,50"}

    lenient_df = validate_rows(raw_df, BALANCES, coerce_dates=True).select(
        "on_date", REJECT_REASON_COLUMN
    )
    expected = [
        (date(2024, 1, 31), None),
        (None, None),
        (None, "bad_amount:balance_out"),
    ]
    assert_rows_equal(lenient_df, expected)


def test_conform_matches_columns_by_name_and_raises_on_data_loss(spark):
    target_schema = StructType.fromDDL(
        "id bigint, code string, amount decimal(23,8), absent date"
    )
    df = create_df(
        spark, "AMOUNT string, code string, id int", ("12345678901.12345678", "007", 1)
    )
    assert_rows_equal(
        conform_to_schema(df, target_schema),
        [(1, "007", Decimal("12345678901.12345678"), None)],
    )

    with pytest.raises(UnknownColumnsError, match="extra"):
        conform_to_schema(create_df(spark, "id int, extra int"), target_schema)
    with pytest.raises(NumberFormatException):
        conform_to_schema(
            create_df(spark, "id string", ("seven",)), target_schema
        ).collect()


@pytest.mark.parametrize(
    "days", [("01.02.2018", "31.01.2018"), ("31.01.2018", "01.02.2018")]
)
def test_date_format_detection_is_independent_of_row_order(spark, days):
    df = create_df(spark, "day string", *[(day,) for day in days])
    assert detect_date_columns(df) == {"day": "dd.MM.yyyy"}


def test_normalize_dates_converts_only_columns_meeting_threshold(spark):
    df = create_df(
        spark,
        "id int, mostly string, partly string",
        *[
            (n, "2024-01-31" if n else "RUB", "2024-01-31" if n > 1 else "RUB")
            for n in range(10)
        ],
        (10, "NA", "NA"),
    )
    assert [dtype for _, dtype in normalize_dates(df).dtypes] == [
        "int",
        "timestamp_ntz",
        "string",
    ]
    assert_rows_equal(
        normalize_dates(df).filter("id % 10 = 0"), [(0, None, "RUB"), (10, None, None)]
    )
    assert normalize_dates(df, min_share=Fraction(0)).first() == (0, None, None)


def test_formats_decimals_in_plain_notation(spark):
    texts = ["0.0", "100.0", "-0.00000001", "12.5", "13333284116.676", "10.01"]
    amounts_df = create_df(
        spark, "a decimal(23,8)", *[(Decimal(text),) for text in texts]
    )
    assert [row[0] for row in amounts_df.select(format_decimal("a")).collect()] == texts


def test_convert_total_preserves_precision_and_rounds_half_away_from_zero(spark):
    df = create_df(
        spark,
        "amount decimal(34,8), rate decimal(14,8)",
        (Decimal("123456789012345678901.00000001"), Decimal("0.5")),
        (Decimal("-3.00000001"), Decimal("0.5")),
    )
    expected = [(Decimal("61728394506172839450.50000001"),), (Decimal("-1.50000001"),)]
    assert_rows_equal(df.select(convert_total(df.amount, df.rate)), expected)
