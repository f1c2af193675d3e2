"""Generate a small raw layer with key collisions, boundary values and malformed data.

All data is synthetic, including the corrupted text and files.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerload.feeds import ALL_FEEDS, FORM_AMOUNTS, POSTINGS, RETURNED_FORM, Feed
from ledgerload.functions.dates import DATE_FORMATS
from ledgerload.functions.kinds import Kind
from ledgerload.runlog.events import EVENT_SCHEMA
from ledgerload.sources.raw_tables import INBOX_SCHEMA
from tests.by_hand import format_date

TEXTS = (
    "plain",
    "Plain",
    " padded ",
    " ",
    " NA",
    "Null",
    "007",
    "true",
    "a,b;c\td",
    '"',
    'say ""hi""',
    'back\\slash\\"',
    "two\nlines",
    'three\n1;2,3\n"lines"\n\n',
    "carriage\rreturn\r\n",
    "\r",
    "#hash",
    "nul\x00\x85 ",
    "﻿mark�",
    "Вклад «Ёж» № 5",
    "Вклад".encode().decode("cp1251"),
    "Šœ € ‰ é",
    "Ａ",
    "🧾 й",
    "*",
    "x" * 40_000,
)
BLANKS = (None, None, "", "NA", "#N/A N/A", "nan")
AMOUNTS = (
    "5.5",
    "5.50",
    "-0",
    "0.00000001",
    "100",
    "-250.125",
    "0007.10",
    "1000000.01",
)
HUGE_AMOUNTS = ("999999999999999.99999999", "-999999999999999.99999998")
RATES = ("0.5", "1.50000001", "92.3456", "999999.99999999", "0", "-2")
BAD_NUMBERS = (
    "12,50",
    "#####",
    "1e5",
    " 5",
    "5\n",
    "+5",
    "5.",
    ".5",
    "٣",
    "0.123456789",
    "9" * 16,
)
BAD_DATES = (
    "2024-02-30",
    "29.02.1900",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
    "31/12/23",
    "5 янв 2024",
    "30102",
)
CODES = {
    "account_number": (
        "30102810000000000001",
        "00123840000000000002",
        "99999810",
        "3O102",
        "301",
    ),
    "characteristic": ("А", "А", "П", "П", "A", "П "),
    "currency_code": ("810", "810", "840", "36"),
    "ledger_account": ("30102", "30110", "00123", "30", "a|b"),
    "chapter": ("А", "Б", 'А, "доп."', " "),
    "deal_type": ("loan", "deposit", "card"),
}

_EXTREME_DAYS = (
    date(1, 1, 1),
    date(1500, 2, 28),
    date(2999, 12, 31),
    date(9999, 12, 31),
)
_MONTH_ENDS = (date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29))
# The second timestamp falls in New York's spring-forward DST gap.
_TIMES = (
    datetime(2024, 1, 20, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 6, 1),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
)


def write_raw_layer(folder: Path, rows: int = 150, seed: int = 7) -> str:
    """Write all raw tables with about ``rows`` rows each, and return the folder."""
    rng = Random(seed)
    tables = {
        feed.name: (
            feed.raw_schema,
            generate_feed_rows(rng, feed, rows * (6 if feed is POSTINGS else 1)),
        )
        for feed in ALL_FEEDS
    }
    tables["dm_f101_round_f"] = (
        RETURNED_FORM.schema,
        _generate_with_duplicates(_generate_form_row, rng, rows),
    )
    tables["run_events"] = (
        EVENT_SCHEMA,
        _generate_with_duplicates(_generate_event, rng, rows * 3),
    )
    tables["inbox_files"] = (INBOX_SCHEMA, _generate_inbox(rng, rows * 2))
    for name, (schema, records) in tables.items():
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_feed_rows(rng: Random, feed: Feed, count: int) -> list[dict]:
    """Generate raw rows with low-cardinality keys and dates, plus some duplicates."""
    error_rate = 0.5 / len(feed.columns)

    def generate_row(rng: Random) -> dict:
        return {
            name: _generate_value(rng, name, column_type, error_rate)
            for name, column_type in feed.columns.items()
        }

    return _generate_with_duplicates(generate_row, rng, count)


def render_delimited(
    rows: list[list], separator: str, line_end: str = "\n", quote_all: bool = False
) -> str:
    """Serialize rows as delimited text."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        if quote_all or set(text) & set(f'"\r\n{separator}'):
            return '"' + text.replace('"', '""') + '"'
        return text

    return "".join(separator.join(map(format_field, row)) + line_end for row in rows)


def _generate_with_duplicates(row_factory, rng: Random, count: int) -> list[dict]:
    rows = [row_factory(rng) for _ in range(count)]
    return rows + rows[: count // 10] + rows[:1] * 5


def _day(rng: Random, column: str) -> date:
    if rng.random() < (0.3 if column == "valid_to" else 0.02):
        return rng.choice(_EXTREME_DAYS)
    if column == "from_date":
        return rng.choice(_MONTH_ENDS) + timedelta(1)
    if column == "to_date" or rng.random() < (0.7 if column == "on_date" else 0.1):
        return rng.choice(_MONTH_ENDS)
    if column in ("valid_from", "valid_to"):
        return date(2023, 12, 25) + timedelta(
            rng.randrange(45) + 9 * (column == "valid_to")
        )
    return date(2024, 1, 1) + timedelta(7 * rng.randrange(6) + rng.randrange(2))


def _generate_value(
    rng: Random, column: str, column_type: Kind, error_rate: float
) -> object:
    if column_type.name == "id":
        if rng.random() < error_rate:
            return rng.choice((None, None, -5, 2**63 - 1, -(2**63)))
        cardinalities = {
            "posting_rk": 400,
            "deal_rk": 70,
            "prior_deal_rk": 90,
            "currency_rk": 4,
        }
        is_hot_key = rng.random() < 1 / 3
        return 1 if is_hot_key else rng.randrange(cardinalities.get(column, 14))
    if rng.random() < error_rate:
        return rng.choice(BLANKS)
    inject_error = rng.random() < error_rate
    if column_type.is_temporal:
        temporal_value = (
            rng.choice(_TIMES) if column_type.name == "time" else _day(rng, column)
        )
        if inject_error:
            return rng.choice(
                (
                    *BAD_DATES,
                    *(format_date(temporal_value, fmt) for fmt in DATE_FORMATS),
                )
            )
        return format_date(temporal_value, column_type.date_form)
    if column_type.name == "text":
        return rng.choice(
            CODES.get(column) or TEXTS[: None if rng.random() < 0.1 else -1]
        )
    if inject_error:
        return rng.choice(BAD_NUMBERS + HUGE_AMOUNTS)
    return rng.choice(
        RATES if column_type.name == "rate" else AMOUNTS[: rng.choice((2, 8))]
    )


def _generate_form_row(rng: Random) -> dict:
    row = {name: _day(rng, name) for name in ("from_date", "to_date")}
    row |= {name: Decimal(rng.choice(AMOUNTS + HUGE_AMOUNTS)) for name in FORM_AMOUNTS}
    row = {name: None if rng.random() < 0.1 else value for name, value in row.items()}
    for name in ("chapter", "ledger_account", "characteristic"):
        row[name] = rng.choice(
            CODES[name] if rng.random() < 0.7 else TEXTS[:-1] + BLANKS
        )
    return row


def _generate_event(rng: Random) -> dict:
    log_id = rng.randrange(120)
    offset = timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.choice((0, 0, 1))
    )
    return {
        "log_id": log_id,
        "job": rng.choice(("load", "load", "load", "export", "import", "other")),
        "office_rk": rng.randrange(2),
        "phase": rng.choice(("start", "start", "end", "end", "note")),
        "logged_at": datetime(2024, 3, 5) + timedelta(log_id % 12) + offset,
        "message": rng.choice((None, "", "NA", "Готово", "🧾", "Ａ")),
    }


def _generate_inbox(rng: Random, count: int) -> list[dict]:
    files = _generate_with_duplicates(_file, rng, count)
    return [
        file
        | {
            "file_id": index - 3,
            "received_at": datetime(2024, 3, 10)
            + timedelta(seconds=rng.randrange(9) * 1800.7),
        }
        for index, file in enumerate(files)
    ]


def _file(rng: Random) -> dict:
    feed = rng.choice(ALL_FEEDS)
    rows = generate_feed_rows(rng, feed, rng.choice((0, 1, 3, 8)))
    header = list(feed.columns)
    if rng.random() < 0.4:
        header = rng.sample(header, rng.randint(1, len(header)))
    if rng.random() < 0.1:
        header.append(
            rng.choice((header[0], header[0].upper(), "", 'odd "name"\n', "Лишнее"))
        )
    records = [[row.get(name) for name in header] for row in rows]
    for record in records:
        if isinstance(record[0], int) and rng.random() < 0.3:
            record[0] = rng.choice(
                (f"{record[0]}.0", "17.5", "+1", "9" * 19, "0" * 30 + "1")
            )
        if rng.random() < 0.1:
            del record[rng.randrange(len(record)) :]
        elif rng.random() < 0.01:
            record.append("extra")
    line_end = rng.choice(("\n", "\r\n", "\n\r\n"))
    text = render_delimited(
        [header, *records], feed.dialect.separator, line_end, rng.random() < 0.2
    )
    text = rng.choice(("", "", "\n")) + text.removesuffix(rng.choice(("", line_end)))
    content = text.encode(feed.dialect.encoding, errors="replace")
    if rng.random() < 0.15:
        content = b"\xef\xbb\xbf" + content
    if rng.random() < 0.25:
        offset = rng.randrange(len(content) + 1)
        injected_bytes = rng.choice(
            (b'"', b'"', b"\r", b"\x98", b"\x81", b"\xed\xa0\x80")
        )
        content = content[:offset] + injected_bytes + content[offset:]
    if rng.random() < 0.05:
        content = rng.choice(
            (b"", b"", b"\r\n\n", b"\xef\xbb\xbf", b"\r", b'""', b"a\tb")
        )
    name = (
        feed.name
        if rng.random() < 0.95
        else rng.choice(("", "cash/desk", "RD_PRODUCT"))
    )
    office_rk = rng.randrange(4)
    return {
        "feed": name,
        "office_rk": office_rk,
        "file_name": "x.csv",
        "content": content,
    }
