"""Pure-Python reference implementations of the delimited file parser and column type parsers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions.kinds import NULL_TOKENS, Kind

FEEDS = {feed.name: feed for feed in ALL_FEEDS}

_DATE_FORMAT_FIELDS = {
    "yyyy": "year",
    "MM": "month",
    "dd": "day",
    "HH": "hour",
    "mm": "minute",
    "ss": "second",
}


def filled(text: str | None) -> str | None:
    return None if text in (None, "", *NULL_TOKENS) else text


def format_date(value: date, date_format: str) -> str:
    def format_field(token: re.Match) -> str:
        return str(getattr(value, _DATE_FORMAT_FIELDS[token[0]], 0)).zfill(
            len(token[0])
        )

    return re.sub("|".join(_DATE_FORMAT_FIELDS), format_field, date_format)


def parse_date(text: str, date_format: str) -> datetime | None:
    def to_named_group(token: re.Match) -> str:
        return f"(?P<{_DATE_FORMAT_FIELDS[token[0]]}>[0-9]{{{len(token[0])}}})"

    match = re.fullmatch(
        re.sub("|".join(_DATE_FORMAT_FIELDS), to_named_group, re.escape(date_format)),
        text,
    )
    try:
        return match and datetime(
            **{name: int(value) for name, value in match.groupdict().items()}
        )
    except ValueError:
        return None


def read_value(text: str | None, kind: Kind) -> object:
    if filled(text) is None or kind.name == "text":
        return filled(text)
    if kind.is_temporal:
        parsed = parse_date(text, kind.date_form)
        return parsed.date() if parsed and kind.name == "date" else parsed
    if kind.name == "id":
        number = (
            int(text.removesuffix(".0"))
            if re.fullmatch(r"-?[0-9]+(\.0)?", text)
            else None
        )
        return number if number is not None and -(2**63) <= number < 2**63 else None
    max_digits = 15 if kind.name == "amount" else 6
    return (
        Decimal(text)
        if re.fullmatch(rf"-?[0-9]{{1,{max_digits}}}(\.[0-9]{{1,8}})?", text)
        else None
    )


def split_records(text: str, separator: str) -> list[list[str]] | None:
    """Split delimited text into records, including the header. Return None on malformed quoting."""
    records = []
    fields = []
    field_chars = []
    state = "start"
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        is_line_end = char in ("", "\n") or text.startswith("\r\n", pos)
        if state == "quoted":
            if not char:
                return None
            if char == '"':
                state = "closed"
            else:
                field_chars.append(char)
        elif char == '"' and state != "plain":
            field_chars.extend('"' * (state == "closed"))
            state = "quoted"
        elif char == separator or is_line_end:
            if fields or state != "start" or not is_line_end:
                fields.append("".join(field_chars))
            if is_line_end and fields:
                records.append(fields)
                fields = []
            field_chars, state = [], "start"
        elif char in '"\r' or state == "closed":
            return None
        else:
            field_chars.append(char)
            state = "plain"
        pos += 1
    return records


@dataclass
class Delivery:
    """An inbox row with its parsed file content and validation status."""

    file_id: int
    feed: str
    office_rk: int
    file_name: str
    received_at: datetime
    content: bytes
    text: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.status = self._read()

    @property
    def declared(self) -> Feed:
        return FEEDS[self.feed]

    @property
    def arrival(self) -> tuple:
        return self.received_at, self.file_id

    def column(self, name: str) -> list[str | None]:
        """Return a column's raw values, with None for blank, null or missing fields."""
        return [
            filled(dict(zip(self.header, record)).get(name)) for record in self.records
        ]

    def rows(self) -> list[tuple[int, tuple, list[Kind]]]:
        """Return each record's number, parsed values, and the types of its invalid fields."""
        column_types = list(self.declared.columns.values())
        return [
            (
                record_number,
                tuple(map(read_value, raw_values, column_types)),
                [
                    t
                    for text, t in zip(raw_values, column_types)
                    if text and read_value(text, t) is None
                ],
            )
            for record_number, raw_values in enumerate(
                zip(*map(self.column, self.declared.columns)), start=1
            )
        ]

    def _read(self) -> str:
        if self.feed not in FEEDS:
            return "unknown_feed"
        separator = self.declared.dialect.separator
        encoding = self.declared.dialect.encoding
        self.text = decode(self.content, encoding)
        status, records = parse_file(
            self.content, separator, encoding, self.declared.columns
        )
        if records:
            self.header, *self.records = records
        return status


def decode(content: bytes, encoding: str) -> str | None:
    try:
        return content.decode(encoding.replace("utf-8", "utf-8-sig"))
    except UnicodeDecodeError:
        return None


def parse_file(
    content: bytes, separator: str, encoding: str, columns
) -> tuple[str, list]:
    """Return a file's validation status and, if it can be parsed, its header and records."""
    if (text := decode(content, encoding)) is None:
        return "bad_encoding", []
    records = split_records(text, separator)
    if not records:
        return "bad_quoting" if records is None else "no_header", []
    if len(set(records[0]) & set(columns)) < len(records[0]):
        return "bad_header", records
    return (
        "long_record" if max(map(len, records)) > len(records[0]) else "sound"
    ), records


def guess_date(text: str, month_first: bool) -> datetime | None:
    """Parse a date in an undeclared format, using ``month_first`` to resolve day/month order."""
    months = "jan feb mar apr may jun jul aug sep oct nov dec".split()
    months += "янв фев мар апр май июн июл авг сен окт ноя дек".split()
    date_part, time_part = re.fullmatch(
        r"(.*?)(?:[ T](\d\d:\d\d:\d\d))?", text, re.S | re.A
    ).groups()
    if match := re.fullmatch(r"(\d{4})([-./])(\d\d?)\2(\d\d?)", date_part, re.A):
        year, _, month, day = match.groups()
    elif match := re.fullmatch(r"(\d\d?)([-./])(\d\d?)\2(\d\d|\d{4})", date_part, re.A):
        day, _, month, year = match.groups()
        day, month = (month, day) if month_first else (day, month)
    elif match := re.fullmatch(r"(\d\d?) (...) (\d\d|\d{4})", date_part, re.A):
        day, month_name, year = match.groups()
        month_name = month_name.lower().replace("мая", "май")
        month = months.index(month_name) % 12 + 1 if month_name in months else 0
    else:
        return None
    try:
        time_fields = map(int, time_part.split(":") if time_part else ())
        return datetime(int(f"20{year}"[-4:]), int(month), int(day), *time_fields)
    except ValueError:
        return None


def read_inbox(data_dir: str) -> list[Delivery]:
    """Return all delivered files in arrival order."""
    rows = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    return sorted((Delivery(**row) for row in rows), key=lambda file: file.arrival)


def read_valid_files(data_dir: str, *feeds: Feed) -> list[Delivery]:
    feed_names = {feed.name for feed in feeds or ALL_FEEDS}
    return [
        file
        for file in read_inbox(data_dir)
        if file.status == "sound" and file.feed in feed_names
    ]
