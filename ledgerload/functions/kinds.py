"""Column types and the rules for parsing strings into typed values.

A string is *blank* if it is null, empty or a null token, *valid* if it fully matches its column
type, and *invalid* otherwise. Parsing returns null for both blank and invalid strings; each load
decides whether an invalid value rejects the whole row. Values are never trimmed or case-folded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ledgerload.functions.sql_text import identifier, literal, literals

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PARTS = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def blank_sql(column: str) -> str:
    """Return the SQL expression for :func:`is_blank`."""
    return f"coalesce({identifier(column)}, '') IN ('', {literals(NULL_TOKENS)})"


def is_blank(column: str) -> Column:
    """Return whether a string column is null, empty or a null token."""
    return expr(blank_sql(column))


def blank_to_null(column: str) -> Column:
    """Replace blank values in a string column with null."""
    return TEXT.parse(column)


@dataclass(frozen=True)
class Kind:
    """A Spark data type and the string format accepted for its values.

    ``pattern`` must match the entire string, because Spark's casts alone are too lenient: they
    trim spaces, truncate decimals and parse ``30102`` as a year. ``castable`` is a SQL template
    that converts a matching string, ``{0}``, to the format the cast expects.
    """

    name: str
    data_type: DataType
    pattern: str | None = None
    castable: str = "{0}"
    date_form: str | None = None

    @property
    def is_temporal(self) -> bool:
        """Whether this is a date or timestamp type."""
        return self.date_form is not None

    def parse(self, column: str) -> Column:
        """Parse a string column, returning null for blank or invalid values."""
        return expr(self.value_sql(column))

    def matches(self, column: str) -> Column:
        """Return whether a string column matches this type's pattern, without a range check."""
        return expr(self._matches_sql(column))

    def is_bad(self, column: str) -> Column:
        """Return whether a string column is non-blank and fails to parse."""
        return expr(f"NOT {blank_sql(column)} AND {self.value_sql(column)} IS NULL")

    def stored_as(self, data_type: DataType) -> Kind:
        """Return the column type that parses the same input into ``data_type``."""
        if data_type == self.data_type:
            return self
        target_type = column_type_for(data_type)
        if self.is_temporal and target_type.is_temporal:
            return replace(self, data_type=data_type)
        return target_type

    def value_sql(self, column: str) -> str:
        """Return the SQL expression for :meth:`parse`."""
        col_sql = identifier(column)
        if self.pattern is None:
            return f"CASE WHEN NOT {blank_sql(column)} THEN {col_sql} END"
        cast_sql = f"try_cast({self.castable.format(col_sql)} AS {self.data_type.simpleString()})"
        return f"CASE WHEN {self._matches_sql(column)} THEN {cast_sql} END"

    def _matches_sql(self, column: str) -> str:
        anchored_regex = rf"\A(?:{self.pattern})\z"
        return (
            f"{identifier(column)} RLIKE {literal(anchored_regex)}"
            if self.pattern
            else "true"
        )


def date_kind(fmt: str) -> Kind:
    """Build a date or timestamp column type for a zero-padded format such as ``dd.MM.yyyy``.

    Only valid dates and times in the years 0001 to 9999 are accepted.
    """
    tokens = _DATE_PARTS.split(fmt)
    if not {"yyyy", "MM", "dd"} <= set(tokens) or re.search(
        "[yMdHms]", "".join(tokens[::2])
    ):
        raise ValueError(
            f"{fmt!r} must consist of yyyy, MM, dd and optionally HH, mm, ss"
        )

    def token_to_regex(token: str) -> str:
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        return "[0-9]{2}" if _DATE_PARTS.fullmatch(token) else re.escape(token)

    name, data_type, iso_fmt = (
        ("time", TimestampNTZType(), ISO_TIMESTAMP_FORMAT)
        if "HH" in tokens
        else ("date", DateType(), ISO_DATE_FORMAT)
    )
    return Kind(
        name,
        data_type,
        "".join(map(token_to_regex, tokens)),
        reformat_date_sql(fmt, iso_fmt),
        fmt,
    )


def reformat_date_sql(fmt: str, new_fmt: str) -> str:
    """Build a SQL template that converts date ``{0}`` to ``new_fmt``; missing parts become 00."""
    if fmt == new_fmt:
        return "{0}"

    def token_to_sql(token: str) -> str:
        if not _DATE_PARTS.fullmatch(token):
            return literal(token)
        return (
            f"substr({{0}}, {fmt.index(token) + 1}, {len(token)})"
            if token in fmt
            else "'00'"
        )

    return f"concat({', '.join(map(token_to_sql, filter(None, _DATE_PARTS.split(new_fmt))))})"


def decimal_column_type(name: str, precision: int, scale: int) -> Kind:
    """Build a column type for plain decimals that fit the precision and scale without rounding."""
    integer_part = f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    fraction = rf"\.[0-9]{{1,{scale}}}" if scale else r"\.0"
    return Kind(name, DecimalType(precision, scale), f"-?{integer_part}(?:{fraction})?")


TEXT = Kind("text", StringType())
# Tools that store nullable integer columns as floats write the ID 17 as 17.0.
ID = Kind("id", LongType(), r"-?[0-9]+(?:\.0)?", "substring_index({0}, '.', 1)")
AMOUNT = decimal_column_type("amount", 23, 8)
RATE = decimal_column_type("rate", 14, 8)
DATE = date_kind(ISO_DATE_FORMAT)
TIME = date_kind(ISO_TIMESTAMP_FORMAT)
# For timestamps with no declared format: an ISO date with optional time and fractional seconds.
ISO_TIME = replace(
    TIME, pattern=DATE.pattern + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
)
INTEGER = Kind("integer", LongType(), "[+-]?[0-9]++")
NUMBER = Kind(
    "number",
    DoubleType(),
    r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
)
BOOLEAN = Kind("boolean", BooleanType(), "(?i:true|false)")


def column_type_for(data_type: DataType) -> Kind:
    """Return the default column type for parsing strings into a Spark data type."""
    if isinstance(data_type, DecimalType):
        return decimal_column_type("amount", data_type.precision, data_type.scale)
    for type_class, col_type in (
        (StringType, TEXT),
        (IntegralType, ID),
        (FractionalType, NUMBER),
        (BooleanType, BOOLEAN),
        (DateType, DATE),
        ((TimestampNTZType, TimestampType), ISO_TIME),
    ):
        if isinstance(data_type, type_class):
            return replace(col_type, data_type=data_type)
    raise ValueError(
        f"a delimited file cannot hold values of type {data_type.simpleString()}"
    )
