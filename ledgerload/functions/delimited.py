"""Parse delimited text into records and fields, following RFC 4180.

Spark's CSV source silently repairs malformed quoting, replaces invalid bytes and applies the first
file's header to every file. A bank's load must reject such files instead, so the format is defined
here with regular expressions. All quantifiers are possessive, so matching takes linear time and
constant stack space regardless of field length.

``separator`` is a column, so a single query plan can read files with different dialects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    struct,
    transform,
    when,
)

# Separators used by the offices, keyed by name, in tie-break order.
SEPARATORS = {"semicolon": ";", "comma": ",", "tab": "\t"}

# In these templates, %1$s is the separator and %2$s is the quantifier for separators per record.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^"\r\n\Q%1$s\E]*+)'
_RECORD = rf"{_FIELD}(?:\Q%1$s\E{_FIELD})%2$s+"
_RECORDS = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_INSIDE_QUOTES}|[^\Q%1$s\E]*+)"?+\Q%1$s\E'
_RECORD_OR_LINE = rf"(?!\z)(?:{_RECORD}(?:\r?\n|\z)|[^\n]*+\n?)"

_RECORD_TEXT = r'(?:[^"\r\n]++|"[^"]*+")++'


def detect_separator(line: Column) -> Column:
    """Return the most frequent of ``SEPARATORS`` in a line, counting quoted ones; null if none."""
    separator_counts = [
        struct(
            (octet_length(line) - octet_length(replace(line, lit(sep)))).alias("count"),
            lit(-index).alias("preference"),
            lit(sep).alias("mark"),
        )
        for index, sep in enumerate(SEPARATORS.values())
    ]
    most_frequent = greatest(*separator_counts)
    return when(most_frequent["count"] > 0, most_frequent["mark"])


def is_well_quoted(
    text: Column, separator: Column, max_fields: Column | None = None
) -> Column:
    """Return whether every record is correctly quoted and has at most ``max_fields`` fields."""
    quantifier = (
        lit("*") if max_fields is None else format_string("{0,%d}", max_fields - 1)
    )
    return regexp_like(text, format_string(_RECORDS, separator, quantifier))


def first_record(text: Column) -> Column:
    """Return the first record of correctly quoted text; an empty string if all lines are empty."""
    return regexp_extract(text, _RECORD_TEXT, 0)


def records_after_header(text: Column) -> Column:
    """Return the data records of correctly quoted text, without line endings or empty lines."""
    return F.slice(
        regexp_extract_all(text, lit(_RECORD_TEXT), 0), 2, octet_length(text)
    )


def split_records_or_lines(
    text: Column, separator: Column, num_fields: Column
) -> Column:
    """Split any text losslessly into records, falling back to one line where no record matches.

    If ``num_fields`` is not null, only records with exactly that many fields match.
    """
    quantifier = when(num_fields.isNull(), "*").otherwise(
        format_string("{%d}", num_fields - 1)
    )
    return regexp_extract_all(
        text, format_string(_RECORD_OR_LINE, separator, quantifier), 0
    )


def split_fields(record: Column, separator: Column) -> Column:
    """Split a correctly quoted record into unquoted fields, leaving inner quotes escaped."""
    pattern = replace(lit(_FIELD_CONTENT), lit("%1$s"), separator)
    quoted_fields = regexp_extract_all(concat(record, separator), pattern, 1)
    plain_fields = split(record, concat(lit("\\"), separator))
    return when(record.contains('"'), quoted_fields).otherwise(plain_fields)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return replace(field, lit('""'), lit('"'))


def field_values(record: Column, separator: Column) -> Column:
    """Return the unescaped field values of a correctly quoted record."""
    return transform(split_fields(record, separator), unescape)


def escape(text: Column, separator: str) -> Column:
    """Escape text as a field, quoting it only if it contains the separator, a quote, CR or LF."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(rf'["\r\n\Q{separator}\E]'), quoted).otherwise(text)
