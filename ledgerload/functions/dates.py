"""Known date formats in office extracts, and date and timestamp arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, trunc
from pyspark.sql.types import TimestampNTZType

from ledgerload.functions.kinds import date_kind

# Candidate formats in order of preference: ISO, then day first, then month first.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "dd.MM.yyyy",
    "dd-MM-yyyy",
    "MM.dd.yyyy",
)

MICROS_PER_SECOND = 1_000_000


def parse_timestamp(column: str, fmt: str) -> Column:
    """Parse a string column as a timestamp (dates at midnight); null if invalid for ``fmt``."""
    return date_kind(fmt).stored_as(TimestampNTZType()).parse(column)


def coalesce_end_date(valid_to: Column | str) -> Column:
    """Return a version's end date, defaulting to 9999-12-31 for open-ended versions."""
    return coalesce(valid_to, expr("DATE '9999-12-31'"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two NTZ timestamps, regardless of the session time zone."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")
