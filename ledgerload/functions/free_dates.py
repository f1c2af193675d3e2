"""Generate candidate parses for free-form dates with no declared format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

# English and Russian month names, full or abbreviated, including inflected forms.
MONTH_NAMES = (
    "jan(uary)?|янв(ар[ьяе])?",
    "feb(ruary)?|фев(р(ал[ьяе])?)?",
    "mar(ch)?|мар(т[ае]?)?",
    "apr(il)?|апр(ел[ьяе])?",
    "may|ма[йяе]",
    "june?|июн[ьяе]?",
    "july?|июл[ьяе]?",
    "aug(ust)?|авг(уст[ае]?)?",
    "sep(t(ember)?)?|сен(т(ябр[ьяе])?)?",
    "oct(ober)?|окт(ябр[ьяе])?",
    "nov(ember)?|ноя(б(р[ьяе])?)?",
    "dec(ember)?|дек(абр[ьяе])?",
)

# Orderings of day, month and year, with the most common first.
DATE_ORDERS = ("DMY", "MDY", "YMD")

_TIME_PATTERN = (
    r"(?:t|[\s,]+)([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.,][0-9]+)?)?"
    r"\s*([ap]m)?\s*(?:z|utc|[+-][0-9]{2}:?[0-9]{2})?\s*\z"
)
_FILLER = (
    r"(?U)\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?|of|года)\b"
    r"|(?<=[0-9])(?:st|nd|rd|th)\b|(?<![а-я])г\b"
)
_TOKEN = r"[0-9]+|\p{L}+"


def date_tokens(text: Column) -> Column:
    """Tokenize a date, dropping the time, weekday and filler words; 20240131 gives three tokens."""
    date_text = regexp_replace(
        regexp_replace(lower(text), _TIME_PATTERN, ""), _FILLER, " "
    )
    spaced = regexp_replace(
        date_text, r"\A\s*([0-9]{4})([0-9]{2})([0-9]{2})\s*\z", "$1 $2 $3"
    )
    return regexp_extract_all(spaced, lit(_TOKEN), 0)


def date_shape(text: Column) -> Column:
    """Return a date string's format signature: 31/12/23 and 1/2/24 both give ``9/9/9``."""
    signature = regexp_replace(lower(text), r"\p{L}+", "a")
    return regexp_replace(regexp_replace(signature, "[0-9]{4}", "Y"), "[0-9]+", "9")


def seconds_of_day(text: Column) -> Column:
    """Parse a trailing time as wall-clock seconds since midnight; 0 if absent, null if invalid."""
    hour, minute, second, am_pm = (
        regexp_extract(lower(text), _TIME_PATTERN, n) for n in (1, 2, 3, 4)
    )
    hour, minute, second = (
        zeroifnull(part.try_cast("int")) for part in (hour, minute, second)
    )
    hour_of_day = when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + when(am_pm == "pm", 12).otherwise(0)
    )
    is_valid = (hour_of_day < 24) & (minute < 60) & (second < 60)
    return when(is_valid, (hour_of_day * 60 + minute) * 60 + second)


def parse_date_candidates(tokens: Column) -> Column:
    """Return an array with one candidate struct for each ordering in ``DATE_ORDERS``.

    Each struct has ``order``, ``year``, ``short_year``, ``month`` and ``day``. A date part is null
    if its token is invalid for that part. Two-digit years are not yet assigned a century.
    """

    def build_candidate(order: str) -> Column:
        year, month, day = (
            when(size(tokens) == 3, get(tokens, order.index(part))) for part in "YMD"
        )
        return struct(
            lit(order).alias("order"),
            _parse_int_token(year, "[0-9]{2}|(?!0000)[0-9]{4}").alias("year"),
            (length(year) == 2).alias("short_year"),
            _month(month).alias("month"),
            _parse_int_token(day, "[0-9]{1,2}").alias("day"),
        )

    return array(*map(build_candidate, DATE_ORDERS))


def _parse_int_token(token: Column, pattern: str) -> Column:
    return when(token.rlike(rf"\A(?:{pattern})\z"), token.try_cast("int"))


def _month(token: Column) -> Column:
    name_matches = [
        when(token.rlike(rf"\A(?:{pattern})\z"), month_number)
        for month_number, pattern in enumerate(MONTH_NAMES, start=1)
    ]
    return coalesce(_parse_int_token(token, "[0-9]{1,2}"), *name_matches)
