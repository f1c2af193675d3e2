"""Parse dates that do not match their column's declared format.

Supported formats are three numbers with a consistent ``-``, ``.`` or ``/`` separator and the year
first or last, and formats like ``5 ноя 2023``. A trailing two-digit year means 20yy.
An ``HH:mm:ss`` time may follow a space or ``T``. This accepts fewer formats than
:mod:`ledgerload.functions.free_dates`, which is used only for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
)

from ledgerload.feeds import Feed
from ledgerload.functions.kinds import ISO_TIMESTAMP_FORMAT, Kind, reformat_date_sql
from ledgerload.functions.sql_text import identifier
from ledgerload.operators.frames import broadcast_if_small, with_columns_no_pushdown
from ledgerload.scratch import materialize

# Three-letter month abbreviations in English and Russian. May has two spellings in Russian.
_MONTHS = (
    "jan feb mar apr may jun jul aug sep oct nov dec "
    "янв фев мар апр май июн июл авг сен окт ноя дек"
).split()
_MONTH_NUMBERS = {name: index % 12 + 1 for index, name in enumerate(_MONTHS)} | {
    "мая": 5
}

_SHORT = "[0-9]{1,2}"
_YEAR = "(?!0000)[0-9]{4}"
_LAST_YEAR = "(?:(?!0000)[0-9]{4}|[0-9]{2})"
_SUPPORTED_DATE_PATTERN = (
    rf"\A(?:{_YEAR}([-./]){_SHORT}\1{_SHORT}|{_SHORT}([-./]){_SHORT}\2{_LAST_YEAR}"
    rf"|{_SHORT} \p{{L}}{{3}} {_LAST_YEAR})(?:[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){{2}})?\z"
)
_DATE_PART_PATTERN = r"[0-9:]+|\p{L}{3}"


def guess_dates(raw_df: DataFrame, feed: Feed, file_column: str) -> DataFrame:
    """Normalize malformed but parseable dates and timestamps to their columns' declared formats.

    Ambiguous dates are read as day-first, unless month-first parses more of the column's malformed
    values in the same file. All other values are left unchanged.
    """
    date_columns = {
        name: column_type
        for name, column_type in feed.columns.items()
        if column_type.is_temporal
    }
    if not date_columns:
        return raw_df
    aliases = {name: f"_date_{index}" for index, name in enumerate(date_columns)}
    parsed_df = with_columns_no_pushdown(
        raw_df,
        **{
            f"{aliases[n]}_parts": _parts(n, column_type)
            for n, column_type in date_columns.items()
        },
    )
    candidates = {
        alias: _build_timestamp_candidates(col(f"{alias}_parts"))
        for alias in aliases.values()
    }
    parsed_df = with_columns_no_pushdown(parsed_df, **candidates)

    month_first_flags = [
        (count(f"{alias}.month_first") > count(f"{alias}.day_first")).alias(
            f"{alias}_swapped"
        )
        for alias in aliases.values()
    ]
    flags_by_file = parsed_df.groupBy(file_column).agg(*month_first_flags)
    month_first_files = materialize(
        flags_by_file.filter(" OR ".join(flags_by_file.columns[1:]))
    )

    def normalize_date(name: str) -> Column:
        alias = aliases[name]
        month_first_sql = f"IF({alias}_swapped, {alias}.month_first, NULL)"
        best_match_sql = f"coalesce({alias}.certain, {month_first_sql}, {alias}.day_first, {alias}.month_first)"
        formatted_sql = reformat_date_sql(
            ISO_TIMESTAMP_FORMAT, date_columns[name].date_form
        ).format(best_match_sql)
        return expr(f"coalesce({formatted_sql}, {identifier(name)})")

    return (
        parsed_df.join(broadcast_if_small(month_first_files), file_column, "left")
        .withColumns({name: normalize_date(name) for name in date_columns})
        .select(*map(identifier, raw_df.columns))
    )


def _parts(name: str, column_type: Kind) -> Column:
    """Return the three date parts and optional time of a malformed but parseable value, or null."""
    text = col(identifier(name))
    parts = regexp_extract_all(lower(text), lit(_DATE_PART_PATTERN), 0)
    return when(column_type.is_bad(name) & text.rlike(_SUPPORTED_DATE_PATTERN), parts)


def _build_timestamp_candidates(parts: Column) -> Column:
    """Build a struct of candidate ISO timestamps: ``certain``, ``day_first`` and ``month_first``."""
    first, second, third, time = (get(parts, index) for index in range(4))
    is_year_first = length(first) == 4
    trailing_year = lpad(third, 4, "20")
    month_map = create_map(
        *(lit(str(item)) for pair in _MONTH_NUMBERS.items() for item in pair)
    )

    def build_timestamp(year: Column, month: Column, day: Column) -> Column:
        parsed_date = concat(year, lit("-"), month, lit("-"), day).try_cast("date")
        return concat(
            parsed_date.cast("string"), lit(" "), coalesce(time, lit("00:00:00"))
        )

    month_name_timestamp = build_timestamp(
        trailing_year, try_element_at(month_map, second), first
    )
    return struct(
        when(is_year_first, build_timestamp(first, second, third))
        .otherwise(month_name_timestamp)
        .alias("certain"),
        when(~is_year_first, build_timestamp(trailing_year, second, first)).alias(
            "day_first"
        ),
        when(~is_year_first, build_timestamp(trailing_year, first, second)).alias(
            "month_first"
        ),
    )
