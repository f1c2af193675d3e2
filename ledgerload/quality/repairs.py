"""Repair values that a load would lose. Each distinct value is processed once, with its count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_dt_interval,
    max_by,
    pmod,
    regexp_replace,
    struct,
    translate,
    when,
)

from ledgerload.feeds import Feed
from ledgerload.functions import free_dates
from ledgerload.functions.charsets import repair_mojibake
from ledgerload.functions.dates import DATE_FORMATS, month_start, parse_timestamp
from ledgerload.functions.kinds import AMOUNT, is_blank
from ledgerload.operators.frames import (
    all_not_null,
    with_columns_no_pushdown,
    union_all,
)
from ledgerload.quality.columns import COLUMN_KEY, FeedRows, transform_and_union_feeds
from ledgerload.scratch import materialize
from ledgerload.session import configure

# Start of the 100-year window for two-digit years whose century can't be inferred from the column.
TWO_DIGIT_YEAR_START = 1969
# Day-first is the convention, so another field order must match this many times as many values.
DAY_FIRST_WEIGHT = 1.5

_VALUE_KEY = [*COLUMN_KEY, "raw_value"]


def parse_mixed_format_dates(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Parse each invalid date with the first known format that matches, if any.

    A value is ``ambiguous`` if two formats give different dates, as with 03.04.2024.
    """
    parsed_dates = parse_with_known_formats("raw_value")
    return _get_invalid_values(raw_feeds, "date").withColumns(
        {
            "repaired": coalesce(*parsed_dates),
            "ambiguous": ~least(*parsed_dates).eqNullSafe(greatest(*parsed_dates)),
        }
    )


def parse_with_known_formats(column: str) -> list[Column]:
    """Parse a string column as a date with each known format, giving null where one fails."""
    return [
        parse_timestamp(column, date_format).cast("date")
        for date_format in DATE_FORMATS
    ]


def infer_free_form_dates(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Parse invalid dates in any common format: slashes, month names, two-digit years, times.

    Ambiguity is resolved from the rest of the column. A two-digit year takes its century from the
    column's valid dates with that year, so 31/12/99 is 2999 among open-ended sentinel dates. Field
    orders that give a valid date are ranked by whether the month occurs in the column, then by how
    many of the column's values of the same shape they match, with day-first breaking ties.
    ``ambiguous`` flags values with another equally plausible date. ``parsed`` is null if no
    candidate is a valid date.
    """
    values_df = materialize(_get_distinct_values(raw_feeds, "date"))
    valid_df = values_df.filter(all_not_null("value"))
    invalid_df = values_df.filter(isnull("value"))
    candidates_df = materialize(_get_candidate_dates(invalid_df, valid_df))
    weight = when(
        col("order") == free_dates.DATE_ORDERS[0], DAY_FIRST_WEIGHT
    ).otherwise(1)
    votes_df = candidates_df.groupBy(*COLUMN_KEY, "shape", "order").agg(
        (count_if("known") * weight).alias("votes")
    )
    order_priority = -array_position(lit(list(free_dates.DATE_ORDERS)), col("order"))
    date_in_known_month = when(col("known"), col("date"))
    best_candidates_df = (
        candidates_df.join(votes_df, [*COLUMN_KEY, "shape", "order"])
        .groupBy(*_VALUE_KEY)
        .agg(
            F.max(struct("known", "votes", order_priority, "order", "date")).alias(
                "best"
            ),
            coalesce(
                F.min(date_in_known_month) < F.max(date_in_known_month),
                F.min("date") < F.max("date"),
            ).alias("ambiguous"),
        )
    )
    time_of_day = make_dt_interval(secs=free_dates.seconds_of_day(col("raw_value")))
    parsed = col("best.date").cast("timestamp_ntz") + time_of_day
    return invalid_df.join(best_candidates_df, _VALUE_KEY, "left").select(
        *_VALUE_KEY,
        "row_count",
        parsed.alias("parsed"),
        when(parsed.isNotNull(), col("best.order")).alias("field_order"),
        (parsed.isNotNull() & col("ambiguous")).alias("ambiguous"),
    )


def parse_formatted_amounts(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Return each invalid amount, with its parsed value if display formatting was the only issue."""
    return (
        _get_invalid_values(raw_feeds, "amount")
        .withColumn("repaired", normalize_amount(col("raw_value")))
        .withColumn("repaired", AMOUNT.parse("repaired"))
    )


def normalize_amount(text: Column) -> Column:
    """Convert a display-formatted amount to a plain decimal string; return null for other text.

    Handles a decimal comma, spaces as thousands separators, a trailing rouble sign and
    accounting-style parentheses for negatives. ``1,234`` is ambiguous and returns null.
    """
    text = regexp_replace(text, r"(?iU)\A\s+|\s*(?:руб\.?|р\.|₽|rub)?\s*\z", "")
    text = regexp_replace(text, r"\A\((.*)\)\z", "-$1")
    is_unambiguous = text.rlike(
        r"(?U)\A(?!-?[1-9][0-9]{0,2},[0-9]{3}\z)"
        r"-?(?:[0-9]+|[0-9]{1,3}(?:\s[0-9]{3})++)(?:[.,][0-9]+)?\z"
    )
    return when(
        is_unambiguous, translate(regexp_replace(text, r"(?U)\s", ""), ",", ".")
    )


def repair_mojibake_names(names_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find names whose UTF-8 bytes were decoded as cp1251 and return them with the repaired text.

    ``names_by_table`` maps each table name to a DataFrame with a single string column.
    """
    values_df = union_all(
        df.toDF("raw_value").withColumn("table_name", lit(table_name))
        for table_name, df in names_by_table.items()
    )
    configure(values_df.sparkSession)
    return (
        with_columns_no_pushdown(values_df, repaired=repair_mojibake(col("raw_value")))
        .filter(all_not_null("repaired"))
        .groupBy("table_name", "raw_value", "repaired")
        .agg(count("*").alias("row_count"))
    )


def _get_distinct_values(raw_feeds: Sequence[FeedRows], type_name: str) -> DataFrame:
    """Count each non-blank ``raw_value`` in columns of the given type, with its parsed ``value``."""

    def get_matching_columns(feed: Feed) -> list[str]:
        return [
            name
            for name, column_type in feed.columns.items()
            if column_type.name == type_name
        ]

    def unpivot_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
        def build_cell_struct(name: str) -> Column:
            return struct(
                lit(name).alias("column_name"),
                col(name).alias("raw_value"),
                feed.columns[name].parse(name).alias("value"),
            )

        return raw_df.select(
            inline(array(*map(build_cell_struct, get_matching_columns(feed))))
        )

    return (
        transform_and_union_feeds(
            [
                (feed, raw_df)
                for feed, raw_df in raw_feeds
                if get_matching_columns(feed)
            ],
            unpivot_columns,
        )
        .filter(~is_blank("raw_value"))
        .groupBy(*_VALUE_KEY, "value")
        .agg(count("*").alias("row_count"))
    )


def _get_invalid_values(raw_feeds: Sequence[FeedRows], type_name: str) -> DataFrame:
    return (
        _get_distinct_values(raw_feeds, type_name).filter(isnull("value")).drop("value")
    )


def _get_candidate_dates(invalid_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return each invalid value's candidate dates; ``known`` flags months seen in its column."""
    # Both lookups have at most one row per column and year or month, so they can be broadcast.
    years_df = valid_df.groupBy(*COLUMN_KEY, F.year("value").alias("full_year")).agg(
        F.sum("row_count").alias("rows")
    )
    centuries_df = years_df.groupBy(
        *COLUMN_KEY, (col("full_year") % 100).alias("year")
    ).agg(max_by("full_year", struct("rows", "full_year")).alias("full_year"))
    months_df = valid_df.select(
        *COLUMN_KEY, month_start("value").alias("first_day")
    ).distinct()

    text, year = col("raw_value"), col("year")
    default_year = TWO_DIGIT_YEAR_START + pmod(year - TWO_DIGIT_YEAR_START, lit(100))
    full_year = when(col("short_year"), coalesce("full_year", default_year)).otherwise(
        year
    )
    iso_text = format_string("%04d-%02d-%02d", full_year, "month", "day")
    return (
        with_columns_no_pushdown(
            invalid_df.select(*_VALUE_KEY), tokens=free_dates.date_tokens(text)
        )
        .select(*_VALUE_KEY, inline(free_dates.parse_date_candidates(col("tokens"))))
        .filter(all_not_null("year", "month", "day"))
        .join(broadcast(centuries_df), [*COLUMN_KEY, "year"], "left")
        .withColumn("date", iso_text.try_cast("date"))
        .filter(all_not_null("date"))
        .withColumn("first_day", month_start("date"))
        .join(
            broadcast(months_df.withColumn("known", lit(True))),
            [*COLUMN_KEY, "first_day"],
            "left",
        )
        .fillna(False, "known")
        .select(
            *_VALUE_KEY,
            free_dates.date_shape(text).alias("shape"),
            "order",
            "date",
            "known",
        )
    )
