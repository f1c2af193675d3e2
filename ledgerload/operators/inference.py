"""Infer the data type or date format of undeclared columns from their values.

The profiling functions take unpivoted input: one row per value, with a string column that is null
for blank values and key columns that identify the source column. No sampling is used, so results
do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    bool_and,
    bool_or,
    col,
    count,
    expr,
    octet_length,
    when,
)

from ledgerload.functions.dates import DATE_FORMATS, parse_timestamp
from ledgerload.functions.kinds import BOOLEAN, INTEGER, NUMBER, blank_to_null
from ledgerload.functions.sql_text import identifier, literal
from ledgerload.operators.frames import get_string_columns

MIN_DATE_RATIO = Fraction(9, 10)


def unpivot_raw_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot string columns (default: all) into ``column_name`` and unmodified ``raw_value``."""
    names = get_string_columns(df) if columns is None else columns
    structs = (
        f"struct({literal(n)} AS column_name, {identifier(n)} AS raw_value)"
        for n in names
    )
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def unpivot_string_columns(df: DataFrame) -> DataFrame:
    """Unpivot all string columns into ``column_name`` and ``field_value``, with blanks as null."""
    return unpivot_raw_columns(df).select(
        "column_name", blank_to_null("raw_value").alias("field_value")
    )


def build_type_inference_aggregates() -> dict[str, Column]:
    """Build the ``inferred_type`` and ``loses_zeros`` aggregates for unpivoted values.

    ``loses_zeros`` is true if casting to the inferred type would drop leading zeros. Dates and
    integers that overflow 64 bits, such as account numbers, are inferred as strings.
    """
    value_col = "field_value"
    inferred_type = (
        when(count(value_col) == 0, "unknown")
        .when(count(INTEGER.parse(value_col)) == count(value_col), "bigint")
        .when(bool_and(INTEGER.matches(value_col)), "string")
        .when(bool_and(NUMBER.matches(value_col)), "double")
        .when(bool_and(BOOLEAN.matches(value_col)), "boolean")
        .otherwise("string")
    )
    has_leading_zero = col(value_col).startswith("0") & col(value_col).rlike(
        r"\A0[0-9]"
    )
    return {
        "inferred_type": inferred_type,
        "loses_zeros": inferred_type.isin("bigint", "double")
        & bool_or(has_leading_zero),
    }


def profile_date_formats(
    values_df: DataFrame,
    key: Sequence[str],
    formats: Sequence[str] = DATE_FORMATS,
    **aggregates: Column,
) -> DataFrame:
    """Find the format (``date_form``) that parses the most values for each key.

    ``filled`` counts non-null values. ``parsed`` counts those matching the format, which range from
    ``earliest`` to ``latest``. Ties go to the format listed first and are flagged in ``tied``.
    """
    byte_length = octet_length("field_value")
    parsed_columns = {
        f"_reading_{index}": when(
            byte_length == len(fmt.encode()), parse_timestamp("field_value", fmt)
        )
        for index, fmt in enumerate(formats)
    }
    format_stats_sql = ", ".join(
        f"struct(count({column}) AS parsed, {-index} AS preference, "
        f"{literal(fmt)} AS date_form, min({column}) AS earliest, max({column}) AS latest)"
        for index, (fmt, column) in enumerate(zip(formats, parsed_columns))
    )
    return (
        values_df.withColumns(parsed_columns)
        .groupBy(*key)
        .agg(
            count("field_value").alias("filled"),
            expr(f"array({format_stats_sql})").alias("fits"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumn("best", array_max("fits"))
        .withColumn(
            "tied", expr("size(filter(fits, fit -> fit.parsed = best.parsed)) > 1")
        )
        .select(*key, "filled", "best.*", "tied", *aggregates)
        .drop("preference")
    )


def detect_date_columns(
    df: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    min_share: Fraction = MIN_DATE_RATIO,
) -> dict[str, str]:
    """Map string columns to their best-matching date format.

    A column is included only if that format parses at least ``min_share`` of its non-blank values.
    """
    if not get_string_columns(df):
        return {}
    return {
        profile["column_name"]: profile["date_form"]
        for profile in profile_date_formats(
            unpivot_string_columns(df), ["column_name"], formats
        ).collect()
        if profile["filled"] and profile["parsed"] >= min_share * profile["filled"]
    }


def normalize_dates(
    df: DataFrame,
    formats: Sequence[str] = DATE_FORMATS,
    min_share: Fraction = MIN_DATE_RATIO,
) -> DataFrame:
    """Convert detected date columns to timestamps and blank strings to null.

    Values that don't match their column's format become null. With ``min_share=0`` every string
    column is converted, so non-date values such as names and codes become null too.
    """
    date_formats = detect_date_columns(df, formats, min_share)
    return df.withColumns(
        {
            name: (
                parse_timestamp(name, date_formats[name])
                if name in date_formats
                else blank_to_null(name)
            )
            for name in get_string_columns(df)
        }
    )
