"""Parse raw rows into typed rows and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, when

from ledgerload.feeds import Feed
from ledgerload.functions.kinds import TEXT, is_blank
from ledgerload.functions.sql_text import identifier, literal
from ledgerload.operators.frames import with_columns_no_pushdown

REJECT_REASON_COLUMN = "reject_reason"
REJECTED_RECORD_COLUMN = "rejected_record"


def typed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's columns, keeping all rows. Blank and invalid values become null."""
    string_df, unparsed_columns = _cast_unparsed_to_string(raw_df, feed)
    return string_df.withColumns(
        {name: feed.columns[name].parse(name) for name in unparsed_columns}
    )


def validate_rows(
    raw_df: DataFrame,
    feed: Feed,
    *,
    coerce_dates: bool = False,
    required: Sequence[str] = (),
    untraced: Sequence[str] = (),
) -> DataFrame:
    """Parse the rows and flag those that fail validation. No rows are dropped.

    A row gets a reason for each invalid value (``bad_amount:deal_sum``) and each missing
    ``required`` value (``missing:deal_rk``). With ``coerce_dates`` an invalid date or time becomes
    null instead. Flagged rows carry their reasons in ``reject_reason`` and the raw row as JSON in
    ``rejected_record``, excluding ``untraced`` columns, so they can be corrected and resubmitted.
    """
    string_df, unparsed_columns = _cast_unparsed_to_string(raw_df, feed)
    value_cols = {
        name: f"_value_{index}" for index, name in enumerate(unparsed_columns)
    }
    is_blank_cols = {
        name: f"_blank_{index}" for index, name in enumerate(unparsed_columns)
    }
    parsed_df = string_df.withColumns(
        {value_cols[name]: feed.columns[name].parse(name) for name in unparsed_columns}
        | {is_blank_cols[name]: is_blank(name) for name in unparsed_columns}
    )

    def build_reason_sql(name: str) -> str:
        kind = feed.columns[name]
        reason_sql = literal(f"missing:{name}" if name in required else None)
        if (
            name in unparsed_columns
            and kind != TEXT
            and not (coerce_dates and kind.is_temporal)
        ):
            reason_sql = f"IF({is_blank_cols[name]}, {reason_sql}, {literal(f'bad_{kind.name}:{name}')})"
        return (
            f"IF({identifier(value_cols.get(name, name))} IS NULL, {reason_sql}, NULL)"
        )

    reasons = expr(f"concat_ws(',', {', '.join(map(build_reason_sql, feed.columns))})")
    is_rejected = col("_reasons") != ""
    raw_json = to_json(
        struct(*[identifier(n) for n in raw_df.columns if n not in untraced])
    )
    return with_columns_no_pushdown(parsed_df, _reasons=reasons).select(
        *[
            expr(f"{identifier(value_cols.get(n, n))} AS {identifier(n)}")
            for n in raw_df.columns
        ],
        when(is_rejected, col("_reasons")).alias(REJECT_REASON_COLUMN),
        when(is_rejected, raw_json).alias(REJECTED_RECORD_COLUMN),
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed :func:`validate_rows`."""
    return validated_df.filter(col(REJECT_REASON_COLUMN).isNull()).drop(
        REJECT_REASON_COLUMN, REJECTED_RECORD_COLUMN
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`validate_rows`, as the two standard reject columns."""
    return validated_df.filter(col(REJECT_REASON_COLUMN).isNotNull()).select(
        REJECT_REASON_COLUMN, REJECTED_RECORD_COLUMN
    )


def as_rejects(df: DataFrame, reason: Column) -> DataFrame:
    """Convert rows to the :func:`get_rejected_rows` schema, using a job-specific reason."""
    return df.select(
        reason.alias(REJECT_REASON_COLUMN),
        to_json(struct("*")).alias(REJECTED_RECORD_COLUMN),
    )


def _cast_unparsed_to_string(
    raw_df: DataFrame, feed: Feed
) -> tuple[DataFrame, list[str]]:
    """Cast columns that still need parsing to string, and return the DataFrame and their names."""
    dtypes = dict(raw_df.dtypes)
    unparsed_columns = [
        name
        for name, kind in feed.columns.items()
        if dtypes[name] == "string" or dtypes[name] != kind.data_type.simpleString()
    ]
    casts = {
        n: col(identifier(n)).cast("string")
        for n in unparsed_columns
        if dtypes[n] != "string"
    }
    return (raw_df.withColumns(casts) if casts else raw_df), unparsed_columns
