"""Column profiling for feeds, to show which values a load would convert to null."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from ledgerload.feeds import Feed
from ledgerload.functions.kinds import AMOUNT, Kind, blank_sql, is_blank
from ledgerload.functions.sql_text import identifier
from ledgerload.operators.frames import create_local_df, get_string_columns, union_all
from ledgerload.operators.inference import (
    profile_date_formats,
    unpivot_raw_columns,
    unpivot_string_columns,
)

FeedRows = tuple[Feed, DataFrame]

COLUMN_KEY = ["table_name", "column_name"]


def transform_and_union_feeds(
    feeds: Iterable[FeedRows], transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Transform each feed, add its ``table_name`` and union the results to share later shuffles."""
    return union_all(
        transform(feed, df).select(lit(feed.name).alias("table_name"), "*")
        for feed, df in feeds
    )


def count_null_tokens(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Count the occurrences of each null token in each string column."""
    value = col("raw_value")
    token = when(value.isNull(), "(null)").when(value == "", "(empty)").otherwise(value)
    return (
        transform_and_union_feeds(
            raw_feeds, lambda _, raw_df: unpivot_raw_columns(raw_df)
        )
        .filter(is_blank("raw_value"))
        .groupBy(*COLUMN_KEY, token.alias("token"))
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Profile each column: blank and invalid counts, exact cardinality, top frequency, max length."""
    # Identify columns by index, since the table and column names are longer than most values.
    columns = [(feed.name, name) for feed, _ in raw_feeds for name in feed.columns]
    cells_df = union_all(
        _unpivot_typed_columns(feed, raw_df, columns) for feed, raw_df in raw_feeds
    )
    row_count = col("rows")
    is_null = isnull("value")
    counts = {
        "row_count": F.sum(row_count),
        "blank_values": F.sum(row_count - col("filled")),
        "bad_values": F.sum(when(is_null, col("filled"))),
        "distinct_values": F.count("value"),
        "top_count": F.max(when(~is_null, row_count)),
    }
    profiles_df = (
        cells_df.groupBy("column_no", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count(coalesce("length", octet_length("value"))).alias("filled"),
            F.max("length").alias("length"),
        )
        .groupBy("column_no")
        .agg(
            *[count.alias(n) for n, count in counts.items()],
            F.max("length").alias("longest"),
        )
    )
    # An empty feed unpivots to no rows, but its columns are still reported.
    names_df = create_local_df(
        cells_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        StructType.fromDDL("column_no int, table_name string, column_name string"),
    )
    return (
        names_df.join(profiles_df, "column_no", "left")
        .fillna(0, list(counts))
        .drop("column_no")
    )


def profile_timestamp_coercion(raw_feeds: Sequence[FeedRows]) -> DataFrame:
    """Measure the data loss from coercing every non-numeric string column to a timestamp."""
    profile_df = profile_date_formats(
        transform_and_union_feeds(
            raw_feeds, lambda _, raw_df: unpivot_string_columns(raw_df)
        ),
        COLUMN_KEY,
        amounts=count_if(AMOUNT.matches("field_value")),
    )
    is_coerced = col("amounts") < col("filled")
    return profile_df.select(
        *COLUMN_KEY,
        is_coerced.alias("coerced"),
        col("filled").alias("filled_before"),
        when(is_coerced, col("parsed")).otherwise(col("filled")).alias("filled_after"),
        "earliest",
        "latest",
    )


def _unpivot_typed_columns(
    feed: Feed, raw_df: DataFrame, columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot to each cell's normalized ``value`` (1.5 equals 1.50) and ``length`` if non-blank."""
    string_columns = get_string_columns(raw_df)

    def build_cell_sql(name: str, column_type: Kind) -> str:
        column = identifier(name)
        length = "CAST(NULL AS INT)"
        value = column
        if name in string_columns:
            # A valid date has only one representation, so it doesn't need reformatting.
            parsed = column_type.value_sql(name)
            value = (
                f"nvl2({parsed}, {column}, NULL)" if column_type.is_temporal else parsed
            )
            length = f"IF({blank_sql(name)}, NULL, length({column}))"
        return (
            f"struct({columns.index((feed.name, name))} AS column_no, "
            f"CAST({value} AS STRING) AS value, {length} AS length)"
        )

    return raw_df.selectExpr(
        f"inline(array({', '.join(starmap(build_cell_sql, feed.columns.items()))}))"
    )
