"""Control totals for reconciling a loaded table with its source without a row-level comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, inline, zeroifnull
from pyspark.sql.types import DateType, StringType, StructField, TimestampNTZType

from ledgerload.functions.money import TOTAL_TYPE
from ledgerload.functions.sql_text import identifier, literal


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute ``stored_rows``, ``filled`` and ``control_sum`` for each column in a single scan.

    ``filled`` is the non-null count. Numbers are summed directly, dates as epoch days, timestamps
    as epoch seconds and strings by length. The sum is 0 for a column with no values.
    """

    def build_totals_sql(field: StructField) -> str:
        return (
            f"struct({literal(field.name)} AS column_name, count(*) AS stored_rows, "
            f"count({identifier(field.name)}) AS filled, "
            f"coalesce(sum(CAST({_to_numeric_sql(field)} AS {TOTAL_TYPE})), 0) AS control_sum)"
        )

    column_totals = expr(f"array({', '.join(map(build_totals_sql, df.schema))})")
    return df.agg(column_totals.alias("columns")).select(inline("columns"))


def compute_duplicate_stats(df: DataFrame, id_column: str) -> DataFrame:
    """Summarize duplicates in one row: ``stored_rows``, ``distinct_rows`` and ``distinct_ids``."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return distinct_df.agg(
        zeroifnull(F.sum("_copies")).alias("stored_rows"),
        count("*").alias("distinct_rows"),
        count_distinct(id_column).alias("distinct_ids"),
    )


def _to_numeric_sql(field: StructField) -> str:
    column = identifier(field.name)
    if isinstance(field.dataType, StringType):
        return f"length({column})"
    if isinstance(field.dataType, DateType):
        return f"unix_date({column})"
    if isinstance(field.dataType, TimestampNTZType):
        return f"({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return column
