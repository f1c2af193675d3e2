"""Deduplicate rows by key deterministically, regardless of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def build_ranking_key(columns: Sequence[str], order_by: Sequence[str] = ()) -> Column:
    """Build a struct that ranks rows by ``order_by``, then the remaining columns left to right.

    Nulls rank lowest and strings are compared by code point.
    """
    return struct(*order_by, *[name for name in columns if name not in order_by])


def get_top_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest :func:`build_ranking_key` per key, plus any extra aggregates.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    top_rows = df.groupBy(*key).agg(
        F.max(build_ranking_key(value_columns, order_by)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return top_rows.select(*key, "_winner.*", *aggregates).select(
        *df.columns, *aggregates
    )
