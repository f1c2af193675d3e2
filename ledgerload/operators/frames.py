"""Utilities for building DataFrames and tuning their query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerload.functions.sql_text import identifier

BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_BYTES = 32
_FIELD_BYTES = 16
_MIN_ROWS_PER_TASK = 20_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns))


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It does not
    do this for generator output, so the columns are emitted by a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use every core. Large scans are left unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() * 2 <= cores else rows


def estimate_num_partitions(
    spark: SparkSession, rows: int, max_rows_per_partition: int
) -> int:
    """Size partitions by ``max_rows_per_partition``, with at least one per core unless rows are few."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK + 1
    )
    return max(min_partitions, math.ceil(rows / max_rows_per_partition))


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` ahead of a potentially skewed join on that key.

    The join would normally reuse the aggregate's partitions, which adaptive query execution cannot
    split. Returning the key as an aggregate of itself forces a separate shuffle for the join.
    """
    groups = rows.groupBy(col(key).alias("_group"))
    return groups.agg(F.min(key).alias(key), *aggregates).drop("_group")


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits in ``limit`` bytes, otherwise a sort-merge join.

    Uses the estimated in-memory size. The planner would use the on-disk size, which can be hundreds
    of times smaller for repetitive data. This scans ``rows`` again, so it should be materialized.
    """
    row_size_sql = " + ".join([f"{_ROW_BYTES}L", *map(_field_size_sql, rows.schema)])
    size_bytes = rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    return rows.hint("broadcast" if size_bytes <= limit else "merge")


def _field_size_sql(field: StructField) -> str:
    column = identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and (
        element_bytes := _get_fixed_size(data_type.elementType)
    ):
        return f"{_FIELD_BYTES} + {element_bytes}L * coalesce(array_size({column}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"{_FIELD_BYTES} + 4 * coalesce(octet_length(to_json({column})), 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_FIELD_BYTES} + coalesce(octet_length({column}), 0)"
    return str(_FIELD_BYTES)


def _get_fixed_size(data_type: DataType) -> int | None:
    """Return the byte size of an array element that is a number or struct of numbers, else None."""
    if isinstance(data_type, NumericType):
        return 8
    if isinstance(data_type, StructType) and all(
        isinstance(f.dataType, NumericType) for f in data_type
    ):
        return _FIELD_BYTES + 8 * len(data_type)
    return None
