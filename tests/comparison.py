"""Compare Spark results with expected rows as multisets, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count rows as tuples. Round floats to nine significant digits, as sums depend on order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.8e}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        expected = connection.execute(sql).fetchall()
        columns = [(column[0], str(column[1])) for column in connection.description]
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, expected)
