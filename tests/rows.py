"""Helpers for creating small test DataFrames and input files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerload.feeds import Feed
from ledgerload.operators.frames import create_local_df
from ledgerload.operators.screening import typed
from ledgerload.sources.raw_tables import INBOX_SCHEMA


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def raw_rows(spark: SparkSession, feed: Feed, columns: str, *rows: tuple) -> DataFrame:
    """Create a raw feed DataFrame, populating only the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_df(
        spark, [list(map(row.get, feed.columns)) for row in records], feed.raw_schema
    )


def create_typed_df(
    spark: SparkSession, feed: Feed, columns: str, *rows: tuple
) -> DataFrame:
    return typed(raw_rows(spark, feed, columns, *rows), feed)


def create_inbox_df(
    spark: SparkSession,
    feed: Feed,
    files: list[dict],
    received_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    defaults = {
        "feed": feed.name,
        "office_rk": 1,
        "file_name": "x.csv",
        "received_at": received_at,
    }
    rows = [list(map((defaults | file).get, INBOX_SCHEMA.names)) for file in files]
    return create_local_df(spark, rows, INBOX_SCHEMA)


def put(path: Path, content: bytes) -> str:
    """Write a file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)
