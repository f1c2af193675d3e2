"""Profile valid files using their own headers and values instead of a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.operators.inference import (
    profile_date_formats,
    build_type_inference_aggregates,
)
from ledgerload.sources import deliveries


def field_values(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return one row per field of each record, with its header name and raw string (or null)."""
    return _extract_cells(files, feeds).select(
        "file_id", "record_no", "column_name", "field_value"
    )


def infer_schemas(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Infer each file's column types and flag those that would strip leading zeros."""
    by_column = _extract_cells(files, feeds, outer=True).groupBy(
        "file_id", "column_name", "column_no"
    )
    return by_column.agg(
        *[expr.alias(name) for name, expr in build_type_inference_aggregates().items()]
    )


def detect_date_formats(
    files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Detect the date format per file for each column with at least one parseable date."""
    return (
        profile_date_formats(_extract_cells(files, feeds), ["file_id", "column_name"])
        .filter(col("parsed") > 0)
        .select("file_id", "column_name", "date_form", "filled", "parsed", "tied")
    )


def _extract_cells(
    files: DataFrame, feeds: Sequence[Feed], *, outer: bool = False
) -> DataFrame:
    valid_files = deliveries.sound(deliveries.inspect_files(files, feeds))
    return deliveries.explode_fields(deliveries.records(valid_files, outer=outer))
