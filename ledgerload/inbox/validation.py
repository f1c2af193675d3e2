"""Validate delivered files before writing to any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    substring_index,
    transform,
    try_element_at,
    when,
)

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions import charsets, delimited
from ledgerload.functions.kinds import TEXT
from ledgerload.functions.sql_text import literal
from ledgerload.operators.frames import broadcast_if_small, with_columns_no_pushdown
from ledgerload.scratch import staged
from ledgerload.sources import deliveries
from ledgerload.tables.base import Table, generate_batch_label


def verdicts(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return each file's ``status``: its fault, or ``sound`` with record and invalid value counts."""
    kinds = list(
        dict.fromkeys(kind for feed in feeds for kind in feed.columns.values())
    )

    def build_kind_map_sql(feed: Feed) -> str:
        pairs = (
            f"{literal(name)}, {kinds.index(kind)}"
            for name, kind in feed.columns.items()
        )
        return f"map({', '.join(pairs)})"

    kind_by_name = deliveries.case_by_feed(
        {feed.name: build_kind_map_sql(feed) for feed in feeds}
    )
    inspected_df = deliveries.inspect_files(files, feeds).withColumn(
        "kinds", transform("header", lambda name: try_element_at(kind_by_name, name))
    )
    fields_df = deliveries.explode_fields(deliveries.records(inspected_df, outer=True))
    kind_index = try_element_at("kinds", "column_no")
    is_invalid = coalesce(
        *[
            when(kind_index == index, kind.is_bad("field_value"))
            for index, kind in enumerate(kinds)
            if kind != TEXT
        ],
        lit(False),
    )
    is_first_field = col("record_no").isNotNull() & (col("column_no") == 1)

    def count_if_file_valid(condition: Column) -> Column:
        return when(col("status") == deliveries.VALID_STATUS, count_if(condition))

    return (
        fields_df.withColumn("status", deliveries.status())
        .groupBy("file_id", "status")
        .agg(
            count_if_file_valid(is_first_field).alias("records"),
            count_if_file_valid(
                is_first_field & (size("fields") < size("header"))
            ).alias("short_records"),
            count_if_file_valid(is_invalid).alias("bad_values"),
        )
    )


def validate(
    files: DataFrame,
    results_table: Table,
    quarantine: Table,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> None:
    """Write each file's validation result, and quarantine invalid files with their raw bytes."""
    batch_label = generate_batch_label()
    with staged(verdicts(files, feeds)) as results_df:
        invalid_df = results_df.filter(col("status") != deliveries.VALID_STATUS)
        invalid_df = broadcast_if_small(
            invalid_df.select("file_id", col("status").alias("fault"))
        )
        quarantine.append_batch(files.join(invalid_df, "file_id"), batch_label)
        results_table.append_batch(results_df, batch_label)


def header_drift(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return files with a readable header that differs from their feed's column names or order."""
    header = col("header")
    expected = deliveries.declared_columns(feeds)
    duplicates = F.filter(
        header, lambda name, index: array_position(header, name) <= index
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), "|")

    is_readable = deliveries.status().isin(
        deliveries.VALID_STATUS, "bad_header", "long_record"
    )
    return (
        deliveries.inspect_files(files, feeds)
        .filter(is_readable & (header != expected))
        .select(
            "file_id",
            "feed",
            format_names(array_except(expected, header)).alias("missing_columns"),
            format_names(array_except(header, expected)).alias("unknown_columns"),
            format_names(duplicates).alias("repeated_columns"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
        )
    )


def sniff_dialects(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Detect each file's encoding and separator from its bytes, and flag mismatches with its feed.

    Cyrillic words in cp1251 are runs of high bytes, while Western text has only one or two in a
    row. The detected separator is the most frequent one in the first line.
    """
    content, text = col("content"), col("bytes")
    encoding = (
        when(octet_length(text) == length(content), "ascii")
        .when(charsets.try_decode(content, charsets.UTF8).isNotNull(), charsets.UTF8)
        .when(text.rlike(r"[\xC0-\xFF]{3}"), "cp1251")
        .otherwise("cp1252")
    )
    separator = delimited.detect_separator(substring_index(text, "\n", 1))
    latin1_df = with_columns_no_pushdown(
        deliveries.with_dialect(files, feeds), bytes=charsets.bytes_to_latin1(content)
    )
    detected_df = with_columns_no_pushdown(
        latin1_df, found_encoding=encoding, mark=separator
    )
    separator_names = [
        when(col("mark") == sep, name) for name, sep in delimited.SEPARATORS.items()
    ]
    encoding_mismatch = ~col("found_encoding").isin(lit("ascii"), col("encoding"))
    separator_mismatch = coalesce("mark", "separator") != col("separator")
    return detected_df.select(
        "file_id",
        "found_encoding",
        coalesce(*separator_names).alias("found_separator"),
        charsets.has_byte_order_mark(content).alias("has_bom"),
        when(
            col("separator").isNotNull(), encoding_mismatch | separator_mismatch
        ).alias("mismatch"),
    )
