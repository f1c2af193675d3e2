"""Recover valid records from corrupt files.

Each file is split into segments that cover all of its bytes, so no data is lost or inferred. Splitting
works on raw bytes: quotes, separators and line endings are the same in every supported encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    length,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    when,
)

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions import charsets, delimited
from ledgerload.operators.frames import with_columns_no_pushdown
from ledgerload.scratch import materialize
from ledgerload.sources import deliveries
from ledgerload.tables.base import Table, generate_batch_label

SALVAGEABLE = ("bad_encoding", "bad_quoting", "long_record")
RECOVERED = "recovered"
QUARANTINED = "quarantined"

_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"


def pieces(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return one row per record or corrupt segment in files with a ``SALVAGEABLE`` fault.

    Every row has a ``byte_offset`` and the raw ``content``. A ``recovered`` record has ``fields`` as
    JSON keyed by header name, and a ``quarantined`` segment has its error type in ``damage``.

    Malformed quoting makes record boundaries ambiguous. In that case a record is recovered only if
    it has as many fields as the header, or is a single line not adjacent to the corruption.
    Otherwise parsing resumes at the next line. A file without a valid header is quarantined in
    full, because its fields cannot be mapped to column names.
    """
    corrupt_df = deliveries.inspect_files(files, feeds).filter(
        col("fault").isin(*SALVAGEABLE)
    )
    parsed_df = _with_parse_errors(_cut(_with_own_header(corrupt_df, feeds)), feeds)
    is_valid = isnull("damage")
    values = col("values")
    fields_by_name = map_from_arrays(F.slice("header", 1, size(values)), values)
    return parsed_df.select(
        "file_id",
        "feed",
        "fault",
        "piece_no",
        "byte_offset",
        length("piece").cast("bigint").alias("byte_count"),
        when(is_valid, RECOVERED).otherwise(QUARANTINED).alias("outcome"),
        "damage",
        when(is_valid, to_json(fields_by_name)).alias("fields"),
        charsets.latin1_to_bytes(col("piece")).alias("content"),
    )


def salvage_records(
    files: DataFrame,
    recovered: Table,
    quarantine: Table,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> DataFrame:
    """Write recovered and corrupt rows to separate tables, and return both without ``content``."""
    batch_label = generate_batch_label()
    segments_df = materialize(pieces(files, feeds))
    is_valid = col("outcome") == RECOVERED
    recovered.append_batch(
        segments_df.filter(is_valid).drop("outcome", "damage", "content"), batch_label
    )
    quarantine.append_batch(
        segments_df.filter(~is_valid).drop("outcome", "fields"), batch_label
    )
    return segments_df.drop("content")


def _with_own_header(corrupt_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each file's ``bytes``, the ``separator`` of its first line, and its ``header`` if valid.

    A file whose separator differs from its feed's appears badly quoted, but is often valid.
    """
    first_line = col("first")
    separator = col("separator")
    content = charsets.bytes_to_latin1(deliveries.strip_bom(col("content")))
    df = with_columns_no_pushdown(corrupt_df.drop("header", "text"), bytes=content)
    df = with_columns_no_pushdown(df, first=regexp_extract("bytes", _FIRST_LINE, 1))
    detected_separator = coalesce(delimited.detect_separator(first_line), separator)
    df = df.withColumn("separator", detected_separator)
    column_names = delimited.field_values(
        _decode_byte_text(first_line, feeds), separator
    )
    is_valid_header = ~deliveries.is_invalid_header(
        column_names, deliveries.declared_columns(feeds)
    )
    return with_columns_no_pushdown(
        df,
        header=when(
            delimited.is_well_quoted(first_line, separator) & is_valid_header,
            column_names,
        ),
        in_doubt=~delimited.is_well_quoted(col("bytes"), separator),
        file_bytes=length("content"),
    ).drop("content", "first")


def _cut(files: DataFrame) -> DataFrame:
    """Return one row per ``piece`` after the header; ``line`` is the piece without its line ending."""
    num_fields = when(col("in_doubt"), array_size("header"))
    segments = delimited.split_records_or_lines(
        col("bytes"), col("separator"), num_fields
    )
    remaining_bytes = F.sum(length("piece")).over(_file_window().orderBy(desc("index")))
    return (
        files.select("*", posexplode(segments).alias("index", "piece"))
        .drop("bytes")
        .withColumn("byte_offset", col("file_bytes") - remaining_bytes)
        .withColumn("line", regexp_replace("piece", r"\r?\n\z", ""))
        .filter(col("line") != "")
        .withColumn("piece_no", count("*").over(_file_window().orderBy("index")) - 1)
        .filter((col("piece_no") > 0) | isnull("header"))
    )


def _with_parse_errors(segments_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each segment's parsed ``values`` and its error type, ``damage`` (null if valid)."""
    line = col("line")
    separator = col("separator")
    num_fields = size("values")
    num_columns = size("header")
    parsed_df = with_columns_no_pushdown(
        segments_df,
        values=delimited.field_values(_decode_byte_text(line, feeds), separator),
        misquoted=~delimited.is_well_quoted(line, separator),
    )
    # Each complete record starts a new group of rows, identified by the "stretch" column.
    is_complete = ~col("misquoted") & (num_fields == num_columns)
    grouped_df = parsed_df.withColumn(
        "stretch", count_if(is_complete).over(_file_window().orderBy("index"))
    )
    group_has_bad_quoting = bool_or("misquoted").over(
        Window.partitionBy("file_id", "stretch")
    )
    parse_error = (
        when(isnull("header"), "bad_header")
        .when(isnull("values"), "bad_encoding")
        .when(col("misquoted"), "bad_quoting")
        .when(num_fields > num_columns, "long_record")
        .when((num_fields < num_columns) & group_has_bad_quoting, "fragment")
    )
    return grouped_df.withColumn("damage", parse_error)


def _file_window() -> WindowSpec:
    """Return a window partitioned by file. Partitions are bounded, as each file already fit in a row."""
    return Window.partitionBy("file_id")


def _decode_byte_text(latin1_text: Column, feeds: Sequence[Feed]) -> Column:
    return deliveries.decode_content(charsets.latin1_to_bytes(latin1_text), feeds)
