"""Read records from delimited files that are too large for a single task.

Quoted fields may contain line breaks, so Spark's CSV source reads such a file in a single task.
This module uses the splittable text source instead. An *odd line* has an odd number of quotes, and
a line starts inside a quoted field if and only if an odd number of odd lines precede it.

A first scan counts the odd lines per split to determine the quote state at the start of each split.
Single-line records then pass through without a shuffle. Only the lines of multiline records are
shuffled for reassembly.

The text source drops the byte-order mark (BOM) and does not report a trailing newline. The first
scan infers both by comparing the total size of the lines with the file size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from ledgerload.errors import RecordTooLongError
from ledgerload.functions.charsets import BYTE_ORDER_MARK, UTF8
from ledgerload.operators.frames import broadcast_if_small
from ledgerload.scratch import materialize
from ledgerload.session import configure

# A record must fit in one task, so a larger one fails the job rather than exhaust executor memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024

RECORD_ORDER = ("split_start", "line_id")

_SPLIT_KEY = ["path", "split_start"]


def read_lines(
    spark: SparkSession, paths: Sequence[str], size_threshold: int = 0
) -> DataFrame:
    """Read lines from files larger than ``size_threshold`` bytes in ``paths`` (files or folders).

    ``line`` holds the raw bytes, in any ASCII-compatible encoding. ``line_id`` increases
    monotonically within a task, and ``odd_before`` counts the preceding odd lines in that task.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines = (
        configure(spark)
        .read.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths], lineSep="\n"
        )
        .filter(col("_metadata.file_size") > size_threshold)
        .select(
            col("_metadata.file_path").alias("path"),
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("line_id"),
            (quote_count % 2).alias("odd"),
            line.alias("line"),
        )
    )
    # Duplicate each odd line, so a second ID minus the first gives the running count of odd lines.
    return (
        lines.withColumn("copy", explode(sequence(lit(0), "odd")))
        .withColumn("odd_before", monotonically_increasing_id() - col("line_id"))
        .filter(col("copy") == 0)
        .drop("copy")
    )


def index_splits(lines: DataFrame, encoding: str) -> DataFrame:
    """Materialize one row per split with its starting quote state and file-level metadata.

    The metadata is the raw ``header_line`` and flags for a multiline header (``header_open``),
    an unterminated quote (``unclosed``) and a CR as the file's last byte (``ends_in_cr``).
    """
    line = col("line")
    non_empty_line = when(~_is_empty(line), struct(*RECORD_ORDER, "odd", "line"))
    splits = lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
        F.min("odd_before").alias("odd_in_task"),
        F.sum("odd").alias("odd_lines"),
        F.sum(octet_length(line) + 1).alias("bytes"),
        F.min(non_empty_line).alias("first_filled"),
        max_by(line.endswith("\r"), "line_id").alias("last_has_cr"),
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_odd_lines = zeroifnull(F.sum("odd_lines").over(preceding_window))
    size_delta = col("file_size") - F.sum("bytes").over(file_window)
    no_trailing_newline = size_delta.isin(-1, len(BYTE_ORDER_MARK) - 1)
    last_has_cr = max_by("last_has_cr", "split_start").over(file_window)

    header = F.min("first_filled").over(file_window)
    header_id = header["line_id"]
    header_line = _strip_carriage_return(header["line"])
    if encoding != UTF8:
        # In a code page the BOM decodes to three characters, which makes the first line the header.
        has_bom = size_delta.isin(len(BYTE_ORDER_MARK), len(BYTE_ORDER_MARK) - 1)
        first_id = min_by("first_id", "split_start").over(file_window)
        after_bom = when(header_id == first_id, header_line).otherwise(b"")
        header_line = when(has_bom, concat(lit(BYTE_ORDER_MARK), after_bom)).otherwise(
            header_line
        )
        header_id = when(has_bom, first_id).otherwise(header_id)
    return materialize(
        splits.select(
            *_SPLIT_KEY,
            "first_id",
            "last_id",
            "odd_lines",
            (preceding_odd_lines - col("odd_in_task")).alias("odd_offset"),
            header_id.alias("header_id"),
            header_line.alias("header_line"),
            (header["odd"] == 1).alias("header_open"),
            (F.sum("odd_lines").over(file_window) % 2 == 1).alias("unclosed"),
            (no_trailing_newline & last_has_cr).alias("ends_in_cr"),
        )
    )


def read_records(
    lines: DataFrame, splits: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each ``record`` after the header line as bytes, with ``path`` and ``RECORD_ORDER``.

    ``splits`` is the output of :func:`index_splits`, and ``carry`` names any added columns to pass
    through. Files with an unclosed quote are not reassembled: each line is treated as a record.
    """
    is_within_split = col("line_id").between(col("first_id"), col("last_id"))
    preceding_odd_lines = when(
        is_within_split, col("odd_before") + col("odd_offset")
    ).otherwise(
        raise_error(concat(col("path"), lit(" changed while it was being read")))
    )
    is_single_line = (col("odd_in_file") % 2 == 0) & (col("odd") == 0)
    annotated_lines = (
        lines.join(broadcast_if_small(splits.drop("header_line")), _SPLIT_KEY, "left")
        .withColumn("odd_in_file", preceding_odd_lines)
        .withColumn("is_whole", is_single_line | col("unclosed"))
    )
    is_header = col("line_id").eqNullSafe(col("header_id"))
    single_line_records = annotated_lines.filter(
        col("is_whole") & ~is_header & ~_is_empty(col("line"))
    ).select(
        "path",
        *carry,
        *RECORD_ORDER,
        _strip_carriage_return(col("line")).alias("record"),
    )
    if splits.filter("odd_lines > 0 AND NOT unclosed").isEmpty():
        return single_line_records
    return single_line_records.unionByName(
        _assemble_multiline_records(annotated_lines.filter(~col("is_whole")), carry)
    )


def _assemble_multiline_records(lines: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Reassemble multiline records from their lines. The n-th such record starts at odd line 2n."""
    lines = materialize(
        lines.select(
            "path",
            *carry,
            shiftright("odd_in_file", 1).alias("record_key"),
            *RECORD_ORDER,
            col("line").cast("binary").alias("line"),
        )
    )
    records = lines.groupBy("path", "record_key", *carry)
    sizes = records.agg(F.sum(length("line") + 1).alias("bytes"))
    if oversized_record := sizes.filter(col("bytes") > MAX_RECORD_BYTES).first():
        raise RecordTooLongError(oversized_record["path"], oversized_record["bytes"])
    sorted_lines = sort_array(collect_list(struct(*RECORD_ORDER, "line")))
    text = concat_ws("\n", sorted_lines["line"].cast("array<string>"))
    return records.agg(
        *[sorted_lines[0][name].alias(name) for name in RECORD_ORDER],
        _strip_carriage_return(text).alias("record"),
    ).drop("record_key")


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _strip_carriage_return(line: Column) -> Column:
    content = line.cast("binary")
    return when(
        line.endswith("\r"), substring(content, 1, length(content) - 1)
    ).otherwise(content)
