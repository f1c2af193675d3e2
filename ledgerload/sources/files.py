"""Read a feed from a file, a folder or a glob."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    assert_true,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode,
    replace,
    size,
    url_decode,
    when,
)

from ledgerload.errors import MalformedFileError, MissingFilesError
from ledgerload.feeds import Dialect, Feed
from ledgerload.filesystem import glob_paths
from ledgerload.functions import charsets, delimited
from ledgerload.functions.kinds import blank_to_null
from ledgerload.functions.sql_text import literals
from ledgerload.operators.frames import with_columns_no_pushdown, union_all
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.session import configure
from ledgerload.sources import deliveries, large_files

# Files up to this size are parsed whole, in one pass. Larger ones are split across tasks.
# Both code paths produce the same records and the same fault code.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024

SOURCE_COLUMNS = ("_path", "_places", "_fault")


def build_delivery_glob(folder: str, name: str) -> str:
    """Build a glob matching a table's delivery: the file ``name.csv`` or the folder ``name``."""
    return f"{folder.rstrip('/')}/{{{name},{name}.csv}}"


def read_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    *,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a feed's files as string columns with blanks as null. A malformed file fails the job."""
    df = scan_feed(spark, path, feed, whole_file_bytes=whole_file_bytes)
    error_message = concat_ws(" in ", "_fault", "_path")
    checked_df = df.filter(assert_true(col("_fault").isNull(), error_message).isNull())
    return checked_df.select([blank_to_null(name).alias(name) for name in feed.columns])


def scan_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    *,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Like :func:`read_feed`, but return faults as data so callers can validate before writing.

    Columns are mapped by each file's own header. Rows also include the file's ``_path``, the header
    indexes of the feed's columns (``_places``, -1 if absent) and ``_fault``. A malformed file yields
    at least one non-null ``_fault``; :func:`highest_priority_fault` gives the file-level fault.
    """
    files, file_count = list_files(spark, path)
    non_empty_count, min_size, max_size = files.agg(
        count("*"), F.min("length"), F.max("length")
    ).first()
    if non_empty_count < file_count:
        raise MalformedFileError(find_empty_files(files).first()["path"], "no_header")
    # The split reader finds no lines in a BOM-only file, so such files must be parsed whole.
    scans = []
    whole_file_bytes = max(whole_file_bytes, len(charsets.BYTE_ORDER_MARK))
    if min_size <= whole_file_bytes:
        scans.append(
            _scan_whole_files(files.filter(col("length") <= whole_file_bytes), feed)
        )
    if max_size > whole_file_bytes:
        lines = large_files.read_lines(spark, glob_paths(spark, path), whole_file_bytes)
        scans.append(_scan_file_splits(lines, feed))
    return union_all(
        scan.select("path", "places", "fault", "fields") for scan in scans
    ).select(
        *[col(name[1:]).alias(name) for name in SOURCE_COLUMNS],
        *deliveries.map_fields_to_columns(feed),
    )


def scan_with_record_numbers(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> DataFrame:
    """Read large files as raw feed columns, with ``path``, ``fault`` and a 1-based ``record_no``.

    Numbering uses a range-partitioned sort, so a single file is still distributed across tasks.
    """
    records = _scan_file_splits(large_files.read_lines(spark, paths), feed).select(
        "path", "fault", "places", "fields", *large_files.RECORD_ORDER
    )
    numbered_df = with_preceding_aggregates(
        records,
        ["path"],
        large_files.RECORD_ORDER,
        sums={"before": lit(1)},
        few_keys=True,
    )
    return numbered_df.select(
        _url_to_path(col("path")).alias("path"),
        "fault",
        (col("before") + 1).alias("record_no"),
        *deliveries.map_fields_to_columns(feed),
    )


def highest_priority_fault(fault_column: str) -> Column:
    """Aggregate a file's fault codes to the one listed first in ``deliveries.FAULTS``."""
    rank = array_position(lit(list(deliveries.FAULTS)), col(fault_column))
    return min_by(fault_column, rank)


def read_record_texts(
    spark: SparkSession, path: str, encoding: str = charsets.UTF8
) -> DataFrame:
    """Read each non-header ``record`` as unparsed text, for verifying an export."""
    lines = large_files.read_lines(spark, glob_paths(spark, path))
    records = large_files.read_records(lines, large_files.index_splits(lines, encoding))
    return records.select(charsets.try_decode(col("record"), encoding).alias("record"))


def list_files(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the files at ``path``, with ``length`` and ``content``, and the total file count."""
    files = configure(spark).read.format("binaryFile").load(glob_paths(spark, path))
    if not (file_count := len(files._jdf.inputFiles())):
        raise MissingFilesError(path)
    return files, file_count


def find_empty_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte file, for which :func:`list_files` yields no row."""
    # Reuse Spark's file listing in the JVM to avoid copying each path to Python.
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    url_dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths = DataFrame(url_dataset.toDF(), spark).select(
        _url_to_path(col("value")).alias("path")
    )
    return paths.join(files, "path", "left_anti")


def read_header_names(spark: SparkSession, path: str, dialect: Dialect) -> list[str]:
    """Return the distinct header names of the files at ``path``, ordered by earliest position."""
    list_files(spark, path)
    splits = _index_splits_with_headers(
        large_files.read_lines(spark, glob_paths(spark, path)), dialect
    )
    names = splits.select(posexplode("header").alias("place", "name")).groupBy("name")
    return [
        row["name"]
        for row in sorted(names.min("place").collect(), key=lambda row: row[::-1])
    ]


def _scan_whole_files(files: DataFrame, feed: Feed) -> DataFrame:
    inspected_df = deliveries.inspect_files(
        files.withColumn("feed", lit(feed.name)), [feed]
    )
    records = deliveries.records(
        inspected_df.withColumn("places", deliveries.places(feed)), outer=True
    )
    return records.filter(col("record_no").isNotNull() | col("fault").isNotNull())


def _scan_file_splits(lines: DataFrame, feed: Feed) -> DataFrame:
    separator = lit(feed.dialect.separator)
    text = col("text")
    allowed_columns = expr(f"array({literals(feed.columns)})")
    balanced_header = when(col("header_open"), concat(text, lit('"'))).otherwise(text)
    header_fault = (
        when(isnotnull("header_line") & text.isNull(), "bad_encoding")
        .when(col("unclosed") | col("ends_in_cr"), "bad_quoting")
        .when(text.isNull(), "no_header")
        .when(~delimited.is_well_quoted(balanced_header, separator), "bad_quoting")
        .when(
            col("header_open")
            | deliveries.is_invalid_header(col("header"), allowed_columns),
            "bad_header",
        )
    )
    splits = _index_splits_with_headers(lines, feed.dialect).withColumns(
        {
            "places": deliveries.places(feed),
            "width": size("header"),
            "fault": header_fault,
        }
    )

    records = large_files.read_records(
        lines, splits.drop("text", "header", "fault"), carry=["places", "width"]
    )
    decoded = charsets.try_decode(col("record"), feed.dialect.encoding)
    records = with_columns_no_pushdown(records, text=decoded)
    records = with_columns_no_pushdown(
        records, fields=delimited.split_fields(text, separator)
    )
    needs_quote_check = text.contains('"') | text.contains("\r")
    record_fault = (
        when(text.isNull(), "bad_encoding")
        .when(
            needs_quote_check & ~delimited.is_well_quoted(text, separator),
            "bad_quoting",
        )
        .when(size("fields") > col("width"), "long_record")
    )
    return records.withColumn("fault", record_fault).unionByName(
        splits.filter(col("fault").isNotNull()), allowMissingColumns=True
    )


def _url_to_path(url: Column) -> Column:
    """Convert a URL, as returned by listings and other sources, to a ``binaryFile`` source path."""
    normalized_url = replace(url, lit(":///"), lit(":/"))
    return url_decode(replace(normalized_url, lit("+"), lit("%2B")))


def _index_splits_with_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    splits = large_files.index_splits(lines, dialect.encoding)
    decoded_df = splits.withColumn(
        "text", charsets.try_decode(splits.header_line, dialect.encoding)
    )
    return decoded_df.withColumn(
        "header", delimited.field_values(col("text"), lit(dialect.separator))
    )
