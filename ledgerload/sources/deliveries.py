"""Parse and validate delivered files from a DataFrame with one file per row.

Each row has a ``feed`` name and binary ``content``, and may come from a table, a folder or a
stream. All transformations are per-file projections, so there is no shuffle and a malformed file
never affects other files.

A file's ``fault`` is the first code in ``FAULTS`` that applies to any part of it. A file with no
fault is valid (``sound``), even if header-only. A record may have fewer fields than the header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StructType

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions import charsets, delimited
from ledgerload.functions.kinds import blank_to_null
from ledgerload.functions.sql_text import identifier, literal, literals
from ledgerload.operators.conform import get_column_defaults
from ledgerload.operators.frames import with_columns_no_pushdown
from ledgerload.session import configure

FAULTS = (
    "unknown_feed",
    "bad_encoding",
    "bad_quoting",
    "no_header",
    "bad_header",
    "long_record",
)
VALID_STATUS = "sound"


def case_by_feed(exprs_by_feed: Mapping[str, str]) -> Column:
    """Build a CASE expression that selects a SQL expression by ``feed``; null for other feeds."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {expr}" for name, expr in exprs_by_feed.items()
    )
    return F.expr(f"CASE feed {cases} END")


def declared_columns(feeds: Sequence[Feed] = ALL_FEEDS) -> Column:
    """Return the column names declared for the row's ``feed``, in table order."""
    return case_by_feed(
        {feed.name: f"array({literals(feed.columns)})" for feed in feeds}
    )


def with_dialect(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Add the ``separator`` and ``encoding`` configured for each file's feed."""
    return files.withColumns(
        {
            "separator": case_by_feed(
                {feed.name: literal(feed.dialect.separator) for feed in feeds}
            ),
            "encoding": case_by_feed(
                {feed.name: literal(feed.dialect.encoding) for feed in feeds}
            ),
        }
    )


def decode_content(content: Column, feeds: Iterable[Feed] = ALL_FEEDS) -> Column:
    """Decode bytes using the row's ``encoding``, returning null if decoding fails."""
    return coalesce(
        *[
            when(col("encoding") == encoding, charsets.try_decode(content, encoding))
            for encoding in sorted({feed.dialect.encoding for feed in feeds})
        ]
    )


def strip_bom(content: Column) -> Column:
    """Strip any leading byte-order mark (BOM) if the row's ``encoding`` is UTF-8."""
    is_utf8 = col("encoding") == charsets.UTF8
    return when(is_utf8, charsets.strip_byte_order_mark(content)).otherwise(content)


def with_decoded_text(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Add the dialect and the decoded ``text``, null for an unknown feed or undecodable bytes."""
    configure(files.sparkSession)
    return with_columns_no_pushdown(
        with_dialect(files, feeds),
        text=decode_content(strip_bom(col("content")), feeds),
    )


def inspect_files(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Add each file's dialect, ``text``, ``header`` (an array of names) and ``fault`` (or null)."""
    text = col("text")
    separator = col("separator")
    header = col("header")
    header_df = with_columns_no_pushdown(
        with_decoded_text(files, feeds), _first=delimited.first_record(text)
    )
    header_df = with_columns_no_pushdown(
        header_df, header=delimited.field_values(col("_first"), separator)
    )
    # Check quoting and field counts together, so valid files need only one pass.
    checked_df = with_columns_no_pushdown(
        header_df, _fits=delimited.is_well_quoted(text, separator, size(header))
    )
    fault = (
        when(separator.isNull(), "unknown_feed")
        .when(text.isNull(), "bad_encoding")
        .when(~col("_fits") & ~delimited.is_well_quoted(text, separator), "bad_quoting")
        .when(col("_first") == "", "no_header")
        .when(is_invalid_header(header, declared_columns(feeds)), "bad_header")
        .when(~col("_fits"), "long_record")
    )
    return with_columns_no_pushdown(checked_df, fault=fault).drop("_first", "_fits")


def is_invalid_header(header: Column, allowed_columns: Column) -> Column:
    """Check whether a header has duplicate names or names outside ``allowed_columns``."""
    return size(array_intersect(header, allowed_columns)) < size(header)


def inspect_feed(files: DataFrame, feed: Feed) -> DataFrame:
    """Filter to one feed's files and run :func:`inspect_files` on them."""
    return inspect_files(files.filter(col("feed") == feed.name), [feed])


def status() -> Column:
    """Return an inspected file's fault code, or ``sound`` if it is valid."""
    return coalesce("fault", lit(VALID_STATUS))


def sound(inspected_df: DataFrame) -> DataFrame:
    """Return the inspected files that passed validation."""
    return inspected_df.filter(col("fault").isNull())


def faulty(inspected_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their original columns and ``fault``."""
    return inspected_df.filter(col("fault").isNotNull()).drop(
        "separator", "encoding", "text", "header"
    )


def records(inspected_df: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode valid files into one row per record, with a 1-based ``record_no`` and ``fields``.

    With ``outer``, a file that yields no records produces one row in which both are null.
    """
    explode = posexplode_outer if outer else posexplode
    record_texts = when(
        col("fault").isNull(), delimited.records_after_header(col("text"))
    )
    passthrough_columns = [
        name for name in inspected_df.columns if name not in ("content", "text")
    ]
    exploded_df = inspected_df.select(
        *passthrough_columns, explode(record_texts).alias("_index", "_record")
    )
    fields = delimited.split_fields(col("_record"), col("separator"))
    return with_columns_no_pushdown(exploded_df, fields=fields).select(
        *passthrough_columns,
        (col("_index") + 1).cast("bigint").alias("record_no"),
        "fields",
    )


def explode_fields(records_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`records` into one row per record and header column.

    Adds a 1-based ``column_no``, ``column_name`` and ``field_value``. The value is null if the
    field is blank or missing from a short record.
    """
    exploded_df = records_df.select(
        "*", posexplode_outer("header").alias("_index", "column_name")
    )
    return (
        exploded_df.withColumn(
            "_field", delimited.unescape(get("fields", col("_index")))
        )
        .withColumns(
            {"column_no": col("_index") + 1, "field_value": blank_to_null("_field")}
        )
        .drop("_index", "_field")
    )


def extract_raw_rows(
    inspected_df: DataFrame, feed: Feed, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the feed's valid files into its raw columns, preceded by ``passthrough_columns``."""
    feed_files = inspected_df.filter(col("feed") == feed.name).withColumn(
        "places", places(feed)
    )
    return records(feed_files).select(
        *passthrough_columns, *map_fields_to_columns(feed)
    )


def places(feed: Feed) -> Column:
    """Return the 0-based index of each feed column in the row's ``header``, or -1 if absent."""
    indexes = (
        f"CAST(array_position(header, {literal(name)}) AS INT) - 1"
        for name in feed.columns
    )
    return F.expr(f"array({', '.join(indexes)})")


def map_fields_to_columns(feed: Feed) -> list[Column]:
    """Map ``fields`` to the feed's columns by the indexes in ``places``; null if absent."""
    return [
        F.expr(
            f"""replace(get(fields, places[{index}]), '""', '"') AS {identifier(name)}"""
        )
        for index, name in enumerate(feed.columns)
    ]


def with_defaults(
    df: DataFrame, feed: Feed, target_schema: StructType, indexes: Column
) -> DataFrame:
    """Fill typed columns missing from the source file with their ``target_schema`` defaults.

    ``indexes`` is the file's :func:`places`. Blank fields are treated as intentional and stay null.
    """
    defaults = get_column_defaults(target_schema)

    def apply_default(index: int, name: str) -> Column:
        return when(indexes[index] < 0, defaults[name.lower()]).otherwise(
            col(identifier(name))
        )

    indexed_columns = enumerate(feed.columns)
    return df.withColumns(
        {n: apply_default(i, n) for i, n in indexed_columns if n.lower() in defaults}
    )
