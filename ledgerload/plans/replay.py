"""Replay rejected rows into their target table when their dates and amounts can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    isnull,
    least,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ledgerload.feeds import DEALS, Feed
from ledgerload.functions.kinds import ISO_DATE_FORMAT, reformat_date_sql
from ledgerload.functions.sql_text import identifier
from ledgerload.operators.frames import with_columns_no_pushdown
from ledgerload.operators.screening import (
    REJECT_REASON_COLUMN,
    REJECTED_RECORD_COLUMN,
    get_valid_rows,
    validate_rows,
)
from ledgerload.quality.repairs import parse_with_known_formats, normalize_amount
from ledgerload.scratch import staged, generate_unique_name
from ledgerload.tables.base import BATCH_COLUMN
from ledgerload.tables.catalog import CatalogTable

_REPLAY_BATCH_PREFIX = "replay-"


def replay_rejects(table: CatalogTable, feed: Feed = DEALS) -> None:
    """Move rejects into the table if all their invalid values can be repaired unambiguously.

    Repairable rejects first move to a dedicated batch, which is then appended under its label and
    truncated. Each step is idempotent, so an interruption never loses or duplicates a row.
    """
    rejects_table = table.rejects
    rejects_table.recover()

    def repair_and_validate(rejects_df: DataFrame) -> DataFrame:
        return validate_rows(
            _repair_values(rejected_rows(rejects_df, feed), feed),
            feed,
            untraced=["_reject"],
        )

    in_replay_batch = col(BATCH_COLUMN).startswith(_REPLAY_BATCH_PREFIX)
    validated_df = repair_and_validate(rejects_table.read().filter(~in_replay_batch))
    with staged(
        validated_df.select("_reject.*", isnull(REJECT_REASON_COLUMN).alias("mendable"))
    ) as flagged_df:
        if batches := rejects_table.partitions_of(flagged_df.filter("mendable")):
            label = generate_unique_name(_REPLAY_BATCH_PREFIX)
            new_batch = when(col("mendable"), label).otherwise(col(BATCH_COLUMN))
            relabeled_df = flagged_df.filter(
                col(BATCH_COLUMN).isin(batches)
            ).withColumn(BATCH_COLUMN, new_batch)
            rejects_table.rewrite(relabeled_df.drop("mendable"), [*batches, label])

    for label in rejects_table.partitions_of(
        rejects_table.read().filter(in_replay_batch)
    ):
        table.append_once(
            get_valid_rows(
                repair_and_validate(rejects_table.read_partitions([label]))
            ).drop("_reject"),
            label,
        )
        rejects_table.truncate_partitions([label])


def rejected_rows(rejects_df: DataFrame, feed: Feed) -> DataFrame:
    """Deserialize stored rejects into raw rows, keeping each full reject record in ``_reject``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in feed.columns]
    )
    parsed_df = rejects_df.select(
        from_json(REJECTED_RECORD_COLUMN, string_schema).alias("raw"),
        struct("*").alias("_reject"),
    )
    return parsed_df.select("raw.*", "_reject")


def _repair_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Reformat invalid dates and normalize display-formatted amounts.

    A date is repaired only if all known formats that parse it give the same result.
    """
    for name, kind in feed.columns.items():
        raw_value = col(identifier(name))
        if kind.name == "date":
            earliest = least(*parse_with_known_formats(name))
            latest = greatest(*parse_with_known_formats(name))
            raw_df = with_columns_no_pushdown(
                raw_df, _day=when(earliest == latest, earliest)
            )
            repaired_value = expr(
                reformat_date_sql(ISO_DATE_FORMAT, kind.date_form).format(
                    "string(_day)"
                )
            )
        elif kind.name == "amount":
            repaired_value = normalize_amount(raw_value)
        else:
            continue
        output_value = coalesce(when(kind.is_bad(name), repaired_value), raw_value)
        raw_df = raw_df.withColumn(name, output_value).drop("_day")
    return raw_df
