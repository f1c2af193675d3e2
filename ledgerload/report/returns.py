"""Compare the stored Form 101 with the returned copy and apply the recipient's corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, inline, lit, struct
from pyspark.sql.types import DecimalType, StructField

from ledgerload.feeds import FORM_AMOUNTS, RETURNED_FORM
from ledgerload.functions.money import TOTAL_TYPE
from ledgerload.functions.sql_text import identifier, literal
from ledgerload.operators.frames import all_not_null
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.screening import (
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    typed,
)
from ledgerload.operators.upsert import upsert_by_key
from ledgerload.scratch import materialize, staged
from ledgerload.tables.base import derive_batch_label
from ledgerload.tables.catalog import CatalogTable

_KEY = list(RETURNED_FORM.key)
_COMPARED_COLUMNS = [name for name in RETURNED_FORM.columns if name not in _KEY]


def diff_cells(stored_df: DataFrame, returned_df: DataFrame) -> DataFrame:
    """Return a cell-level diff of what the recipient ``added``, ``dropped`` or ``changed``.

    Added and dropped rows use the column name ``*``. Null differs from zero, blank strings count as
    null, and duplicate keys are resolved by keeping the greatest row.
    """

    def deduplicate_by_key(df: DataFrame, alias: str) -> DataFrame:
        typed_df = typed(df.select(*RETURNED_FORM.columns), RETURNED_FORM).filter(
            all_not_null(*_KEY)
        )
        return typed_df.groupBy(*_KEY).agg(
            F.max(struct(*_COMPARED_COLUMNS)).alias(alias)
        )

    def build_cell_diff_sql(name: str) -> str:
        change = f"IF(old IS NULL OR new IS NULL OR old.{name} <=> new.{name}, NULL, 'changed')"
        amounts = f"old.{name}, new.{name}" if name in FORM_AMOUNTS else "NULL, NULL"
        return f"'{name}', {change}, {amounts}"

    row_diff_sql = (
        "'*', CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' END"
    )
    stack_rows = [
        *map(build_cell_diff_sql, _COMPARED_COLUMNS),
        f"{row_diff_sql}, NULL, NULL",
    ]
    return (
        deduplicate_by_key(stored_df, "old")
        .join(deduplicate_by_key(returned_df, "new"), _KEY, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *_KEY,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) "
            "AS (column_name, change_kind, old_amount, new_amount)",
        )
        .filter(all_not_null("change_kind"))
    )


def apply_corrections(returned_df: DataFrame, table: CatalogTable) -> DataFrame:
    """Upsert the returned raw rows, replacing all stored rows for their period and ledger account.

    Rows with an invalid value or an incomplete key go to the rejects table. Returns each upserted
    key with its ``outcome``, either ``replaced`` or ``inserted``.
    """
    table.recover()
    with staged(
        validate_rows(returned_df, RETURNED_FORM, required=_KEY)
    ) as validated_df:
        table.rejects.append_batch(
            get_rejected_rows(validated_df), derive_batch_label(validated_df)
        )
        corrections_df = get_top_row_per_key(
            get_valid_rows(validated_df).select(*RETURNED_FORM.columns), _KEY
        )
        existing_keys_df = (
            table.read().select(*_KEY, lit("replaced").alias("outcome")).distinct()
        )
        upserts_df = materialize(
            corrections_df.join(existing_keys_df, _KEY, "left").fillna(
                "inserted", "outcome"
            )
        )
    upsert_by_key(table, upserts_df.drop("outcome"), _KEY)
    return upserts_df.select(*_KEY, "outcome")


def with_outcomes(form_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Join :func:`apply_corrections` outcomes to the corrected form, defaulting to ``kept``."""
    return form_df.join(outcomes_df, _KEY, "left").select(
        *RETURNED_FORM.columns, coalesce("outcome", lit("kept")).alias("outcome")
    )


def reconcile_copy(original_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Compare each column's non-null count and exact sum between the original and its copy.

    ``changed_rows`` counts the original rows with no identical row in the copy, matched one to one.
    """
    row_counts_df = (
        original_df.withColumn("_original", lit(True))
        .unionByName(copy_df.withColumn("_original", lit(False)))
        .groupBy(*original_df.columns)
        .agg(
            count_if("_original").alias("before"),
            expr("count_if(NOT _original) AS after"),
        )
    )

    def build_metrics_sql(field: StructField) -> str:
        value = identifier(field.name)
        amount = value if isinstance(field.dataType, DecimalType) else "NULL"
        sides = ("before", "after")
        non_null_counts = [
            f"zeroifnull(sum(IF({value} IS NULL, 0, {s}))) AS filled_{s}" for s in sides
        ]
        sums = [
            f"CAST(sum({amount} * CAST({s} AS DECIMAL(14, 0))) AS {TOTAL_TYPE}) AS sum_{s}"
            for s in sides
        ]
        return f"struct({literal(field.name)} AS column_name, {', '.join(non_null_counts + sums)})"

    return row_counts_df.selectExpr(
        f"array({', '.join(map(build_metrics_sql, original_df.schema))}) AS columns",
        "zeroifnull(sum(greatest(before - after, 0))) AS changed_rows",
    ).select(inline("columns"), "changed_rows")
