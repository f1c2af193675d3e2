"""Validation checks and subtotals for a stored Form 101, for use before submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    grouping,
    inline,
    lit,
    struct,
    substring,
    zeroifnull,
)

from ledgerload.feeds import FORM_GROUPS, FORM_PARTS, RETURNED_FORM
from ledgerload.functions.kinds import blank_to_null
from ledgerload.functions.money import TOTAL_TYPE, total
from ledgerload.operators.frames import all_not_null
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.report.form_101 import PERIOD

UNKNOWN = "?"
ALL = "*"


def find_total_mismatches(form_df: DataFrame) -> DataFrame:
    """Find each row and group whose total isn't the exact sum of its two parts (null counts as 0)."""

    def build_group_struct(group: str) -> Column:
        amounts = [
            col(f"{group}_{part}").alias(f"{part}_amount") for part in FORM_PARTS
        ]
        return struct(lit(group).alias("group_name"), *amounts)

    expected_total = zeroifnull("rub_amount") + zeroifnull("val_amount")
    return (
        form_df.select(
            *RETURNED_FORM.key, inline(array(*map(build_group_struct, FORM_GROUPS)))
        )
        .withColumn(
            "difference", (zeroifnull("total_amount") - expected_total).cast(TOTAL_TYPE)
        )
        .filter(col("difference") != 0)
    )


def find_continuity_breaks(form_df: DataFrame) -> DataFrame:
    """Find opening balances that differ from the closing balance of a period ending the day before."""
    key_cols = RETURNED_FORM.key
    periods_df = get_top_row_per_key(
        form_df.select(*RETURNED_FORM.columns).filter(all_not_null(*key_cols)), key_cols
    )
    current_df = periods_df.select(*key_cols, col("balance_in_total").alias("opening"))
    previous_df = periods_df.select(
        "ledger_account",
        date_add("to_date", 1).alias("from_date"),
        col("from_date").alias("previous_from_date"),
        col("balance_out_total").alias("previous_closing"),
    )
    difference = zeroifnull("opening") - zeroifnull("previous_closing")
    return (
        current_df.join(previous_df, ["ledger_account", "from_date"])
        .filter(difference != 0)
        .select(
            "ledger_account",
            *PERIOD,
            "previous_from_date",
            "previous_closing",
            "opening",
            difference.cast(TOTAL_TYPE).alias("difference"),
        )
    )


def compute_subtotals(form_df: DataFrame) -> DataFrame:
    """Roll up the totals for each period and characteristic at three depths.

    Depth 2 is by chapter and three-digit account group, depth 1 by chapter and depth 0 is the grand
    total. A blank code is shown as ``?`` and a rolled-up column as ``*``.
    """

    def code_or_unknown(name: str) -> Column:
        return coalesce(blank_to_null(name), lit(UNKNOWN))

    group_cols = [*PERIOD, "characteristic"]
    levels = ["chapter", "account_group"]
    total_cols = [f"{group}_total" for group in FORM_GROUPS]
    depth = len(levels) - grouping("chapter") - grouping("account_group")
    return (
        form_df.filter(all_not_null(*PERIOD))
        .withColumns(
            {
                "characteristic": code_or_unknown("characteristic"),
                "chapter": code_or_unknown("chapter"),
                "account_group": substring(code_or_unknown("ledger_account"), 1, 3),
            }
        )
        .groupingSets(
            [group_cols + levels[:n] for n in range(len(levels) + 1)],
            *group_cols,
            *levels,
        )
        .agg(
            depth.cast("int").alias("depth"),
            *[total(name).alias(name) for name in total_cols],
        )
        .fillna(ALL, levels)
        .select(*group_cols, "depth", *levels, *total_cols)
    )
