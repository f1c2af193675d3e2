"""Turnover marts for accounts and ledger accounts. Postings are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from ledgerload.functions.dates import month_start
from ledgerload.functions.money import SUBTOTAL_TYPE, TOTAL_TYPE, convert, sum_or_zero
from ledgerload.marts.valuation import Valuation, convert_to_roubles, sides
from ledgerload.operators.frames import all_not_null, estimate_num_partitions
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.scratch import materialize

UNKNOWN_LEDGER = "?"
BALANCE_TOLERANCE = 1

_SIDES_PER_TASK = 500_000


def convert_postings_to_roubles(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return postings with each side's ledger account and rouble value as of the booking day."""
    valuation = Valuation(
        accounts, rates, sides(postings).select("account_rk", "oper_date")
    )
    for side in ("debit", "credit"):
        postings = valuation.attach(
            postings, f"{side}_account_rk", "oper_date", f"{side}_"
        )

    def to_roubles(side: str) -> Column:
        value = convert(col(f"{side}_amount"), col(f"{side}_rate"))
        return value.cast(TOTAL_TYPE).alias(f"{side}_roubles")

    return postings.select(
        "posting_rk",
        "oper_date",
        "debit_account_rk",
        "credit_account_rk",
        col("debit_ledger_account").alias("debit_ledger"),
        col("credit_ledger_account").alias("credit_ledger"),
        to_roubles("debit"),
        to_roubles("credit"),
    )


def compute_trial_balance(priced_postings: DataFrame) -> DataFrame:
    """Compare daily debit and credit totals in the output of :func:`convert_postings_to_roubles`.

    Only postings with a rouble value on both sides are summed. A posting is ``unbalanced`` if its
    sides differ by more than one rouble.
    """
    debit, credit = (
        col(f"{side}_roubles").cast(SUBTOTAL_TYPE) for side in ("debit", "credit")
    )
    is_priced = all_not_null("debit_roubles", "credit_roubles")
    debit_total, credit_total = (
        sum_or_zero(when(is_priced, side)) for side in (debit, credit)
    )
    return (
        priced_postings.filter(all_not_null("oper_date"))
        .groupBy("oper_date")
        .agg(
            count_if(is_priced).alias("priced"),
            count_if(~is_priced).alias("unpriced"),
            debit_total.alias("debit_roubles"),
            credit_total.alias("credit_roubles"),
            (debit_total.cast(SUBTOTAL_TYPE) - credit_total.cast(SUBTOTAL_TYPE))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            count_if(F.abs(debit - credit) > BALANCE_TOLERANCE).alias("unbalanced"),
        )
    )


def compute_ledger_correspondence(priced_postings: DataFrame) -> DataFrame:
    """Compute monthly turnover per debit and credit ledger account pair, using the debit value."""
    return (
        priced_postings.filter(all_not_null("oper_date"))
        .fillna(UNKNOWN_LEDGER, ["debit_ledger", "credit_ledger"])
        .groupBy(
            month_start("oper_date").alias("month_start"),
            "debit_ledger",
            "credit_ledger",
        )
        .agg(
            count("*").alias("postings"),
            sum_or_zero("debit_roubles").alias("roubles"),
            count_if(col("debit_roubles").isNull()).alias("unpriced"),
        )
    )


def account_daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Compute daily debit and credit turnover per account, in account currency and in roubles.

    Accounts missing from the dimension are still included; their sides count as ``unpriced``.
    """
    if since:
        postings = postings.filter(col("oper_date") >= since)
    priced_sides = _filter_complete_sides(
        convert_to_roubles(sides(postings), accounts, rates, "oper_date", "amount")
    )
    # A day's aggregates use ten times the memory of a shuffled row, so size partitions by row count
    # rather than bytes. The amount acts as a salt, spreading a hot account-day across partitions.
    num_partitions = estimate_num_partitions(
        postings.sparkSession, 2 * postings.count(), _SIDES_PER_TASK
    )
    key = "account_rk", "oper_date"
    repartitioned = priced_sides.select(
        *key, "is_debit", "amount", "roubles"
    ).repartition(num_partitions, *key, "amount")
    return repartitioned.groupBy(*key).agg(
        *_sum_by_side("amount"),
        *_sum_by_side("roubles"),
        count("*").alias("sides"),
        count_if(col("roubles").isNull()).alias("unpriced"),
    )


def compute_ledger_daily_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute daily rouble turnover per ledger account, excluding sides with no rouble value."""
    priced_sides = convert_to_roubles(
        sides(postings), accounts, rates, "oper_date", "amount"
    )
    return (
        priced_sides.filter(all_not_null("ledger_account", "roubles"))
        .groupBy("oper_date", "ledger_account")
        .agg(count("*").alias("sides"), *_sum_by_side("roubles"))
    )


def build_account_statement(postings: DataFrame) -> DataFrame:
    """List each account's movements in booking order, numbered from 1, with a running net turnover.

    Even the busiest account's statement is computed in parallel across many tasks.
    """
    order_by = ["oper_date", "entered_at", "posting_rk", "movement", "other_account_rk"]
    # The ID lets duplicate rows go to different tasks. Materialize it so retries cannot change it.
    copy_id = monotonically_increasing_id().alias("copy_id")
    movements = materialize(
        _filter_complete_sides(sides(postings)).select("account_rk", *order_by, copy_id)
    )
    statement_lines = with_preceding_aggregates(
        movements,
        ["account_rk"],
        [*order_by, "copy_id"],
        sums={"lines_before": lit(1), "net_before": col("movement")},
    )
    return statement_lines.select(
        "account_rk",
        (col("lines_before") + 1).alias("line_no"),
        "oper_date",
        "posting_rk",
        "other_account_rk",
        "movement",
        (col("net_before") + col("movement")).cast(TOTAL_TYPE).alias("running_net"),
    )


def _filter_complete_sides(posting_sides: DataFrame) -> DataFrame:
    return posting_sides.filter(all_not_null("account_rk", "amount", "oper_date"))


def _sum_by_side(column: str) -> list[Column]:
    is_debit, value = col("is_debit"), col(column)
    return [
        sum_or_zero(when(is_debit, value)).alias(f"debit_{column}"),
        sum_or_zero(when(~is_debit, value)).alias(f"credit_{column}"),
    ]
