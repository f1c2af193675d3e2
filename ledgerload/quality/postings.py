"""Quality checks for postings: invalid rows, duplicates, late entries and truncated extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    last_day,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from ledgerload.errors import LoadError
from ledgerload.feeds import POSTINGS
from ledgerload.functions.kinds import is_blank
from ledgerload.operators.frames import all_not_null, with_columns_no_pushdown
from ledgerload.operators.screening import typed
from ledgerload.scratch import materialize
from ledgerload.tables.base import Table

LOOKBACK_WEEKS = 3

_PAYMENT_KEY = [
    "oper_date",
    "debit_account_rk",
    "credit_account_rk",
    "debit_amount",
    "credit_amount",
]


def with_reject_reasons(raw_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated reject reasons, empty for valid postings."""

    def is_invalid(name: str) -> Column:
        return POSTINGS.columns[name].is_bad(name)

    checks = {
        "no_id": isnull("posting_rk"),
        "no_date": is_blank("oper_date"),
        "bad_date": is_invalid("oper_date"),
        "no_account": ~all_not_null("debit_account_rk", "credit_account_rk"),
        "no_amount": is_blank("debit_amount") | is_blank("credit_amount"),
        "bad_amount": is_invalid("debit_amount") | is_invalid("credit_amount"),
        "bad_time": is_invalid("entered_at"),
    }
    reasons = concat_ws(
        ",", *[when(condition, reason) for reason, condition in checks.items()]
    )
    return with_columns_no_pushdown(raw_df, reasons=reasons)


def quarantine_postings(raw_df: DataFrame, target: Table, quarantine: Table) -> None:
    """Overwrite ``target`` with typed valid postings and ``quarantine`` with the raw rejected rows.

    Raises ``LoadError`` if the combined row count of the two tables differs from the input's.
    """
    checked_df = with_reject_reasons(raw_df)
    is_valid = col("reasons") == ""
    output_dfs = (
        typed(checked_df.filter(is_valid).drop("reasons"), POSTINGS),
        checked_df.filter(~is_valid),
    )
    for table, df in zip((target, quarantine), output_dfs):
        table.create_if_missing(df.schema)
        table.overwrite(df)
    stored_count = target.read().count() + quarantine.read().count()
    input_count = raw_df.count()
    if stored_count != input_count:
        raise LoadError(
            f"{input_count} postings came in, but {stored_count} were stored"
        )


def find_duplicate_postings(postings_df: DataFrame) -> DataFrame:
    """Find payments with the same date, accounts and amounts under multiple posting ids."""
    return (
        postings_df.filter(all_not_null("posting_rk", *_PAYMENT_KEY))
        .groupBy(*_PAYMENT_KEY)
        .agg(
            count_distinct("posting_rk").alias("postings"),
            F.min("posting_rk").alias("first_posting_rk"),
            F.max("posting_rk").alias("last_posting_rk"),
        )
        .filter(col("postings") > 1)
    )


def compute_entry_lags(postings_df: DataFrame) -> DataFrame:
    """Summarize posting entry lag per booking date, to help size the reload window."""
    entry_date = col("entered_at").cast("date")
    lag_days = datediff(entry_date, "oper_date")
    return (
        postings_df.filter(all_not_null("oper_date"))
        .groupBy("oper_date")
        .agg(
            count("*").alias("row_count"),
            count_if(lag_days <= 0).alias("on_time"),
            count_if(lag_days.between(1, 7)).alias("within_week"),
            count_if(lag_days > 7).alias("over_week"),
            count_if(lag_days.isNull()).alias("unknown_lag"),
            count_if(entry_date > last_day("oper_date")).alias("after_month_end"),
            F.max(lag_days).alias("max_lag"),
        )
    )


def detect_volume_anomalies(postings_df: DataFrame) -> DataFrame:
    """Compare each booking date's row count with the same-weekday median of the prior three weeks.

    Under half the median is ``low`` and over twice is ``high``, which suggests a truncated or
    duplicated extract.
    """
    daily_counts_df = materialize(postings_df.groupBy("oper_date").count()).filter(
        all_not_null("oper_date")
    )
    week_offsets = range(LOOKBACK_WEEKS + 1)
    # Fan out each daily count to the later dates that use it in their baseline.
    exploded_df = daily_counts_df.withColumn("week", explode(lit(list(week_offsets))))
    history_df = exploded_df.groupBy(
        date_add("oper_date", col("week") * 7).alias("oper_date")
    ).agg(
        *[
            F.sum(when(col("week") == n, col("count"))).alias(f"week_{n}")
            for n in week_offsets
        ]
    )
    min_date = daily_counts_df.agg(F.min("oper_date")).scalar()
    prior_counts = sort_array(
        array(*[zeroifnull(f"week_{n}") for n in week_offsets[1:]])
    )
    has_history = datediff("oper_date", min_date) >= LOOKBACK_WEEKS * 7
    row_count = col("row_count")
    baseline = col("usual")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(row_count * 2 < baseline, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        history_df.filter(all_not_null("week_0"))
        .select(
            "oper_date",
            col("week_0").alias("row_count"),
            when(has_history, prior_counts[LOOKBACK_WEEKS // 2]).alias("usual"),
        )
        .withColumn("verdict", verdict)
    )
