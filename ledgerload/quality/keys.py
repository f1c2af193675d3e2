"""Checks for key uniqueness, referential integrity and version validity intervals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    explode,
    isnull,
    least,
    lit,
    when,
)

from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    DEALS,
    POSTINGS,
    PRODUCTS,
    RATES,
    Feed,
)
from ledgerload.functions.dates import coalesce_end_date
from ledgerload.functions.digests import row_digest
from ledgerload.marts.valuation import ledger_account, sign
from ledgerload.operators.frames import all_not_null, union_all
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.quality.columns import COLUMN_KEY, FeedRows, transform_and_union_feeds


class ForeignKey(NamedTuple):
    """A feed column that references the first column of the target feed."""

    feed: Feed
    column: str
    target: Feed


FOREIGN_KEYS = (
    ForeignKey(POSTINGS, "debit_account_rk", ACCOUNTS),
    ForeignKey(POSTINGS, "credit_account_rk", ACCOUNTS),
    ForeignKey(BALANCES, "account_rk", ACCOUNTS),
    ForeignKey(DEALS, "account_rk", ACCOUNTS),
    ForeignKey(BALANCES, "currency_rk", CURRENCIES),
    ForeignKey(ACCOUNTS, "currency_rk", CURRENCIES),
    ForeignKey(RATES, "currency_rk", CURRENCIES),
    ForeignKey(DEALS, "product_rk", PRODUCTS),
    ForeignKey(DEALS, "prior_deal_rk", DEALS),
)


def find_duplicate_keys(typed_feeds: Sequence[FeedRows]) -> DataFrame:
    """Find business keys with multiple rows. ``distinct_rows`` is 1 for exact duplicates."""

    def select_key_and_digest(feed: Feed, df: DataFrame) -> DataFrame:
        return df.filter(all_not_null(*feed.key)).select(
            concat_ws("|", *[col(name).cast("string") for name in feed.key]).alias(
                "key_text"
            ),
            row_digest(df.columns).alias("digest"),
        )

    return (
        transform_and_union_feeds(typed_feeds, select_key_and_digest)
        .groupBy("table_name", "key_text")
        .agg(
            count("*").alias("row_count"),
            count_distinct("digest").alias("distinct_rows"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(
    read_feed: Callable[[Feed], DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign key values missing from their target feed and count the referencing rows.

    Keys are aggregated before the join, so a hot key is a single row and cannot skew it.
    """
    references_df = union_all(
        read_feed(fk.feed).select(
            lit(fk.target.name).alias("target"),
            lit(fk.feed.name).alias("table_name"),
            lit(fk.column).alias("column_name"),
            col(fk.column).alias("missing_rk"),
        )
        for fk in foreign_keys
    )
    targets = {fk.target.name: fk.target for fk in foreign_keys}
    target_keys_df = union_all(
        read_feed(feed).select(
            lit(name).alias("target"), col(feed.key[0]).alias("missing_rk")
        )
        for name, feed in targets.items()
    )
    return (
        references_df.filter(all_not_null("missing_rk"))
        .groupBy("target", *COLUMN_KEY, "missing_rk")
        .agg(count("*").alias("row_count"))
        .join(target_keys_df.distinct(), ["target", "missing_rk"], "left_anti")
        .select(*COLUMN_KEY, "missing_rk", "row_count")
    )


def find_gaps_and_overlaps(typed_feeds: Sequence[FeedRows]) -> DataFrame:
    """Find versions that don't start the day after the latest end of their key's earlier versions.

    ``day_count`` is the length of the ``gap`` or ``overlap`` in days.
    """

    def select_intervals(feed: Feed, df: DataFrame) -> DataFrame:
        return df.filter(all_not_null(*feed.key)).select(
            col(feed.key[0]).cast("string").alias("key_text"),
            "valid_from",
            coalesce_end_date("valid_to").alias("valid_to"),
        )

    key_cols = ["table_name", "key_text"]
    interval_cols = ["valid_from", "valid_to"]
    intervals_df = (
        transform_and_union_feeds(typed_feeds, select_intervals)
        .distinct()
        .filter("valid_from <= valid_to")
    )
    running_max_df = with_preceding_aggregates(
        intervals_df, key_cols, interval_cols, maxima={"reach": col("valid_to")}
    )
    gap_days = datediff("valid_from", "reach") - 1
    overlap_days = datediff(least("valid_to", "reach"), "valid_from") + 1
    return running_max_df.filter(gap_days != 0).select(
        *key_cols,
        *interval_cols,
        when(gap_days > 0, "gap").otherwise("overlap").alias("problem"),
        when(gap_days > 0, gap_days).otherwise(overlap_days).alias("day_count"),
    )


def find_invalid_account_codes(
    accounts_df: DataFrame, ledger_accounts_df: DataFrame
) -> DataFrame:
    """Validate account codes and return one row per account version and ``problem``.

    An account number has 20 digits: the ledger account, then the currency code, then the rest.
    """
    # There are at most 100,000 five-digit codes, so the lookup is safe to broadcast.
    ledger_codes_df = ledger_accounts_df.select(
        col("ledger_account").alias("known_ledger")
    )
    ledger_codes_df = ledger_codes_df.filter(
        col("known_ledger").rlike(r"\A[0-9]{5}\z")
    ).distinct()
    account_number = col("account_number")
    is_well_formed = account_number.rlike(r"\A[0-9]{20}\z").eqNullSafe(True)
    checks = {
        "number_format": ~is_well_formed,
        "unknown_ledger": ledger_account().isNotNull() & isnull("known_ledger"),
        "currency_code": is_well_formed
        & ~col("currency_code").eqNullSafe(account_number.substr(6, 3)),
        "characteristic": sign().isNull(),
    }
    problems = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        accounts_df.join(
            broadcast(ledger_codes_df), ledger_account() == col("known_ledger"), "left"
        )
        .select(
            "account_rk",
            "valid_from",
            "account_number",
            explode(problems).alias("problem"),
        )
        .filter(all_not_null("problem"))
    )
