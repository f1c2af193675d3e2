"""Detect and rank postings that are likely data entry or load errors.

Each posting is compared with a leave-one-out profile of its debit account, so an extreme outlier
cannot mask itself by skewing the baseline. Each signal is a *surprise* score: roughly the negative
log-likelihood of the value. The anomaly score is their sum.

Profiles consist of sums and counts built with partial aggregation, so a hot account reduces to one
row. Postings are shuffled three times regardless of data size: to deduplicate, to count account
pairs, and to join the debit account's profile and versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    hour,
    isnull,
    lit,
    log,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from ledgerload.feeds import POSTINGS
from ledgerload.functions.dates import month_start
from ledgerload.marts.valuation import build_account_lookup, sides
from ledgerload.operators.frames import all_not_null, with_columns_no_pushdown
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.operators.versions import VersionLookup, version_as_of
from ledgerload.scratch import materialize

MIN_SCORE = 8.0
# Surprise score for a condition that never occurs in a correct ledger.
RULE_VIOLATION_SCORE = 10.0
# Each account's log-amount variance is shrunk toward this prior, weighted as this many postings,
# so that a short or uniform history does not make every change look extreme.
PRIOR_VARIANCE = 1.0
PRIOR_POSTINGS = 4

_ACCOUNT = "debit_account_rk"
_PARTNER = "credit_account_rk"
_NUM_TIMING_BUCKETS = 6
_OUTPUT_COLUMNS = list(POSTINGS.without("purpose").columns)


def score_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each distinct posting with its per-signal surprise scores and total ``score``.

    - ``amount``: zero, or far from the account's ``usual_amount``, e.g. a misplaced decimal point.
    - ``partner``: the credit account is rare compared with the account's other counterparties.
    - ``timing``: entered with an unusual delay or at an unusual time of day.
    - ``sides``: debit and credit amounts differ although both accounts have the same currency.
    - ``day``: the booking date is missing or invalid.
    - ``account``: either account is missing, unknown or not open on the booking date.
    """
    lookup = build_account_lookup(
        accounts, sides(postings).select("account_rk", "oper_date")
    )
    prepared = materialize(_prepare_postings(postings, lookup))
    enriched = _with_profile(prepared, lookup).withColumns(
        _amount_score_columns() | _rarity_score_columns()
    )

    same_currency = col("debit_version.currency_rk") == col("credit_currency_rk")
    amount_mismatch = same_currency & (col("debit_amount") != col("credit_amount"))
    both_open = all_not_null("debit_version", "credit_is_rouble")
    not_open = all_not_null("oper_date") & ~both_open
    signals = {
        "amount": when(col("debit_amount") == 0, RULE_VIOLATION_SCORE).otherwise(
            col("odd_amount")
        ),
        "partner": col("odd_partner"),
        "timing": col("odd_timing"),
        "sides": when(amount_mismatch, RULE_VIOLATION_SCORE),
        "day": when(isnull("oper_date"), RULE_VIOLATION_SCORE),
        "account": when(
            ~all_not_null(_ACCOUNT, _PARTNER) | not_open, RULE_VIOLATION_SCORE
        ),
    }
    score_columns = {
        f"{name}_surprise": _round_score(zeroifnull(v)) for name, v in signals.items()
    }
    max_score = greatest(*score_columns)
    reasons = [when(col(f"{name}_surprise") == max_score, name) for name in signals]
    return with_columns_no_pushdown(enriched, **score_columns).select(
        *_OUTPUT_COLUMNS,
        _round_score(sum(map(col, score_columns))).alias("score"),
        coalesce(*reasons).alias("main_reason"),
        _round_score(col("usual_amount")).alias("usual_amount"),
        *score_columns,
    )


def rank_anomalies(scored: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return postings scoring at least ``min_score``, with ``rank`` 1 for the highest score."""
    anomalies = materialize(scored.filter(col("score") >= min_score))
    with_sort_key = anomalies.withColumn("minus_score", -col("score"))
    ranked = with_preceding_aggregates(
        with_sort_key, [], ["minus_score", *_OUTPUT_COLUMNS], sums={"odder": lit(1)}
    )
    return ranked.select((col("odder") + 1).alias("rank"), *scored.columns)


def _round_score(value: Column) -> Column:
    """Round to three decimal places to hide floating-point noise from summation order."""
    return rint(value * 1000) / 1000


def _log_amount() -> Column:
    return log(F.abs("debit_amount"))


def _timing_bucket() -> Column:
    """Return an index below ``_NUM_TIMING_BUCKETS``: early, on-time or late entry, day or night."""
    lag_days = datediff(col("entered_at").cast("date"), "oper_date")
    delay_bucket = when(lag_days < 0, 0).when(lag_days <= 3, 1).when(lag_days > 3, 2)
    return 2 * delay_bucket + when(hour("entered_at").between(7, 20), 0).otherwise(1)


def _leave_one_out_log_count(count: Column) -> Column:
    """Return the log count excluding this posting, with a 0.5 pseudocount for unseen values."""
    return log(count - 0.5)


def _prepare_postings(postings: DataFrame, lookup: VersionLookup) -> DataFrame:
    """Deduplicate postings and add their ``month`` and credit account version."""
    enriched = lookup.attach(
        postings.select(*_OUTPUT_COLUMNS), _PARTNER, "oper_date", "credit_"
    )
    # Including the month lets distinct() reuse the partitioning from a shuffled lookup.
    month = month_start("oper_date").alias("month")
    return enriched.select(
        *_OUTPUT_COLUMNS, month, "credit_currency_rk", "credit_is_rouble"
    ).distinct()


def _build_account_profiles(postings: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Compute per-account log-amount sums, timing counts and mean timing and partner log counts."""
    log_amount = _log_amount()
    pair_count = col("pair_count")
    timing_counts = [
        count_if(_timing_bucket() == bucket) for bucket in range(_NUM_TIMING_BUCKETS)
    ]
    timing_log_sum = sum(
        zeroifnull(count * _leave_one_out_log_count(count)) for count in timing_counts
    )
    account_stats = postings.groupBy(_ACCOUNT).agg(
        F.count(log_amount).alias("sizes"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
        array(*timing_counts).alias("timings"),
        try_divide(timing_log_sum, sum(timing_counts)).alias("typical_timing"),
    )
    partner_stats = pair_counts.groupBy(_ACCOUNT).agg(
        (
            F.sum(pair_count * _leave_one_out_log_count(pair_count)) / F.sum(pair_count)
        ).alias("typical_partner")
    )
    return account_stats.join(partner_stats.hint("merge"), _ACCOUNT, "left")


def _with_profile(postings: DataFrame, lookup: VersionLookup) -> DataFrame:
    """Add the debit account's profile, ``debit_version`` and ``pair_count`` (null unless > 1)."""
    pair_keys = [_ACCOUNT, _PARTNER]
    pair_counts = materialize(
        postings.filter(all_not_null(*pair_keys))
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("pair_count"))
    )
    # All these tables grow with the postings, so none of them is broadcast.
    versions = lookup.listed(_ACCOUNT, "month", "currency_rk")
    profiles = (
        postings.select(_ACCOUNT, "month")
        .distinct()
        .join(versions.hint("merge"), [_ACCOUNT, "month"], "left")
        .join(_build_account_profiles(postings, pair_counts).hint("merge"), _ACCOUNT)
        .withColumnsRenamed({_ACCOUNT: "known_account", "month": "known_month"})
    )
    same_month = col("month").eqNullSafe(col("known_month"))
    return (
        postings.join(
            pair_counts.filter("pair_count > 1").hint("merge"), pair_keys, "left"
        )
        .join(
            profiles.hint("merge"),
            (col(_ACCOUNT) == col("known_account")) & same_month,
            "left",
        )
        .withColumn("debit_version", version_as_of("oper_date"))
    )


def _amount_score_columns() -> dict[str, Column]:
    """Return the account's leave-one-out ``usual_amount`` and the posting's amount score."""
    log_amount = _log_amount()
    num_others = col("sizes") - 1
    mean = try_divide(col("size_sum") - log_amount, num_others)
    sum_sq_deviations = (
        col("size_squares") - log_amount * log_amount - num_others * mean * mean
    )
    variance = (sum_sq_deviations + PRIOR_POSTINGS * PRIOR_VARIANCE) / (
        num_others + PRIOR_POSTINGS
    )
    # Inflate the variance to account for uncertainty in the mean of a small sample.
    predictive_variance = variance * (1 + try_divide(lit(1), num_others))
    return {
        "usual_amount": exp(mean),
        "odd_amount": (log_amount - mean) ** 2 / (2 * predictive_variance),
    }


def _rarity_score_columns() -> dict[str, Column]:
    """Score the rarity of a posting's partner and timing relative to its account's baseline."""
    counts = {
        "partner": when(all_not_null(_PARTNER), coalesce("pair_count", lit(1))),
        "timing": get("timings", _timing_bucket()),
    }
    return {
        f"odd_{signal}": greatest(
            col(f"typical_{signal}") - _leave_one_out_log_count(count), lit(0.0)
        )
        for signal, count in counts.items()
    }
