"""Low-cost checks for loads that are too large to compare row by row.

Sketches are built per task and then merged, so shuffle size does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    sha2,
    substring,
    when,
    zeroifnull,
)

from ledgerload.functions.dates import month_start
from ledgerload.marts.valuation import build_account_lookup
from ledgerload.operators.frames import all_not_null, broadcast_if_small, union_all
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.scratch import materialize

# 2^14 buckets give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTS = (1, 25, 50, 75, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
FREQUENT_ONE_IN = 100
SAMPLE_PER_DAY = 5


def estimate_distinct_counts(postings: DataFrame) -> DataFrame:
    """Estimate distinct postings, accounts and account pairs per month and overall (``all``)."""

    def hll_sketch(column: Column | str) -> Column:
        return hll_sketch_agg(column, SKETCH_BITS)

    debit = col("debit_account_rk")
    credit = col("credit_account_rk")
    sketches = {
        "postings": hll_sketch("posting_rk"),
        "accounts": hll_union(hll_sketch(debit), hll_sketch(credit)),
        "account_pairs": hll_sketch(
            concat(debit.cast("string"), lit(">"), credit.cast("string"))
        ),
    }
    monthly_sketches = materialize(
        postings.filter(all_not_null("oper_date"))
        .groupBy(month_start("oper_date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[agg.alias(name) for name, agg in sketches.items()],
        )
    )
    period_name = substring(col("month").cast("string"), 1, 7)
    monthly = monthly_sketches.select(
        period_name.alias("period_name"), "row_count", *sketches
    )
    overall = monthly_sketches.agg(
        lit("all").alias("period_name"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in sketches],
    )
    return monthly.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in sketches}
    )


def amount_quantiles(
    postings: DataFrame, accounts: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of the debit amounts per month and currency.

    The sketch uses doubles, which lose precision on amounts with many digits. A second pass maps
    each estimate back to an actual amount, chosen by rank among those that round to that double.
    """
    group_keys = ["month_start", "currency_rk"]
    lookup = build_account_lookup(
        accounts, postings.select("debit_account_rk", "oper_date")
    )
    amounts = materialize(
        lookup.attach(postings, "debit_account_rk", "oper_date")
        .select(
            month_start("oper_date").alias("month_start"), "currency_rk", "debit_amount"
        )
        .dropna()
    )
    amount_double = col("debit_amount").cast("double")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = materialize(
        amounts.groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(amount_double, fractions, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
            lit(list(percentiles)).alias("pct"),
        )
        .select(*group_keys, "row_count", inline(arrays_zip("pct", "estimate")))
    )

    quantile_keys = [*group_keys, "pct", "row_count"]
    candidate = when(amount_double == col("estimate"), col("debit_amount"))
    # Amounts below the estimate collapse into one row with a null candidate, which sorts first.
    candidate_counts = (
        amounts.join(broadcast_if_small(estimates), group_keys)
        .filter(amount_double <= col("estimate"))
        .groupBy(*quantile_keys, candidate.alias("candidate"))
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy(*quantile_keys).orderBy("candidate"))
    eligible_candidate = when(
        col("rank") * 100 >= col("row_count") * col("pct"), col("candidate")
    )
    return (
        candidate_counts.withColumn("rank", rank)
        .groupBy(*quantile_keys)
        .agg(coalesce(F.min(eligible_candidate), F.max("candidate")).alias("amount"))
    )


def frequent_accounts(
    postings: DataFrame, inverse_support: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return counts for accounts with at least ``1 / inverse_support`` of the debits or credits.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. Only those are then counted, so the other accounts are never shuffled.
    """

    def match_candidates(side: str) -> DataFrame:
        ids = postings.select(col(f"{side}_account_rk").alias("account_rk")).dropna()
        sketch = ids.freqItems(["account_rk"], 1 / (2 * inverse_support))
        candidates = sketch.select(explode("account_rk_freqItems").alias("candidate"))
        return ids.join(
            broadcast(candidates), expr("account_rk = candidate"), "left"
        ).select(lit(side).alias("side"), col("candidate").alias("account_rk"))

    # Each window partition holds one side's candidates plus one null-account row for all others.
    return (
        union_all(map(match_candidates, ("debit", "credit")))
        .groupBy("side", "account_rk")
        .agg(count("*").alias("estimate"))
        .withColumn("rows", F.sum("estimate").over(Window.partitionBy("side")))
        .filter(
            all_not_null("account_rk")
            & (col("estimate") * inverse_support >= col("rows"))
        )
        .drop("rows")
    )


def audit_sample(postings: DataFrame, rows_per_day: int = SAMPLE_PER_DAY) -> DataFrame:
    """Return a deterministic sample of postings per booking day for checking against the source.

    Postings are ordered by a hash of their id. Each task keeps only its local top rows before the
    final ranking, and the full rows are joined back only for the sampled keys.
    """
    keys = ["oper_date", "posting_rk"]
    id_hash = sha2(concat(lit("audit:"), col("posting_rk").cast("string")), 256)
    sampled_keys = materialize(
        postings.select(*keys)
        .dropna()
        .distinct()
        .withColumn(
            "draw_no",
            row_number().over(Window.partitionBy("oper_date").orderBy(id_hash)),
        )
        .filter(col("draw_no") <= rows_per_day)
    )
    sampled_postings = postings.join(broadcast_if_small(sampled_keys), keys).select(
        "draw_no", *postings.columns
    )
    return get_top_row_per_key(sampled_postings, ["draw_no", *keys])
