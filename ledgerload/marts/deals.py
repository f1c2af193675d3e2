"""Marts that join deals to their products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    last_day,
    least,
)

from ledgerload.feeds import DEALS, PRODUCTS, Feed
from ledgerload.functions.dates import coalesce_end_date
from ledgerload.functions.money import sum_or_zero
from ledgerload.operators.frames import all_not_null, broadcast_if_small
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.versions import VersionLookup
from ledgerload.scratch import materialize

# Prune columns after the last one a mart outputs: as tie-breakers they cannot affect the result.
_DEAL_OUTPUT_FEED = DEALS.without("prior_deal_rk", "sent_on")
_PRODUCT_OUTPUT_FEED = PRODUCTS.without("terms")


def compute_deal_portfolio(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the deal count, client count and outstanding amount per product and month end.

    Only months in which an extract was sent are included. Each deal is counted once per month end,
    using the version effective on that date.
    """
    # At most one value per calendar month.
    month_ends = deals.agg(collect_set(last_day("sent_on"))).scalar()
    active_month_ends = F.filter(
        "month_ends",
        lambda day: day.between(col("valid_from"), coalesce_end_date("valid_to")),
    )
    candidates = (
        deals.filter(all_not_null(*DEALS.key))
        .withColumn("month_ends", month_ends)
        .select(
            explode(active_month_ends).alias("month_end"), *_DEAL_OUTPUT_FEED.columns
        )
    )
    portfolio = materialize(
        get_top_row_per_key(candidates, ["month_end", "deal_rk"])
        .filter(all_not_null("product_rk"))
        .groupBy("month_end", "product_rk")
        .agg(
            count("*").alias("deals"),
            count_distinct("client_rk").alias("clients"),
            sum_or_zero("deal_sum").alias("deal_sum"),
        )
    )
    product_lookup = VersionLookup(
        products.select(*_PRODUCT_OUTPUT_FEED.columns),
        portfolio.select("product_rk", "month_end"),
        ["product_name"],
    )
    return product_lookup.attach(portfolio, "product_rk", "month_end").select(
        "month_end", "product_rk", "product_name", "deals", "clients", "deal_sum"
    )


def deal_product_history(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per date range in which a deal version overlaps a version of its product.

    Deals are skewed toward a few products, so products are broadcast when small enough.
    """
    deal_versions = _deduplicate_versions(deals, _DEAL_OUTPUT_FEED, "deal")
    product_versions = materialize(
        _deduplicate_versions(products, _PRODUCT_OUTPUT_FEED, "product")
    )
    return (
        deal_versions.join(broadcast_if_small(product_versions), "product_rk")
        .select(
            "deal_rk",
            "deal_from",
            "product_from",
            "product_rk",
            greatest("deal_from", "product_from").alias("from_date"),
            least("deal_to", "product_to").alias("to_date"),
            "deal_sum",
            "product_name",
            "interest_rate",
        )
        .filter(col("from_date") <= col("to_date"))
    )


def _deduplicate_versions(versions: DataFrame, feed: Feed, prefix: str) -> DataFrame:
    keyed_versions = versions.select(*feed.columns).filter(all_not_null(*feed.key))
    return get_top_row_per_key(keyed_versions, feed.key).withColumns(
        {
            f"{prefix}_from": col("valid_from"),
            f"{prefix}_to": coalesce_end_date("valid_to"),
        }
    )
