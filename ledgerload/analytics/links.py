"""Graph analysis of deal renewal chains and accounts linked by payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    least,
    when,
)

from ledgerload.operators.frames import all_not_null, aggregate_for_skew_join
from ledgerload.operators.graph import connected_components, find_roots
from ledgerload.scratch import materialize

MIN_LINK_DAYS = 3
MAX_LINKS = 20


def trace_renewal_chains(deals: DataFrame) -> DataFrame:
    """Trace each deal's renewal chain back to its root deal, with no depth limit.

    ``status`` is ``complete`` if the root has no prior deal, ``broken`` if its prior deal does not
    exist, and ``loop`` if a cycle leaves the chain without a root. For a deal with several rows,
    the maximum ``prior_deal_rk`` is used.
    """
    prior_deals = materialize(
        deals.filter(all_not_null("deal_rk"))
        .groupBy(col("deal_rk").alias("node"))
        .agg(F.max("prior_deal_rk").alias("prior"))
    )
    existing_deals = prior_deals.select(col("node").alias("parent"))
    renewals = prior_deals.filter(all_not_null("prior")).join(
        existing_deals, expr("prior = parent"), "left"
    )
    originals = prior_deals.filter(isnull("prior"))
    deal_roots = find_roots(renewals.unionByName(originals, allowMissingColumns=True))

    orphans = renewals.filter(isnull("parent")).select(
        col("node").alias("root"), "prior"
    )
    status = (
        when(isnull("root"), "loop")
        .when(isnull("prior"), "complete")
        .otherwise("broken")
    )
    return deal_roots.join(orphans, "root", "left").select(
        col("node").alias("deal_rk"),
        status.alias("status"),
        col("root").alias("root_deal_rk"),
        col("steps").alias("renewals"),
    )


def find_account_groups(
    postings: DataFrame, min_days: int = MIN_LINK_DAYS, max_links: int = MAX_LINKS
) -> DataFrame:
    """Find connected components of the payment graph, each labelled by its lowest account key.

    Two accounts share an edge if they have payments between them on at least ``min_days`` days. An
    account with more than ``max_links`` edges is treated as a clearing account. It would connect
    unrelated accounts, so it is excluded along with its edges.
    """
    account_columns = ["debit_account_rk", "credit_account_rk"]
    edges = materialize(
        postings.filter(col(account_columns[0]) != col(account_columns[1]))
        .groupBy(
            least(*account_columns).alias("a"), greatest(*account_columns).alias("b")
        )
        .agg(count_distinct("oper_date").alias("days"))
        .filter(col("days") >= min_days)
    )
    hubs = materialize(
        edges.select(explode(array("a", "b")).alias("hub"))
        .groupBy("hub")
        .count()
        .filter(col("count") > max_links)
    )
    for endpoint in ("a", "b"):
        edges = edges.join(hubs, col(endpoint) == col("hub"), "left_anti")
    members = connected_components(edges).toDF("account_rk", "group_rk")
    group_sizes = aggregate_for_skew_join(
        members, "group_rk", count("*").alias("group_size")
    )
    return members.join(group_sizes, "group_rk").select(
        "account_rk", "group_rk", "group_size"
    )
