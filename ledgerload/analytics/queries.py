"""Analytics queries over a raw-layer folder. Any tables they write go to a scratch warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerload.analytics import anomalies, deal_types, estimates, links
from ledgerload.feeds import ACCOUNTS, DEALS, POSTINGS
from ledgerload.marts.storage import overwrite_table
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse

logger = logging.getLogger(__name__)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings, accounts and account pairs per month."""
    return estimates.estimate_distinct_counts(
        RawTables(spark, data_dir).typed(POSTINGS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and currency to reveal misplaced decimal points."""
    return estimates.amount_quantiles(
        *map(RawTables(spark, data_dir).typed, (POSTINGS, ACCOUNTS))
    )


def frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of the debit or credit entries."""
    return estimates.frequent_accounts(RawTables(spark, data_dir).typed(POSTINGS))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five postings per booking day."""
    return estimates.audit_sample(RawTables(spark, data_dir).typed(POSTINGS))


def deal_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each deal back through its renewals to the original deal."""
    return links.trace_renewal_chains(RawTables(spark, data_dir).typed(DEALS))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked directly or indirectly by regular payments."""
    return links.find_account_groups(RawTables(spark, data_dir).typed(POSTINGS))


def fill_deal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's type, and save the imputed types and the held-out accuracy."""
    predictions = deal_types.predict_deal_types(RawTables(spark, data_dir).typed(DEALS))
    table = CatalogWarehouse.scratch(spark).table("rd.filled_deal_types")
    unlabelled = predictions.filter("subset = 'unlabelled'")
    overwrite_table(unlabelled.select("deal_rk", "predicted_type"), table)
    accuracy = overwrite_table(
        deal_types.held_out_accuracy(predictions), table.companion("accuracy")
    )
    logger.info("deal types: %s test deals, accuracy %s", *accuracy.first())
    return predictions


def unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postings that are anomalous for their account by descending anomaly score."""
    tables = RawTables(spark, data_dir)
    scored = anomalies.score_postings(tables.typed(POSTINGS), tables.typed(ACCOUNTS))
    return anomalies.rank_anomalies(scored)
