"""Build marts from a raw-layer directory. Persisted marts are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    DEALS,
    POSTINGS,
    PRODUCTS,
    RATES,
)
from ledgerload.marts import balances, deals, turnover
from ledgerload.plans import mart_layer
from ledgerload.sources.raw_tables import RawTables
from ledgerload.tables.catalog import CatalogWarehouse


def postings_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with their ledger accounts and rouble values as of the booking day."""
    tables = RawTables(spark, data_dir)
    return turnover.convert_postings_to_roubles(
        *map(tables.typed, (POSTINGS, ACCOUNTS, RATES))
    )


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total debits and credits in roubles for each booking day."""
    return turnover.compute_trial_balance(postings_in_roubles(spark, data_dir))


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly turnover for each pair of debit and credit ledger accounts."""
    return turnover.compute_ledger_correspondence(postings_in_roubles(spark, data_dir))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's movements in booking order, with a running net turnover."""
    return turnover.build_account_statement(RawTables(spark, data_dir).typed(POSTINGS))


def account_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily account turnover mart, partitioned by day."""
    return _build_mart(mart_layer.ACCOUNT_TURNOVER, spark, data_dir)


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of closing balances per account and booking day, partitioned by day."""
    return _build_mart(mart_layer.ACCOUNT_BALANCE, spark, data_dir)


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes between reported balances that do not match the postings."""
    tables = RawTables(spark, data_dir)
    return balances.reconcile_balances(
        *map(tables.typed, (BALANCES, POSTINGS, ACCOUNTS))
    )


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets, liabilities and net position per currency and reporting day."""
    tables = RawTables(spark, data_dir)
    return balances.compute_currency_position(
        *map(tables.typed, (BALANCES, ACCOUNTS, CURRENCIES, RATES))
    )


def deal_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal count, client count and outstanding amount per product and month end."""
    return deals.compute_deal_portfolio(
        *map(RawTables(spark, data_dir).typed, (DEALS, PRODUCTS))
    )


def deal_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of product terms effective during each period of a deal."""
    return _build_mart(mart_layer.DEAL_PRODUCTS, spark, data_dir)


def merge_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the cleaned account history, quarantining invalid versions."""
    return _build_mart(mart_layer.ACCOUNT_HISTORY, spark, data_dir)


def _build_mart(mart: mart_layer.Mart, spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.build(RawTables(spark, data_dir).typed, CatalogWarehouse.scratch(spark))
