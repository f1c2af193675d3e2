"""Queries that apply the column operators to a raw-layer directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerload.feeds import ACCOUNTS, BALANCES, POSTINGS
from ledgerload.functions.dates import parse_timestamp
from ledgerload.operators.frames import get_string_columns
from ledgerload.operators.inference import normalize_dates
from ledgerload.sources.raw_tables import RawTables


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the accounts' string columns, which are the candidates for date detection."""
    accounts_df = RawTables(spark, data_dir).raw(ACCOUNTS)
    return accounts_df.select(*get_string_columns(accounts_df))


def parse_timestamp_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's booking date and entry time, both raw and parsed (null if invalid)."""
    postings_df = RawTables(spark, data_dir).raw(POSTINGS)
    return postings_df.select(
        "posting_rk",
        "oper_date",
        parse_timestamp("oper_date", "dd-MM-yyyy").alias("oper_time"),
        "entered_at",
        parse_timestamp("entered_at", "yyyy-MM-dd HH:mm:ss").alias("entered_time"),
    )


def normalize_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances with detected date columns reformatted as ISO strings."""
    balances_df = RawTables(spark, data_dir).raw(BALANCES)
    string_casts = {
        name: col(name).cast("string") for name in get_string_columns(balances_df)
    }
    return normalize_dates(balances_df).withColumns(string_casts)
