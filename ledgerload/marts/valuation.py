"""Accounting logic shared by all marts: posting sides, reported balances and rouble conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, substring, when

from ledgerload.feeds import ACCOUNTS, BALANCES, RATES
from ledgerload.functions.kinds import RATE
from ledgerload.functions.money import convert
from ledgerload.operators.frames import all_not_null
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.versions import VersionLookup

ROUBLE_CODE = "810"
# Characteristics are Cyrillic letters. Debits increase asset and decrease liability balances.
ASSET = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY = "\N{CYRILLIC CAPITAL LETTER PE}"


def ledger_account(account_number: str = "account_number") -> Column:
    """Return the first five characters of an account number if they are digits, otherwise null."""
    number = col(account_number)
    return when(number.rlike(r"\A[0-9]{5}"), substring(number, 1, 5))


def sign(characteristic: str = "characteristic") -> Column:
    """Return +1 for an asset account, -1 for a liability account, otherwise null."""
    account_type = col(characteristic)
    return when(account_type == ASSET, 1).when(account_type == LIABILITY, -1)


def sides(postings: DataFrame) -> DataFrame:
    """Unpivot each posting into a debit row and a credit row.

    Each row has ``is_debit``, ``account_rk``, ``other_account_rk`` and ``amount``. ``movement`` is
    the amount for a debit and the negated amount for a credit.
    """
    unpivoted = postings.selectExpr(
        "posting_rk",
        "oper_date",
        "entered_at",
        """stack(2,
            true, debit_account_rk, credit_account_rk, debit_amount,
            false, credit_account_rk, debit_account_rk, credit_amount
        ) AS (is_debit, account_rk, other_account_rk, amount)""",
    )
    return unpivoted.withColumn("movement", expr("IF(is_debit, amount, -amount)"))


def get_latest_reported_balances(balances: DataFrame) -> DataFrame:
    """Return the most recently entered ``balance_out`` for each account and day."""
    valid_balances = balances.select(*BALANCES.columns).filter(
        all_not_null(*BALANCES.key, "balance_out")
    )
    return get_top_row_per_key(valid_balances, BALANCES.key, ["entered_at"]).select(
        *BALANCES.key, "balance_out"
    )


def build_account_lookup(accounts: DataFrame, lookup_keys: DataFrame) -> VersionLookup:
    """Build an as-of lookup for ``ledger_account``, ``sign``, ``currency_rk`` and ``is_rouble``."""
    # Versions that differ only in columns after currency_code yield the same attributes.
    versions = accounts.select(*ACCOUNTS.without("client_rk", "holder_name").columns)
    attributes = [
        ledger_account().alias("ledger_account"),
        sign().alias("sign"),
        "currency_rk",
        col("currency_code").eqNullSafe(ROUBLE_CODE).alias("is_rouble"),
    ]
    return VersionLookup(versions, lookup_keys, attributes)


class Valuation:
    """As-of account and exchange rate lookups for the accounts and dates in ``lookup_keys``."""

    def __init__(self, accounts: DataFrame, rates: DataFrame, lookup_keys: DataFrame):
        self.accounts = build_account_lookup(accounts, lookup_keys)
        self._rates = VersionLookup(
            rates.select(*RATES.columns),
            self.accounts.months_of("currency_rk"),
            ["rate"],
        )

    def attach(
        self, facts: DataFrame, account_column: str, date_column: str, prefix: str = ""
    ) -> DataFrame:
        """Add the :func:`build_account_lookup` attributes and the ``rate``, which is 1 for roubles.

        Values are null if no version or rate is effective on the date; expired ones are never used.
        """
        return self.attach_rate(
            self.accounts.attach(facts, account_column, date_column, prefix),
            date_column,
            prefix,
        )

    def attach_rate(
        self, enriched_facts: DataFrame, date_column: str, prefix: str = ""
    ) -> DataFrame:
        """Add the ``rate`` to facts that already have their account attributes."""
        priced_facts = self._rates.attach(
            enriched_facts, f"{prefix}currency_rk", date_column, prefix
        )
        rouble_rate = when(col(f"{prefix}is_rouble"), lit(1).cast(RATE.data_type))
        return priced_facts.withColumn(
            f"{prefix}rate", rouble_rate.otherwise(col(f"{prefix}rate"))
        )


def convert_to_roubles(
    facts: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    date_column: str,
    amount_column: str,
) -> DataFrame:
    """Apply :meth:`Valuation.attach` on ``account_rk`` and add the converted amount as ``roubles``."""
    valuation = Valuation(accounts, rates, facts.select("account_rk", date_column))
    priced_facts = valuation.attach(facts, "account_rk", date_column)
    return priced_facts.withColumn("roubles", convert(col(amount_column), col("rate")))
