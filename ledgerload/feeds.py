"""Feed definitions: the CSV dialect, columns and business key of each office extract.

A *feed* is a type of delimited extract. *Raw* rows hold the text as delivered, and *typed* rows
hold parsed values, with null for blank or invalid text. Jobs take feeds as arguments, so the ones
declared here are defaults; use :meth:`Feed.from_schema` to define a feed for any other table.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StringType, StructField, StructType

from ledgerload.functions.charsets import UTF8
from ledgerload.functions.kinds import (
    AMOUNT,
    DATE,
    ID,
    RATE,
    TEXT,
    TIME,
    Kind,
    date_kind,
    column_type_for,
)


@dataclass(frozen=True)
class Dialect:
    """A file's field separator and encoding (UTF-8 or a single-byte code page)."""

    separator: str = ","
    encoding: str = UTF8

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in '"\r\n'
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields")
        object.__setattr__(self, "encoding", codecs.lookup(self.encoding).name)


@dataclass(frozen=True)
class Feed:
    """A named extract with its columns in table order.

    A feed without columns is *undeclared*: the load derives them from the files and target table.
    """

    name: str
    dialect: Dialect
    columns: Mapping[str, Kind] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @classmethod
    def from_schema(
        cls,
        name: str,
        dialect: Dialect,
        schema: StructType,
        date_formats: Mapping[str, str] | None = None,
    ) -> Feed:
        """Build a feed from a table schema. Dates are ISO unless overridden in ``date_formats``."""
        date_types = {
            column: date_kind(fmt) for column, fmt in (date_formats or {}).items()
        }
        columns = {
            column.name: column_type_for(column.dataType) for column in schema
        } | date_types
        return cls(name, dialect, columns).stored_as(schema)

    @property
    def schema(self) -> StructType:
        """The schema of typed rows."""
        return StructType(
            [
                StructField(name, col_type.data_type)
                for name, col_type in self.columns.items()
            ]
        )

    @property
    def raw_schema(self) -> StructType:
        """The schema of stored raw rows: IDs are numeric and all other columns are strings."""
        return StructType(
            [
                StructField(
                    name, col_type.data_type if col_type == ID else StringType()
                )
                for name, col_type in self.columns.items()
            ]
        )

    def stored_as(self, schema: StructType) -> Feed:
        """Return a copy of this feed that uses the column types of the target ``schema``."""
        target_types = {column.name.lower(): column.dataType for column in schema}
        columns = {
            name: col_type.stored_as(target_types.get(name.lower(), col_type.data_type))
            for name, col_type in self.columns.items()
        }
        return replace(self, columns=columns)

    def without(self, *names: str) -> Feed:
        """Return a copy of this feed without the given columns."""
        columns = {
            name: col_type
            for name, col_type in self.columns.items()
            if name not in names
        }
        return replace(self, columns=columns)


SEMICOLON_UTF8 = Dialect(";", UTF8)
SEMICOLON_CP1252 = Dialect(";", "cp1252")
COMMA_UTF8 = Dialect(",", UTF8)
COMMA_CP1251 = Dialect(",", "cp1251")

POSTINGS = Feed(
    "ft_posting_f",
    SEMICOLON_UTF8,
    {
        "posting_rk": ID,
        "oper_date": date_kind("dd-MM-yyyy"),
        "debit_account_rk": ID,
        "credit_account_rk": ID,
        "debit_amount": AMOUNT,
        "credit_amount": AMOUNT,
        "entered_at": TIME,
        "purpose": TEXT,
    },
    key=("posting_rk",),
)

BALANCES = Feed(
    "ft_balance_f",
    SEMICOLON_UTF8,
    {
        "account_rk": ID,
        "on_date": date_kind("dd.MM.yyyy"),
        "currency_rk": ID,
        "balance_out": AMOUNT,
        "entered_at": TIME,
    },
    key=("account_rk", "on_date"),
)

ACCOUNTS = Feed(
    "md_account_d",
    SEMICOLON_UTF8,
    {
        "account_rk": ID,
        "valid_from": DATE,
        "valid_to": DATE,
        "account_number": TEXT,
        "characteristic": TEXT,
        "currency_rk": ID,
        "currency_code": TEXT,
        "client_rk": ID,
        "holder_name": TEXT,
    },
    key=("account_rk", "valid_from"),
)

CURRENCIES = Feed(
    "md_currency_d",
    SEMICOLON_CP1252,
    {
        "currency_rk": ID,
        "valid_from": DATE,
        "valid_to": DATE,
        "currency_code": TEXT,
        "letter_code": TEXT,
        "currency_name": TEXT,
    },
    key=("currency_rk", "valid_from"),
)

RATES = Feed(
    "md_exchange_rate_d",
    SEMICOLON_UTF8,
    {"currency_rk": ID, "valid_from": DATE, "valid_to": DATE, "rate": RATE},
    key=("currency_rk", "valid_from"),
)

LEDGER_ACCOUNTS = Feed(
    "md_ledger_account_s",
    SEMICOLON_UTF8,
    {
        "ledger_account": TEXT,
        "valid_from": DATE,
        "valid_to": DATE,
        "chapter": TEXT,
        "section_code": TEXT,
        "characteristic": TEXT,
        "ledger_name": TEXT,
    },
    key=("ledger_account", "valid_from"),
)

DEALS = Feed(
    "rd_deal_info",
    COMMA_CP1251,
    {
        "deal_rk": ID,
        "valid_from": DATE,
        "valid_to": DATE,
        "deal_num": TEXT,
        "deal_name": TEXT,
        "deal_type": TEXT,
        "deal_sum": AMOUNT,
        "client_rk": ID,
        "account_rk": ID,
        "product_rk": ID,
        "prior_deal_rk": ID,
        "sent_on": DATE,
    },
    key=("deal_rk", "valid_from"),
)

PRODUCTS = Feed(
    "rd_product",
    COMMA_CP1251,
    {
        "product_rk": ID,
        "valid_from": DATE,
        "valid_to": DATE,
        "product_name": TEXT,
        "interest_rate": RATE,
        "terms": TEXT,
    },
    key=("product_rk", "valid_from"),
)

# Form 101 is the turnover sheet: opening balance, debit and credit turnover and closing balance,
# each for rouble accounts, other accounts and their total. Each amount has a matching r_* column.
FORM_GROUPS = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_PARTS = ("rub", "val", "total")
FORM_AMOUNTS = tuple(
    f"{prefix}{group}_{part}"
    for group in FORM_GROUPS
    for part in FORM_PARTS
    for prefix in ("", "r_")
)

RETURNED_FORM = Feed(
    "f101_returned",
    COMMA_UTF8,
    {
        "from_date": DATE,
        "to_date": DATE,
        "chapter": TEXT,
        "ledger_account": TEXT,
        "characteristic": TEXT,
        **dict.fromkeys(FORM_AMOUNTS, AMOUNT),
    },
    key=("from_date", "to_date", "ledger_account"),
)

DETAIL_FEEDS = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER_ACCOUNTS)
ALL_FEEDS = (*DETAIL_FEEDS, DEALS, PRODUCTS, RETURNED_FORM)
VERSIONED_FEEDS = tuple(feed for feed in ALL_FEEDS if "valid_from" in feed.columns)
