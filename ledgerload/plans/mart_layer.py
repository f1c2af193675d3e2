"""Rebuild the data mart tables (``dm``) from the loaded layers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgerload.feeds import ACCOUNTS, BALANCES, DEALS, POSTINGS, PRODUCTS, RATES, Feed
from ledgerload.marts import balances, deals, history, turnover
from ledgerload.marts.storage import overwrite_day_partitions, overwrite_table
from ledgerload.plans.attempts import run_steps_with_retries
from ledgerload.plans.detail_layer import detail_table
from ledgerload.plans.rd_layer import DEAL_TABLE, PRODUCT_TABLE
from ledgerload.scratch import staged
from ledgerload.tables.base import derive_batch_label
from ledgerload.tables.catalog import CatalogWarehouse

_RD_TABLES = {DEALS.name: DEAL_TABLE, PRODUCTS.name: PRODUCT_TABLE}


@dataclass(frozen=True)
class Mart:
    """A mart table that ``compute`` derives from the typed rows of ``feeds``.

    If ``day`` names a partition column, ``compute`` also takes the start date as ``since``.
    ``unusable`` returns the rows to write to the rejects table. ``grouped`` is passed to
    :func:`overwrite_day_partitions`.
    """

    table: str
    feeds: Sequence[Feed]
    compute: Callable[..., DataFrame]
    day: str | None = None
    unusable: Callable[..., DataFrame] | None = None
    grouped: bool = False

    def build(
        self,
        read_feed: Callable[[Feed], DataFrame],
        warehouse: CatalogWarehouse,
        since: date | None = None,
    ) -> DataFrame:
        """Write the mart and return its table's rows. Partitions before ``since`` are unchanged."""
        table = warehouse.table(self.table)
        input_dfs = [read_feed(feed) for feed in self.feeds]
        if self.unusable:
            with staged(self.unusable(*input_dfs)) as rejects_df:
                table.rejects.append_batch(rejects_df, derive_batch_label(rejects_df))
        if self.day is None:
            return overwrite_table(self.compute(*input_dfs), table)
        mart_df = self.compute(*input_dfs, since=since)
        return overwrite_day_partitions(mart_df, table, self.day, grouped=self.grouped)


ACCOUNT_TURNOVER = Mart(
    "dm.account_turnover",
    (POSTINGS, ACCOUNTS, RATES),
    turnover.account_daily_turnover,
    day="oper_date",
)
ACCOUNT_BALANCE = Mart(
    "dm.account_balance",
    (BALANCES, POSTINGS, ACCOUNTS, RATES),
    balances.account_daily_balance,
    day="on_date",
    grouped=True,
)
ACCOUNT_HISTORY = Mart(
    "dm.account_history",
    (ACCOUNTS,),
    partial(history.clean_history, key="account_rk"),
    unusable=partial(history.unusable_versions, key="account_rk"),
)
DEAL_PRODUCTS = Mart("dm.deal_product", (DEALS, PRODUCTS), deals.deal_product_history)

MARTS = (ACCOUNT_TURNOVER, ACCOUNT_BALANCE, ACCOUNT_HISTORY, DEAL_PRODUCTS)


def build_marts(
    warehouse: CatalogWarehouse,
    marts: Sequence[Mart] = MARTS,
    *,
    since: date | None = None,
) -> None:
    """Build the marts from the ``ds`` and ``rd`` tables, independently and with retries."""

    def read_feed(feed: Feed) -> DataFrame:
        if feed.name in _RD_TABLES:
            return warehouse.table(_RD_TABLES[feed.name]).read()
        return detail_table(warehouse, feed).read()

    steps = {
        mart.table: partial(mart.build, read_feed, warehouse, since) for mart in marts
    }
    run_steps_with_retries(warehouse.spark, steps)
