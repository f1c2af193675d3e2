"""Fault injection helpers that simulate job crashes at critical points."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from ledgerload.tables.catalog import CatalogTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_while_publishing() -> Iterator[None]:
    """Simulate a crash mid-overwrite, after any old files are deleted but before new data lands."""
    original_insert = CatalogTable._insert

    def insert_empty_and_crash(table, df, *args, **kwargs):
        original_insert(table, df.limit(0), *args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(CatalogTable, "_insert", insert_empty_and_crash):
        yield


@contextmanager
def stopping_after(target: object, method_name: str) -> Iterator[None]:
    """Simulate a crash immediately after the given method completes."""
    original = getattr(target, method_name)

    def call_and_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(target, method_name, call_and_crash):
        yield
