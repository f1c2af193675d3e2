"""Tests that temporary Spark settings stay in effect until every scope using them exits."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from ledgerload.session import temporary_settings

CONFIG_KEY = "spark.ledgerload.example"


def test_setting_persists_until_last_overlapping_scope_exits(spark):
    with ExitStack() as first_scope:
        first_scope.enter_context(temporary_settings(spark, {CONFIG_KEY: "on"}))
        with temporary_settings(spark, {CONFIG_KEY: "on"}):
            first_scope.close()
            assert spark.conf.get(CONFIG_KEY, None) == "on"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_nested_settings_are_restored_in_reverse_order_after_error(spark):
    session = spark.newSession()
    session.conf.set(CONFIG_KEY, "own")
    with temporary_settings(session, {CONFIG_KEY: "a"}), temporary_settings(
        session, {CONFIG_KEY: "b"}
    ):
        with pytest.raises(RuntimeError), temporary_settings(
            session, {CONFIG_KEY: "a"}
        ):
            raise RuntimeError
        assert session.conf.get(CONFIG_KEY) == "b"
        assert spark.conf.get(CONFIG_KEY, None) is None
    assert session.conf.get(CONFIG_KEY) == "own"
