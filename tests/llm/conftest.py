"""Fixtures for the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest

from ledgerload.llm.frames import BROADCAST_SETTING
from ledgerload.llm.queries import TOKENIZER_FILE
from ledgerload.session import temporary_settings


@pytest.fixture
def large_plan(spark, at_scale) -> Iterator[None]:
    """Mimic large-scale execution: disable broadcasts and make groups span Arrow batches."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
