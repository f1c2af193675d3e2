"""Data skew tests: no single task reads all duplicates of a text or all documents of a source."""

from __future__ import annotations

import pytest

from ledgerload.llm.chunk_dedup import find_repeated_chunks
from ledgerload.llm.frames import BROADCAST_SETTING
from ledgerload.llm.packing import pack_documents
from ledgerload.llm.simhash import find_near_duplicates
from ledgerload.llm.suffix_dedup import find_repeated_passages
from ledgerload.scratch import materialize
from ledgerload.session import configure, temporary_settings
from tests.llm.texts import documents, generate_text
from tests.metrics import counting_rows

COPIES, OTHERS = 4000, 600


@pytest.fixture
def skewed(spark, at_scale):
    """Yield a corpus skewed to one text and source, with AQE set to split even small partitions."""
    rows = [(n, generate_text("copy", 52), "hot") for n in range(COPIES)]
    rows += [(COPIES + n, generate_text(n, 52), f"site {n % 5}") for n in range(OTHERS)]
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(configure(spark), settings):
        yield materialize(documents(spark, rows).repartition(8))


@pytest.mark.parametrize(
    "find", [find_near_duplicates, find_repeated_passages, find_repeated_chunks]
)
def test_duplicates_are_distributed_across_tasks(spark, skewed, find):
    with counting_rows(spark) as metrics:
        assert find(skewed).documents().count() == OTHERS + 1
    assert metrics.largest_task < 0.7 * COPIES


def test_skewed_source_is_distributed_across_tasks(spark, skewed, tokenizer_path):
    with counting_rows(spark) as metrics:
        assert (
            pack_documents(skewed, tokenizer_path).filter("start = 0").count()
            == COPIES + OTHERS
        )
    assert metrics.largest_task < 0.4 * COPIES
