"""DataFrame helpers shared by the corpus operators: materialization, size-aware joins and sampling."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, pmod, xxhash64

from ledgerload.operators.frames import broadcast_if_small
from ledgerload.scratch import materialize, staged
from ledgerload.session import temporary_settings

Store = Callable[[DataFrame], DataFrame]

BROADCAST_SETTING = "spark.ledgerload.llm.broadcastBytes"
_BROADCAST_BYTES = 32 * 1024 * 1024

# Once a result is written to the shared scratch directory, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SAMPLE_HASH_RANGE = 1 << 48


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it can be read later."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function like :func:`stored` whose output is deleted when the context exits."""
    with ExitStack() as stack:

        def store(df: DataFrame) -> DataFrame:
            with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return stack.enter_context(staged(df))

        yield store


def measured(df: DataFrame) -> DataFrame:
    """Broadcast a materialized join input if its size is within ``BROADCAST_SETTING``.

    Larger inputs use a shuffle join, where adaptive query execution handles skewed keys.
    """
    max_bytes = df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
    return broadcast_if_small(df, int(max_bytes))


def find_cross_document_duplicates(df: DataFrame, store: Store) -> DataFrame:
    """Return rows of a materialized ``df`` whose ``digest`` has multiple keys, adding ``first_key``."""
    key_ranges_df = df.groupBy("digest").agg(
        F.min("key").alias("first_key"), F.max("key").alias("last_key")
    )
    duplicates_df = store(key_ranges_df.filter("first_key < last_key").drop("last_key"))
    # Duplicate digests grow in proportion to the corpus, so use a sort-merge join, not a broadcast.
    return df.join(duplicates_df.hint("merge"), "digest")


def bounded_sample(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, selected and sorted by a hash of ``columns``."""
    sample_hash = pmod(xxhash64(*columns), lit(_SAMPLE_HASH_RANGE))
    fraction = min((2 * limit + 100) / max(df.count(), 1), 1)
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(limit)
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan, so that no Python worker is needed to read them."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
