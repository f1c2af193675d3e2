"""Spark session configuration required by the jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Spark 4 rejects cp1251 and cp1252 without this. It is read at execution time, so it stays set.
    "spark.sql.legacy.javaCharsets": "true",
    # An invalid cast or an overflowing sum must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # One account can hold a third of the postings. Joins that are too large to broadcast rely on
    # adaptive execution to split such skewed keys, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_CONF_LOCK = threading.Lock()
# Per session and config key: the original value, followed by each active override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session. Every source and sink calls this."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Pinned so that two scans produce the same file splits even if the executor count changes.
        "spark.sql.files.minPartitionNum": cores,
        # By default, Spark launches one listing task per path, up to 10,000.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(cores, 16),
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Job steps run concurrently in one session, and Spark reads some settings both when planning and
    when executing a write. A setting is therefore restored only after its last override exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _CONF_LOCK:
        values = _conf_overrides.get((spark, key)) or {None: spark.conf.get(key, None)}
        spark.conf.set(key, value)
        values[token] = value
        _conf_overrides[spark, key] = values
    try:
        yield
    finally:
        with _CONF_LOCK:
            del values[token]
            *earlier, latest = values.values()
            if not earlier:
                del _conf_overrides[spark, key]
            if latest is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)
