"""Run streaming queries that reuse batch writers through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ledgerload.scratch import scratch_scope, staged
from ledgerload.session import configure, temporary_settings

# Use RocksDB because state is never evicted and would outgrow the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state options for a streaming job.

    ``checkpoint`` is a directory on shared storage that no other job may use. Without a trigger
    ``interval`` such as ``"1 minute"``, the job processes the available data and stops.
    ``state_partitions`` is fixed on the first run and defaults to the session's number of shuffle
    partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences are in the same batch.
    """
    batch_time = col("_batch_time")
    return (
        rows.withColumn("_batch_time", current_timestamp())
        .groupBy(*rows.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
    *,
    output_mode: str = "append",
    stage_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``rows`` to ``write_batch`` with a unique label.

    ``write_batch`` must be idempotent: an interrupted batch is replayed with the same rows and
    label. Each batch is staged first, partitioned by ``stage_by``, so it can be read repeatedly
    while the streaming state is updated only once.
    """
    spark = configure(rows.sparkSession)
    batch_handler = partial(_deliver, spark, write_batch, stage_by)
    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with temporary_settings(spark, settings):
        return writer.option("checkpointLocation", options.checkpoint).start()


def _deliver(
    spark: SparkSession,
    write_batch: Callable[[DataFrame, str], None],
    stage_by: Sequence[str],
    batch: DataFrame,
    number: int,
) -> None:
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    with scratch_scope(), staged(
        batch, spark=spark, partition_by=stage_by
    ) as staged_df:
        write_batch(staged_df, f"{query_id}-{number:010d}")
