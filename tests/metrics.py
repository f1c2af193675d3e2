"""Collect output and shuffle metrics for Spark jobs run inside a ``with`` block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerload.scratch import generate_unique_name


@dataclass
class RowCounts:
    """Output, shuffle and memory metrics for a set of Spark jobs.

    ``largest_task`` is the maximum number of shuffle records read by a single task.
    ``largest_shuffle`` is the maximum number of shuffle records written by a single stage.
    ``task_memory`` is the peak execution memory (sorts and aggregations) of any task, in bytes.
    """

    written: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    largest_task: int = 0
    largest_shuffle: int = 0
    task_memory: int = 0


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[RowCounts]:
    """Yield a ``RowCounts`` that is populated when the block exits."""
    sc = spark.sparkContext
    tag = generate_unique_name("counted")
    counts = RowCounts()
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages from the status store; they have no rows anyway.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        counts.written += stage_data.outputRecords()
        counts.shuffled += stage_data.shuffleWriteRecords()
        counts.shuffled_bytes += stage_data.shuffleWriteBytes()
        counts.largest_shuffle = max(
            counts.largest_shuffle, stage_data.shuffleWriteRecords()
        )
        records_read = stage_data.shuffleReadRecords()
        peak_memory = stage_data.peakExecutionMemory()
        if records_read > counts.largest_task or peak_memory > counts.task_memory:
            tasks = jvm_sc.statusStore().taskList(
                stage_id, stage_data.attemptId(), stage_data.numTasks()
            )
            for task_index in range(tasks.size()):
                task_metrics = tasks.apply(task_index).taskMetrics().get()
                records_read = task_metrics.shuffleReadMetrics().recordsRead()
                counts.largest_task = max(counts.largest_task, records_read)
                counts.task_memory = max(
                    counts.task_memory, task_metrics.peakExecutionMemory()
                )
