"""Monitor the run event stream and maintain a table of run alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from ledgerload.operators.frames import all_not_null
from ledgerload.streaming.runner import StreamOptions, start
from ledgerload.tables.catalog import CatalogTable

RUN_TIMEOUT = timedelta(hours=1)

_RUN_STATE_COLUMNS = """
    log_id BIGINT,
    alert STRING,
    start_time TIMESTAMP_NTZ,
    end_time TIMESTAMP_NTZ,
    last_event TIMESTAMP_NTZ
"""


def monitor_runs(
    events: DataFrame,
    table: CatalogTable,
    options: StreamOptions,
    timeout: timedelta = RUN_TIMEOUT,
) -> StreamingQuery:
    """Maintain a table of runs with an ``alert``: hanging, slow, reversed or no_start.

    Timeouts use the latest event time, not the wall clock, so replays are deterministic. Besides
    alerts, the table retains only open runs, which may time out later, and the run with the latest
    event. All other runs stay in the state store in case a late event updates them.
    """

    def get_phase_timestamp(phase: str) -> Column:
        return when(col("phase") == phase, col("logged_at"))

    runs = events.groupBy("log_id").agg(
        F.min(get_phase_timestamp("start")).alias("start_time"),
        F.max(get_phase_timestamp("end")).alias("end_time"),
        F.max("logged_at").alias("last_event"),
    )
    table.create_if_missing(_RUN_STATE_COLUMNS)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        table.recover()
        unchanged_runs = (
            table.read().drop("alert").join(batch_df, "log_id", "left_anti")
        )
        merged_runs = unchanged_runs.unionByName(batch_df)
        runs_with_clock = merged_runs.withColumn(
            "clock", merged_runs.agg(F.max("last_event")).scalar()
        )
        classified_runs = runs_with_clock.withColumn("alert", _classify_alert(timeout))
        is_open = all_not_null("start_time") & isnull("end_time")
        should_retain = (
            all_not_null("alert") | is_open | (col("last_event") == col("clock"))
        )
        table.rewrite(classified_runs.filter(should_retain).drop("clock"))

    return start(runs, write_batch, options, output_mode="update")


def read_current_alerts(table: CatalogTable) -> DataFrame:
    """Read the current alerts from a table maintained by :func:`monitor_runs`."""
    return table.read().filter(all_not_null("alert")).drop("last_event")


def _classify_alert(timeout: timedelta) -> Column:
    start_time = col("start_time")
    end_time = col("end_time")
    return (
        when(start_time.isNull() & end_time.isNotNull(), "no_start")
        .when(end_time.isNull() & (col("clock") - start_time > timeout), "hanging")
        .when(end_time < start_time, "reversed")
        .when(end_time - start_time > timeout, "slow")
    )
