"""Run log views derived from start and end events.

Files cannot be updated in place, so a run is never stored as a row. Its start and end each append
an event, and the log aggregates them. Duplicate and out-of-order events don't affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("job", StringType()),
        StructField("office_rk", LongType()),
        StructField("phase", StringType()),
        StructField("logged_at", TimestampNTZType()),
        StructField("message", StringType()),
    ]
)

# Written in SQL so that they can be registered as catalog views.
_RUNS_SQL = """
    SELECT log_id, opened.job, opened.office_rk,
           opened.logged_at AS start_time, opened.message AS start_message,
           closed.logged_at AS end_time, closed.message AS end_message
    FROM (
        SELECT log_id,
               min(IF(phase = 'start', struct(logged_at, job, office_rk, message), NULL)) AS opened,
               max(IF(phase = 'end', struct(logged_at, message), NULL)) AS closed
        FROM {events}
        GROUP BY log_id
    )
    WHERE opened IS NOT NULL
"""
ETL_LOG_SQL = f"""
    SELECT log_id, start_time, end_time, start_message AS message FROM ({_RUNS_SQL}) WHERE job = 'load'
"""
EXPORT_IMPORT_LOG_SQL = f"""
    SELECT log_id, start_time, start_message, end_time, end_message
    FROM ({_RUNS_SQL})
    WHERE job IN ('export', 'import')
"""


def runs(events_df: DataFrame) -> DataFrame:
    """Return one row for each ``log_id`` that has a start event.

    The earliest start event provides ``start_time``, ``job``, ``office_rk`` and ``start_message``.
    The latest end event, regardless of job, provides ``end_time`` and ``end_message``, which are
    null if there is no end event.
    """
    return events_df.sparkSession.sql(_RUNS_SQL, events=events_df)


def etl_log(events_df: DataFrame) -> DataFrame:
    """Return the log of detail-layer loads, with one message per run."""
    return events_df.sparkSession.sql(ETL_LOG_SQL, events=events_df)


def export_import_log(events_df: DataFrame) -> DataFrame:
    """Return the log of report exports and imports, with a start and end message per run."""
    return events_df.sparkSession.sql(EXPORT_IMPORT_LOG_SQL, events=events_df)
