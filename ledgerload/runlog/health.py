"""Health metrics for the nightly jobs. Every function takes the result of ``events.runs``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    date_add,
    date_sub,
    datediff,
    exp,
    lag,
    least,
    lit,
    log,
    regr_slope,
    when,
)

from ledgerload.functions.dates import MICROS_PER_SECOND, micros_between
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.scratch import materialize

FORECAST_DAYS = 30

_SERIES_KEY = ["office_rk", "job"]


def summarize_daily_runs(runs_df: DataFrame) -> DataFrame:
    """Count total, open and negative-duration runs per job and day, with duration percentiles.

    The median and 95th percentile are exact. Runs can be heavily skewed towards one job and day, so
    the ranking of durations is distributed across tasks.
    """
    group_cols = ["job", "run_date"]
    micros, count = col("micros"), col("count")
    histogram_df = materialize(
        runs_df.groupBy(
            "job", _start_day().alias("run_date"), _duration_micros().alias("micros")
        ).count()
    )
    timed_count = when(micros >= 0, count)
    ranked_df = with_preceding_aggregates(
        histogram_df, group_cols, ["micros"], sums={"shorter": timed_count}
    )
    totals_df = materialize(
        histogram_df.groupBy(*group_cols).agg(F.sum(timed_count).alias("timed_runs"))
    )

    def count_runs_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def percentile(percent: int) -> Column:
        within_percentile = col("shorter") * 100 < col("timed_runs") * percent
        return F.max(when((micros >= 0) & within_percentile, micros))

    return (
        ranked_df.join(totals_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("runs"),
            count_runs_if(micros.isNull()).alias("open_runs"),
            count_runs_if(micros < 0).alias("reversed_runs"),
            percentile(50).alias("median_micros"),
            percentile(95).alias("p95_micros"),
            percentile(100).alias("max_micros"),
        )
    )


def find_run_gaps(runs_df: DataFrame) -> DataFrame:
    """Find the gaps between days that have a finished run, for each office and job."""
    daily_df = runs_df.groupBy(*_SERIES_KEY, _start_day().alias("day")).agg(
        F.count("*").alias("runs"), bool_or(col("end_time").isNotNull()).alias("good")
    )
    # There is one row per day, so the date range bounds the size of each window partition.
    window = Window.partitionBy(*_SERIES_KEY).orderBy("day")
    previous_day = lag("day").over(window)
    cumulative_open_runs = F.sum(when(~col("good"), col("runs")).otherwise(0)).over(
        window
    )
    return (
        daily_df.withColumn("wasted", cumulative_open_runs)
        .filter("good")
        .select(
            *_SERIES_KEY,
            date_add(previous_day, 1).alias("first_day"),
            date_sub("day", 1).alias("last_day"),
            (datediff("day", previous_day) - 1).alias("missed_days"),
            (col("wasted") - lag("wasted").over(window)).alias("open_runs"),
        )
        .filter(col("missed_days") > 0)
    )


def find_overlapping_runs(runs_df: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs of the same office and job were still running.

    Uses a sweep line over start and end events instead of a self-join. An end sorts before a start
    with the same timestamp, so back-to-back runs don't overlap.
    """
    events_df = _filter_finished_runs(runs_df).selectExpr(
        "log_id",
        *_SERIES_KEY,
        "end_time",
        "stack(2, start_time, 1, end_time, -1) AS (at, change)",
    )
    concurrency_df = with_preceding_aggregates(
        events_df,
        _SERIES_KEY,
        ["at", "change", "log_id"],
        sums={"still_going": col("change")},
        maxima={"latest_end": col("end_time")},
    )
    return concurrency_df.filter("change = 1 AND still_going > 0").select(
        "log_id",
        *_SERIES_KEY,
        col("at").alias("start_time"),
        "still_going",
        micros_between(col("at"), least("end_time", "latest_end")).alias(
            "overlap_micros"
        ),
    )


def forecast_duration(runs_df: DataFrame, days_ahead: int = FORECAST_DAYS) -> DataFrame:
    """Forecast run duration for each office and job, ``days_ahead`` days after its last run.

    Fits exponential growth by least squares on log duration. With one day of data the slope is 0.
    """
    day_index = datediff(_start_day(), lit("2024-01-01").cast("date"))
    log_seconds = log(_duration_micros() / MICROS_PER_SECOND)
    regression_df = (
        _filter_finished_runs(runs_df)
        .select(*_SERIES_KEY, day_index.alias("x"), log_seconds.alias("y"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("runs"),
            when(F.min("x") < F.max("x"), regr_slope("y", "x"))
            .otherwise(0)
            .alias("slope"),
            (F.max("x") + days_ahead - avg("x")).alias("distance"),
            avg("y").alias("level"),
        )
    )
    return regression_df.select(
        *_SERIES_KEY,
        "runs",
        exp("slope").alias("daily_factor"),
        exp(col("level") + col("slope") * col("distance")).alias("forecast_seconds"),
    )


def _filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter(col("end_time") > col("start_time"))


def _start_day() -> Column:
    return col("start_time").cast("date")


def _duration_micros() -> Column:
    return micros_between(col("start_time"), col("end_time"))
