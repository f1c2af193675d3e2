"""Point-in-time joins between facts and versioned dimensions.

A version is *effective* from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` is
open-ended. Versions overlap in practice. The latest start then takes precedence, with ties going
to the greatest values in the remaining columns.

Joining on the key and deduplicating afterwards would fan each fact out to all versions of its key
and require another shuffle of the facts. Instead, overlaps are resolved per month on the dimension
side: each version gets a bitmask of the days on which it takes precedence. A fact is then compared
with at most 31 candidates and matches at most one, however many versions its key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    dayofmonth,
    desc,
    expr,
    get,
    greatest,
    last_day,
    least,
    struct,
    zeroifnull,
)

from ledgerload.functions.dates import coalesce_end_date, month_start
from ledgerload.operators.frames import BROADCAST_BYTES, broadcast_if_small
from ledgerload.scratch import materialize


class VersionLookup:
    """Point-in-time dimension lookup, precomputed for the requested keys and months.

    ``versions_df`` has the key, ``valid_from``, ``valid_to`` and then the tiebreaker columns, in
    table order. ``lookup_keys_df`` has two columns, a key and a date, and may contain duplicates.
    ``values`` are the dimension attributes to add to each fact.
    """

    def __init__(
        self,
        versions_df: DataFrame,
        lookup_keys_df: DataFrame,
        values: Sequence[Column | str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        resolved_df = _resolve_versions_by_month(versions_df, lookup_keys_df)
        self.by_month = materialize(
            resolved_df.select("_key", "_month", "_days", *values)
        )
        self._values = self.by_month.columns[3:]
        self._join_side = broadcast_if_small(self.by_month, broadcast_bytes)

    def months_of(self, foreign_key: str) -> DataFrame:
        """Return the keys and months to look up in the dimension referenced by ``foreign_key``."""
        return self.by_month.select(foreign_key, "_month")

    def attach(
        self, facts_df: DataFrame, key: str, date_col: str, prefix: str = ""
    ) -> DataFrame:
        """Left-join each fact to its effective version. Facts are never dropped or duplicated."""
        dimension_df = self._join_side.withColumnsRenamed(
            {name: prefix + name for name in self._values}
        )
        join_condition = (
            (col(key) == col("_key"))
            & (month_start(date_col) == col("_month"))
            & (bit_get("_days", dayofmonth(date_col)) == 1)
        )
        return facts_df.join(dimension_df, join_condition, "left").drop(
            "_key", "_month", "_days"
        )

    def cut(
        self, facts_df: DataFrame, key: str, month_col: str, day_mask_col: str
    ) -> DataFrame:
        """Split monthly facts by dimension version, using the bitmask of days in ``day_mask_col``.

        Each output row has its own mask and its version's values. Days with no version are dropped.
        """
        overlap_mask = col(day_mask_col).bitwiseAND(col("_days"))
        join_condition = (
            (col(key) == col("_key"))
            & (col(month_col) == col("_month"))
            & (overlap_mask != 0)
        )
        split_df = facts_df.join(self._join_side, join_condition).withColumn(
            day_mask_col, overlap_mask
        )
        return split_df.drop("_key", "_month", "_days")

    def listed(self, key: str, month_col: str, *values: str) -> DataFrame:
        """Return one row per key and month, with a ``versions`` array for :func:`version_as_of`.

        This lets a single join add both the versions and other columns to the facts.
        """
        versions = collect_list(struct("_days", *values))
        return (
            self.by_month.groupBy("_key", "_month")
            .agg(versions)
            .toDF(key, month_col, "versions")
        )


def version_as_of(date_col: str) -> Column:
    """Return the version effective on ``date_col``, or null if there is none.

    Expects the ``versions`` array from :meth:`~VersionLookup.listed` for that date's month.
    """
    return get(
        F.filter("versions", lambda v: bit_get(v["_days"], dayofmonth(date_col)) == 1),
        0,
    )


def _resolve_versions_by_month(
    versions_df: DataFrame, lookup_keys_df: DataFrame
) -> DataFrame:
    key, *version_columns = versions_df.columns
    months_df = (
        lookup_keys_df.toDF("_key", "_day")
        .select("_key", month_start("_day").alias("_month"))
        .distinct()
    )
    intervals_df = (
        versions_df.withColumnRenamed(key, "_key")
        .filter(col("valid_from").isNotNull())
        .join(months_df, "_key")
        .withColumn("_first", greatest("valid_from", "_month"))
        .withColumn("_last", least(coalesce_end_date("valid_to"), last_day("_month")))
        .filter(col("_first") <= col("_last"))
    )
    coverage_mask = expr("shiftleft(2L, day(_last)) - shiftleft(1L, day(_first))")
    # A month has at most 496 distinct intervals, which bounds the window size below for any key.
    candidates_df = intervals_df.groupBy(
        "_key", "_month", coverage_mask.alias("_covered")
    ).agg(F.max(struct(*version_columns)).alias("_version"))
    higher_priority_window = (
        Window.partitionBy("_key", "_month")
        .orderBy(desc("_version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = zeroifnull(bit_or("_covered").over(higher_priority_window))
    return (
        candidates_df.withColumn(
            "_days", col("_covered").bitwiseAND(bitwise_not(superseded_mask))
        )
        .filter(col("_days") != 0)
        .select("_key", "_month", "_days", "_version.*")
    )
