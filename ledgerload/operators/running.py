"""Running aggregates that tolerate key skew.

A plain window sends all rows of a key to one task. This module range-partitions the ordered rows
into similarly sized ranges instead, so a hot key spans many tasks. Each range computes its own
window and combines it with the same key's subtotals from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ledgerload.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    few_keys: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    Rows sort ascending with nulls first. Sums start at 0, minima and maxima at null. Summing 1
    numbers the rows, and the maximum of a struct led by the sort columns gives the previous row.
    Rows that tie on ``order_by`` share a task, so it should end with a tiebreaker for duplicates.
    With ``few_keys`` each range gets its own task, since hashing distributes few groups unevenly.
    """
    sums, minima, maxima = sums or {}, minima or {}, maxima or {}
    value_exprs = {**sums, **minima, **maxima}
    agg_funcs = (
        dict.fromkeys(sums, F.sum)
        | dict.fromkeys(minima, F.min)
        | dict.fromkeys(maxima, F.max)
    )

    # Range boundaries are sampled, so materialize the rows to keep them stable. Wrapping the key in
    # a struct makes the joins null-safe, and the constant ``_all`` allows an empty key.
    helper_columns = {"_range": spark_partition_id(), "_all": lit(0)}
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order_by).withColumns(helper_columns)
    )
    partitioned_df = partitioned_df.withColumn("_key", struct("_all", *key))

    # Only a range's first key can continue from an earlier range. There is one such key and at most
    # two subtotals per range, so both DataFrames are small enough to broadcast.
    first_keys_df = (
        partitioned_df.groupBy("_range").agg(F.min("_key").alias("_key")).select("_key")
    )
    subtotals_df = (
        partitioned_df.join(broadcast(first_keys_df), "_key", "left_semi")
        .groupBy("_key", "_range")
        .agg(
            *[
                agg_func(value_exprs[name]).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
    )

    preceding_ranges = _preceding_rows_frame(
        Window.partitionBy("_key").orderBy("_range")
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy("_range", *key).orderBy(*order_by)
    )

    def build_carryover(name: str) -> Column:
        carryover = agg_funcs[name](name).over(preceding_ranges)
        if name in sums:
            carryover = carryover.cast(subtotals_df.schema[name].dataType)
        return carryover.alias(f"_carried_{name}")

    def combine_with_carryover(name: str) -> Column:
        partials = agg_funcs[name](value_exprs[name]).over(preceding_rows), col(
            f"_carried_{name}"
        )
        if name in sums:
            return (zeroifnull(partials[0]) + zeroifnull(partials[1])).alias(name)
        return (least if name in minima else greatest)(*partials).alias(name)

    carryover_df = subtotals_df.select(
        "_key", "_range", *map(build_carryover, value_exprs)
    )
    if few_keys:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = partitioned_df.repartitionById(num_partitions, "_range")
    return partitioned_df.join(
        broadcast(carryover_df), ["_key", "_range"], "left"
    ).select(*df.columns, *map(combine_with_carryover, value_exprs))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
