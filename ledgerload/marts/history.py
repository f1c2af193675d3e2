"""Build a clean SCD Type 2 history from raw dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    lag,
    last,
    lead,
    least,
    struct,
    when,
)

from ledgerload.functions.dates import coalesce_end_date
from ledgerload.operators.frames import all_not_null
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.operators.screening import REJECT_REASON_COLUMN, as_rejects


def clean_history(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate versions, trim overlaps and merge adjacent versions with identical attributes.

    Among versions with the same start date, the top-ranked row is kept. Each version ends before
    the next starts, a null end date becomes 9999-12-31, and gaps are preserved. The operation is
    idempotent. The windows share one shuffle and hold at most one row per key and calendar day.
    """
    attributes = struct(
        *[c for c in versions.columns if c not in ("valid_from", "valid_to")]
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    day_before_next = date_sub(lead("valid_from").over(key_window), 1)
    is_adjacent = datediff("valid_from", lag("valid_to").over(key_window)) == 1
    is_continuation = is_adjacent & (attributes == lag(attributes).over(key_window))
    interval_start = when(~is_continuation.eqNullSafe(True), col("valid_from"))
    return (
        get_top_row_per_key(
            versions.filter(all_not_null(key, "valid_from")), [key, "valid_from"]
        )
        .withColumn("valid_to", coalesce_end_date("valid_to"))
        .filter(col("valid_from") <= col("valid_to"))
        .withColumn("valid_to", least("valid_to", day_before_next))
        .withColumn("_start", interval_start)
        .withColumn("_start", last("_start", ignorenulls=True).over(key_window))
        .withColumn(
            "_is_last", ~col("_start").eqNullSafe(lead("_start").over(key_window))
        )
        .filter("_is_last")
        .withColumn("valid_from", col("_start"))
        .select(*versions.columns)
    )


def unusable_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return rejects for versions that lack a key or start date, or end before they start."""
    reason = (
        when(col(key).isNull(), f"missing:{key}")
        .when(col("valid_from").isNull(), "missing:valid_from")
        .when(col("valid_to") < col("valid_from"), "ends_before_start")
    )
    return as_rejects(versions, reason).filter(all_not_null(REJECT_REASON_COLUMN))
