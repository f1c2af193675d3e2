"""Exact decimal arithmetic and formatting for monetary amounts.

Spark silently reduces the scale when a result type needs more than 38 digits. Sums are therefore
narrowed to ``SUBTOTAL_TYPE`` before further arithmetic and widened to ``TOTAL_TYPE`` at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerload.functions.sql_text import identifier

TOTAL_TYPE = "decimal(38,8)"
SUBTOTAL_TYPE = "decimal(34,8)"


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning null if there are none."""
    return F.sum(_cast_to_total_type(amount)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts, returning zero if there are none."""
    return coalesce(total(amount), lit(0).cast(TOTAL_TYPE))


def apply_sign(amount: Column, sign: Column) -> Column:
    """Apply a sign of +1 or -1, preserving the amount's type; null if the sign is null or zero."""
    return when(sign > 0, amount).when(sign < 0, -amount)


def convert(amount: Column, rate: Column) -> Column:
    """Multiply a single amount by a rate, rounding half away from zero to 8 decimal places."""
    return F.round(amount * rate, 8)


def convert_total(amount: Column, rate: Column) -> Column:
    """Like :func:`convert`, but for sums too wide to multiply exactly in one step."""
    fraction = (amount % 1).cast("decimal(9,8)")
    integer_part = (amount - fraction).cast("decimal(22,0)")
    return integer_part * rate + convert(fraction, rate)


def format_decimal(column: str) -> Column:
    """Format a decimal without an exponent, trimming trailing zeros to one place: 0.0, 12.5."""
    cast_sql = f"try_cast({identifier(column)} AS STRING)"
    return expr(
        f"regexp_extract({cast_sql}, '[-0-9]+(?:[.][0-9](?:[0-9]*[1-9])?)?', 0)"
    )


def _cast_to_total_type(amount: Column | str) -> Column:
    return (col(amount) if isinstance(amount, str) else amount).cast(TOTAL_TYPE)
