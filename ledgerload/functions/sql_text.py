"""Quoting helpers for expressions built as Spark SQL strings.

Rules applied to every column of a wide feed are built as SQL strings. This takes one JVM call per
column, whereas building the same rule from ``Column`` objects takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for ``None``."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str | None]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(literal(value) for value in values)
