"""DuckDB reference SQL that computes each query's expected result for testing.

A query's reference SQL is stored next to its module, in ``sql/<function name>.sql``, and reads the
raw tables by name. It may also use the views in this package's own ``sql`` folder and the following
views generated from the declared feeds:

- ``typed_<feed>``: the typed rows.
- ``checked_<feed>``: the typed rows with the validation flags ``bad_date`` and ``bad_number``.
- ``encoded_<feed>``: the raw rows, with ``?`` replacing characters outside the feed's encoding.
- ``filed_<feed>``: the encoded rows, typed and flagged, as a load would read them from files.
- ``feed_cells``: every value of every feed, raw and typed.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from ledgerload.feeds import ALL_FEEDS, Feed
from ledgerload.functions.charsets import UTF8, charset_regex_ranges
from ledgerload.functions.kinds import ID, NULL_TOKENS, TEXT, Kind

_STRPTIME = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}
_BLANKS = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL with its required views as CTEs, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{_build_view_definitions()[name]}\n)"
        for name in _resolve_view_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(sql: str) -> dict[str, None]:
    """Return the views that ``sql`` transitively depends on, in topological order."""
    dependencies: dict[str, None] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        if name in _build_view_definitions():
            dependencies |= {
                **_resolve_view_dependencies(_build_view_definitions()[name]),
                name: None,
            }
    return dependencies


@cache
def _build_view_definitions() -> dict[str, str]:
    files = (Path(__file__).parent / "sql").glob("*.sql")
    views = {path.stem: path.read_text(encoding="utf-8") for path in files}
    views["blanks"] = f"SELECT unnest([{_BLANKS}]) AS token"
    views["feed_cells"] = "\nUNION ALL\n".join(
        _select_cells_sql(feed, name) for feed in ALL_FEEDS for name in feed.columns
    )
    for feed in ALL_FEEDS:
        typed_columns = ", ".join(
            f"{_parse_value_sql(name, column_type)} AS {name}"
            for name, column_type in feed.columns.items()
        )
        flags = f"{_any_invalid_sql(feed, True)} AS bad_date, {_any_invalid_sql(feed, False)} AS bad_number"
        views[f"typed_{feed.name}"] = f"SELECT {typed_columns} FROM {feed.name}"
        views[f"checked_{feed.name}"] = (
            f"SELECT {typed_columns}, {flags} FROM {feed.name}"
        )
        views[f"encoded_{feed.name}"] = (
            f"SELECT * {_encode_columns_sql(feed)} FROM {feed.name}"
        )
        views[f"filed_{feed.name}"] = (
            f"SELECT {typed_columns}, {flags} FROM encoded_{feed.name}"
        )
    return views


def _is_blank_sql(name: str) -> str:
    return f"coalesce({name}::VARCHAR, '') IN ({_BLANKS})"


def _parse_value_sql(name: str, column_type: Kind) -> str:
    if column_type == ID:
        return name
    if column_type == TEXT:
        return f"CASE WHEN NOT {_is_blank_sql(name)} THEN {name} END"
    if not column_type.is_temporal:
        cast = f"{name}::{column_type.data_type.simpleString()}"
        return f"CASE WHEN regexp_full_match({name}, '{column_type.pattern}') THEN {cast} END"
    date_format = re.sub(
        "|".join(_STRPTIME), lambda match: _STRPTIME[match[0]], column_type.date_form
    )
    parsed = f"try_strptime({name}, '{date_format}')"
    is_valid = f"strftime({parsed}, '{date_format}') = {name} AND year({parsed}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN {parsed}::{'DATE' if column_type.name == 'date' else 'TIMESTAMP'} END"


def _any_invalid_sql(feed: Feed, temporal: bool) -> str:
    conditions = [
        f"(NOT {_is_blank_sql(name)} AND {_parse_value_sql(name, column_type)} IS NULL)"
        for name, column_type in feed.columns.items()
        if column_type not in (ID, TEXT) and column_type.is_temporal == temporal
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def _encode_columns_sql(feed: Feed) -> str:
    if feed.dialect.encoding == UTF8:
        return ""
    unencodable_pattern = f"[^{charset_regex_ranges(feed.dialect.encoding)}]"
    text_columns = (
        name for name, column_type in feed.columns.items() if column_type != ID
    )
    replacements = (
        f"regexp_replace({name}, '{unencodable_pattern}', '?', 'g') AS {name}"
        for name in text_columns
    )
    return f"REPLACE ({', '.join(replacements)})"


def _select_cells_sql(feed: Feed, name: str) -> str:
    column_type = feed.columns[name]
    return (
        f"SELECT '{feed.name}' AS table_name, '{name}' AS column_name, '{column_type.name}' AS kind, "
        f"{name}::VARCHAR AS raw_value, {_is_blank_sql(name)} AS blank, "
        f"({_parse_value_sql(name, column_type)})::VARCHAR AS typed_value FROM {feed.name}"
    )
