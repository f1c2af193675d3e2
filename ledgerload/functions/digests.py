"""Hash digests for comparing large values without shuffling the values themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex


def digest(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return unhex(sha2(content, 256))


def row_digest(columns: Sequence[str]) -> Column:
    """Hash the given typed columns for null-safe row comparison."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return digest(to_json(struct(*columns), json_options))
