"""Synthetic texts and DataFrames whose column names collide with the operators' internal columns."""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()
_CONFLICTING_COLUMNS = (
    "key score words template removed_spans component ids column_0 `a.b`".split()
)
COLUMNS = [
    "doc_id",
    "text",
    "source",
    "n_chars",
    *(name.strip("`") for name in _CONFLICTING_COLUMNS),
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions from (id, text) or (id, text, source) rows."""
    extra_columns_ddl = ", ".join(f"{name} string" for name in _CONFLICTING_COLUMNS)
    full_rows = [
        (
            doc_id,
            text,
            *(source or ["web"]),
            len(text or ""),
            *["mine"] * len(_CONFLICTING_COLUMNS),
        )
        for doc_id, text, *source in rows
    ]
    schema = f"doc_id bigint, text string, source string, n_chars bigint, {extra_columns_ddl}"
    return create_df(spark, schema, *full_rows).coalesce(3)


def read_sql_file(name: str) -> str:
    """Read a SQL file from the ``ledgerload.llm`` package resources."""
    return (
        resources.files("ledgerload.llm")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )


def assert_no_python_workers(df: DataFrame) -> None:
    """Fail if any node of the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


# Null and empty texts, a very long text and word, null and extreme IDs, and duplicate rows and IDs.
EDGE_CASE_DOCS = [
    (-(2**63), "Straße ÄÖÜ 東京\u00a0no-break \x00 😀"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "One"),
    (9005, generate_text("long", 30_000)),
    (9006, "x" * 20_000),
    (9007, generate_text("twice", 80)),
    (9007, generate_text("twice", 80)),
    (9008, generate_text("one id", 60)),
    (9008, generate_text("two texts", 60)),
    (2**63 - 1, "again " * 120),
    (None, generate_text("no id", 70)),
    (None, None),
]
