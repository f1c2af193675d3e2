"""Remove duplicate passages from documents, regardless of the detection method."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import measured, stored
from ledgerload.llm.words import is_whitespace


@dataclass(frozen=True)
class RepeatedPassages:
    """Word spans to remove from a corpus. Word indices are zero-based and ends are exclusive.

    Removing a span also removes its trailing whitespace. All other bytes are preserved.
    """

    corpus: Corpus
    spans: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, matches: DataFrame, min_words: int) -> RepeatedPassages:
        """Merge overlapping or adjacent matches (``key``, ``start``, ``end``) into spans.

        Spans shorter than ``min_words`` are discarded.
        """
        window_spec = Window.partitionBy("key").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans_df = (
            matches.withColumn("gap", col("start") > prev_max_end)
            .withColumn("span", count_if("gap").over(window_spec))
            .groupBy("key", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .filter(col("end") - col("start") >= min_words)
            .groupBy("key")
            .agg(
                F.sum(col("end") - col("start")).alias("removed_words"),
                sort_array(collect_list(struct("start", "end"))).alias("removed_spans"),
            )
        )
        return cls(corpus, stored(spans_df))

    def report(self) -> DataFrame:
        """Return each document's ``doc_id``, remaining ``text``, removed word count and spans."""
        return self._cut().select(
            "doc_id",
            "text",
            zeroifnull("removed_words").alias("removed_words"),
            coalesce("removed_spans", array()).alias("removed_spans"),
        )

    def documents(self, length_column: str | None = None) -> DataFrame:
        """Return the documents with all original columns and the spans removed from the text.

        Documents with every word removed are dropped; those that had no words to begin with are
        kept. If ``length_column`` exists, it is updated to the new length of each modified text.
        """
        is_unchanged = isnull("removed_spans")
        df = self._cut().filter(is_unchanged | col("text").rlike(r"[^\x20\x09-\x0D]"))
        if length_column in self.corpus.names:
            col_name = self.corpus.inner_name(length_column)
            length = F.length("text").cast(df.schema[col_name].dataType)
            df = df.withColumn(
                col_name, when(is_unchanged, col(col_name)).otherwise(length)
            )
        return self.corpus.restore(df)

    def _cut(self) -> DataFrame:
        df = self.corpus.rows.join(measured(self.spans), "key", "left")
        # Only texts with spans are sent to Python. Marking the UDF nondeterministic prevents
        # filter pushdown from evaluating it twice.
        remove_spans_udf = arrow_udf(_remove_spans, "binary").asNondeterministic()
        affected_text = when(isnotnull("removed_spans"), col("text").cast("binary"))
        cleaned_text = remove_spans_udf(affected_text, "removed_spans").cast("string")
        return df.withColumn("text", coalesce(cleaned_text, "text"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [text and _remove_spans_from_text(text, row_spans) for text, row_spans in rows],
        pa.binary(),
    )


def _remove_spans_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
    is_word_boundary = np.diff(
        is_whitespace(np.frombuffer(text, np.uint8)), prepend=True
    )
    word_starts = np.append(np.flatnonzero(is_word_boundary)[::2], len(text))
    bounds = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
