"""The normalized document table that the corpus operators work on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from ledgerload.llm.frames import measured, stored
from ledgerload.session import configure

# With Spark's default of 64 MiB, each task uses several times that much memory outside the JVM heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and any extra columns."""
    conf = configure(documents.sparkSession).conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("bigint"), text.alias("text"), *extra_columns
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique ``key`` that orders them by ``doc_id``, nulls last.

    Every row is a document, including duplicate rows and rows with a null id. Unique ids are used as
    keys; otherwise all rows get a surrogate key, which costs one sort and a materialized copy.
    Columns other than ``doc_id`` and ``text`` are renamed by position to avoid name collisions.
    """

    rows: DataFrame
    names: list[str]
    keys_are_ids: bool

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Assign keys to ``documents``, which must return the same rows on every evaluation."""
        names = documents.columns
        df = documents.toDF(*_internal_column_names(names))
        num_rows, num_distinct_ids = (
            select_texts(df).agg(count("*"), count_distinct("doc_id")).first()
        )
        if num_rows == num_distinct_ids:
            return cls(df.withColumn("key", col("doc_id").cast("bigint")), names, True)
        # Salt the sort with the partition id so duplicate rows can span several range partitions.
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "key"
        sorted_df = df.withColumn("key", spark_partition_id()).orderBy(*sort_keys)
        return cls(
            stored(sorted_df.withColumn("key", monotonically_increasing_id())),
            names,
            False,
        )

    def texts(self, *extra_columns: Column) -> DataFrame:
        """Select ``doc_id``, ``text`` (with nulls as empty strings), ``key`` and any extra columns."""
        return select_texts(self.rows, "key", *extra_columns)

    def inner_name(self, name: str) -> str:
        """Return the internal name of an input column in ``rows``."""
        return _internal_column_names(self.names)[self.names.index(name)]

    def with_ids(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` with the corresponding document ids."""
        if self.keys_are_ids:
            return df
        id_lookup_df = self.texts().select(
            col("key").alias(column), col("doc_id").alias("_id")
        )
        return (
            df.join(measured(id_lookup_df), column)
            .drop(column)
            .withColumnRenamed("_id", column)
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Project a subset of ``rows`` back to the original input columns and names."""
        return df.select(*_internal_column_names(self.names)).toDF(*self.names)


def _internal_column_names(names: list[str]) -> list[str]:
    preserved_names = {names.index(name): name for name in ("doc_id", "text")}
    return [
        preserved_names.get(index, f"column_{index}") for index in range(len(names))
    ]
