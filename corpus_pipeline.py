"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage processes full texts and accepts empty input. All
but the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerload.llm.decontamination import find_contamination
from ledgerload.llm.queries import packing_manifest, fit_quality_model, read_table
from ledgerload.llm.simhash import find_near_duplicates
from ledgerload.llm.suffix_dedup import find_repeated_passages
from ledgerload.scratch import create_scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If no
    document has a label, all documents are kept.
    """
    return fit_quality_model(docs, read_table(spark, data_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents within SimHash Hamming distance 4, keeping the lowest id per cluster.

    Duplicate rows form one cluster, as do all null and empty texts. Null ids sort last.
    """
    return find_near_duplicates(docs, shingle_words=4, max_distance=4).documents()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document with them.

    Documents that lose all their words, such as duplicate rows, are dropped. Texts that were
    already null or empty are kept. ``n_chars`` is updated for modified texts.
    """
    return find_repeated_passages(docs, min_words=50).documents(length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, either verbatim or with substituted values.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences that each match the corpus's source mixture.

    A null or empty text contributes only its end token. Duplicate rows are packed separately.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage's output is written to the shared scratch folder as Parquet and read back. Once it is
    written, the stage's temporary data and the previous stage's output are deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, data_dir)
            result.write.parquet(f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(f"{folder.path}/{name}")
        previous_folder = folder
    return docs
