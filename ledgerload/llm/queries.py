"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from ledgerload.llm.chunk_dedup import find_repeated_chunks
from ledgerload.llm.decontamination import find_contamination
from ledgerload.llm.language_model import train_language_model
from ledgerload.llm.licences import train_licence_model
from ledgerload.llm.neighbours import nearest_neighbours
from ledgerload.llm.packing import pack_documents
from ledgerload.llm.quality import QualityModel, train_quality_model
from ledgerload.llm.simhash import find_near_duplicates
from ledgerload.llm.suffix_dedup import find_repeated_passages
from ledgerload.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    train_url_model,
    generate_weak_labels,
)
from ledgerload.session import configure

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    documents = read_table(spark, sf_dir, "documents")
    return train_licence_model(documents).scan(documents)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on weak labels."""
    pages_df = read_table(spark, sf_dir, "pages")
    verdicts_df = train_url_model(generate_weak_labels(pages_df, URL_RULES)).judge(
        pages_df, URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = is_in_fold(2, of=7)
    model = train_language_model(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(read_table(spark, sf_dir, "documents")).report()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return packing_manifest(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    documents = read_table(spark, sf_dir, "documents")
    return find_contamination(
        documents, read_table(spark, sf_dir, "benchmark")
    ).report()


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its group."""
    groups_df = find_near_duplicates(read_table(spark, sf_dir, "documents")).report()
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    return nearest_neighbours(
        read_table(spark, sf_dir, "embeddings"), col("vec_id") % 50 == 0
    )


def repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long runs of chunks that already appear in earlier documents."""
    return find_repeated_chunks(read_table(spark, sf_dir, "documents")).report()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    documents = read_table(spark, sf_dir, "documents")
    scores_df = fit_quality_model(documents, read_table(spark, sf_dir, "labels")).score(
        documents
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out one of three folds for testing."""
    train_df = labels.filter(~is_in_fold(1, of=3)).select(
        "doc_id", col("quality").alias("label")
    )
    return train_quality_model(documents, train_df)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC-32 checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(documents, path).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
