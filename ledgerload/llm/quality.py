"""Score document quality with a naive Bayes support vector machine (NBSVM).

Features are binary indicators for unigrams and bigrams of words and word shapes. A shape encodes
case, digits, punctuation and whether the word repeats the previous one, which distinguishes junk
from prose even when every word is out of vocabulary. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from ledgerload.llm.arrays import (
    Batches,
    as_binary,
    changes,
    columns_to_numpy,
    mix64,
    sizes_to_run_ids,
    rebatch_by_size,
)
from ledgerload.llm.corpus import select_texts
from ledgerload.llm.frames import bounded_sample, workspace
from ledgerload.llm.nbsvm import fit_nbsvm
from ledgerload.llm.words import WordBatch

_FEATURE_BITS = 21
_NUM_FEATURES = 1 << _FEATURE_BITS

# Maps each byte to its word-shape character class. Non-ASCII bytes count as lowercase letters.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class QualityModel:
    """A trained linear classifier with a fixed-size vector of hashed feature weights and a bias."""

    weights: Broadcast
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that the full text has label 1.

        Null is treated as empty text and scored from the bias alone.
        """
        weights, bias = self.weights, self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
            margins = [_margins(weights.value, batch["text"]) for batch in batches]
            return pa.array(
                np.exp(-np.logaddexp(0, -bias - np.concatenate([[], *margins])))
            )

        return arrow_udf(score_batch, "double")(coalesce(text.cast("string"), lit("")))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
        texts_df = select_texts(documents)
        return texts_df.select("doc_id", self.probability(col("text")).alias("score"))

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self.probability(col("text")) >= threshold)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_example_bytes: int = 64 * 1024 * 1024,
) -> QualityModel:
    """Train a classifier on full document texts and ``labels`` (``doc_id``, ``label`` of 0 or 1).

    Training uses a sample of at most ``max_examples`` labelled documents, whose features total at
    most ``max_example_bytes``. Sampling is hash-based, so it is independent of partitioning.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id are resolved by
    majority vote, and ties are dropped. Duplicate rows count once. With a single class, every text
    scores as that class; with no labelled documents, every text scores 0.5. Other columns are not
    read.
    """
    texts_df = select_texts(documents)
    majority_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("mean"))
        .filter("mean != 0.5")
        .select("doc_id", F.round("mean").cast("int").alias("label"))
    )
    with workspace() as store:
        matched_df = store(
            majority_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
        )
        sample_df = broadcast(bounded_sample(matched_df, max_examples, "doc_id"))
        labelled_df = texts_df.join(sample_df, "doc_id").select(
            xxhash64("doc_id", "text").alias("draw"), "label", "text"
        )
        examples_df = store(
            labelled_df.mapInArrow(
                _featurize_examples, "draw bigint, label int, features binary"
            )
        )
        train_set = _sample_examples(
            examples_df, max_examples, max_example_bytes
        ).toArrow()

    train_set = train_set.sort_by("draw")
    features = [
        np.frombuffer(example.as_buffer(), np.int32)
        for example in train_set["features"]
    ]
    weights, bias = fit_nbsvm(
        features, train_set["label"].to_numpy(), _NUM_FEATURES, cost
    )
    sc = documents.sparkSession.sparkContext
    return QualityModel(sc.broadcast(weights.astype(np.float32)), bias)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the per-text offsets."""
    words = WordBatch.of(texts)
    hashes = words.hashes()
    text_ids = sizes_to_run_ids(words.counts)
    is_first_word = changes(text_ids)

    char_classes = np.frombuffer(words.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    first_pos = words.starts[:-1]
    last_pos = words.starts[1:] - 2
    shapes = changes(hashes, text_ids).astype(np.uint64)
    for pos in (first_pos, (first_pos + last_pos) // 2, last_pos):
        shapes = shapes << 8 | char_classes[pos]

    ngrams = []
    for tokens in (hashes, mix64(shapes)):
        ngrams += [
            tokens,
            tokens + mix64(np.where(is_first_word, 0, np.roll(tokens, 1))),
        ]
    feature_indices = (np.stack(ngrams) >> (64 - _FEATURE_BITS)).view(np.int64)
    pairs = np.sort(text_ids << _FEATURE_BITS | feature_indices, axis=None)
    pairs = pairs[changes(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (pairs & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def _margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    features, offsets = ngram_features(texts)
    feature_counts = np.diff(offsets)
    weight_sums = np.bincount(
        sizes_to_run_ids(feature_counts), weights[features], len(texts)
    )
    return weight_sums / np.sqrt(np.maximum(feature_counts, 1))


def _featurize_examples(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        features = as_binary(*ngram_features(batch["text"]))
        yield batch.select(["draw", "label"]).append_column("features", features)


def _sample_examples(
    examples_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the distinct examples with the lowest ``draw`` hashes that fit within both limits."""
    sizes = examples_df.groupBy("draw").agg(
        F.max(octet_length("features")).alias("size")
    )
    hashes, sizes = columns_to_numpy(
        sizes.orderBy("draw").limit(max_examples).toArrow(), "draw", "size"
    )
    sampled_hashes = hashes[np.cumsum(sizes) <= max_bytes]
    is_sampled = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    return examples_df.filter(is_sampled).dropDuplicates(["draw"])
