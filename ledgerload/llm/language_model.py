"""Train a variable-length Markov model on a corpus, and score documents with it.

A text is tokenized into its words, with ASCII letters lowercased, plus one end token. All counts
are exact and cover every training document. The model consists of two tables of unbounded size:

- The root, a unigram distribution over the whole vocabulary with add-one smoothing.
- The suffix tree of all n-grams that occur at least ``min_count`` times. It is built level by
  level, and an n-gram is counted only if both of its (n-1)-grams may be frequent.

Each level has at most ``1 / min_share`` n-grams with a relative frequency of ``min_share`` or more.
This head of the distribution is broadcast for scoring; rarer words and n-grams are joined instead.

Partial counts and lookups are larger than the texts, and their number per token grows with the
corpus. Both are therefore shuffled in passes sized to a fixed fraction of the token count, and each
pass releases its shuffle data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log10,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerload.llm.arrays import (
    Batches,
    as_binary,
    as_lists,
    get_bytes_and_offsets,
    columns_to_numpy,
    sizes_to_offsets,
    run_offsets,
    rebatch_by_size,
)
from ledgerload.llm.bloom import BloomFilter
from ledgerload.llm.corpus import Corpus, select_texts
from ledgerload.llm.frames import measured, stored, workspace
from ledgerload.llm.suffix_tree import (
    estimate,
    hash_ngrams,
    iter_ngrams_by_level,
    is_marked_with_previous,
)
from ledgerload.llm.words import WordBatch
from ledgerload.operators.frames import union_all

_END_TOKEN = 0
_TOKEN_COUNT_SCHEMA = "code bigint, count bigint"
_TALLY_VALUES, _TALLY_ROWS = 1 << 22, 1 << 16
_NGRAM_SCHEMA = "code bigint, context bigint, parent bigint, count bigint"
_MIN_BUCKETS, _BUCKET_TOKENS = 1 << 10, 1 << 19
# Shuffle budget for one pass, in records per corpus token.
_PASS_TALLIES, _PASS_LOOKUPS = 0.5, 0.2
_PARTIAL_SCORE_SCHEMA = (
    "key bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, lift double, "
    "rare array<bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. N-grams in ``tree`` with ``count >= head_count`` are also in ``levels``."""

    vocabulary: DataFrame
    tree: DataFrame
    levels: list[pd.DataFrame]
    train_tokens: int
    distinct_tokens: int
    head_count: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per row of ``documents``, with the log10 probability of its full text.

        ``score`` uses the full model and ``base_score`` only the root. ``n_tokens`` includes the
        end token, and ``n_known`` counts the tokens seen in training. All out-of-vocabulary words
        are treated as the same token.

        A null or empty text consists of only the end token. Null ids and duplicate rows are scored
        normally. Other columns are not read.
        """
        sc = documents.sparkSession.sparkContext
        texts = Corpus.of(documents).texts()
        is_rare = col("count") < self.head_count
        rare_words = self.vocabulary.where(is_rare)
        is_rare_ngram = is_rare & (col("lift") != 0)
        rare_ngrams = self.tree.where(is_rare_ngram).select("code", "lift")
        rare_entries = rare_words.unionByName(rare_ngrams, allowMissingColumns=True)
        rare_filter = BloomFilter.of(rare_ngrams)
        head = sc.broadcast(self.levels)
        tail_filter = sc.broadcast(rare_filter)
        score_batches = partial(_partial_scores, head, tail_filter)
        rare_lookup = measured(rare_entries)

        rare_occurrences = _total_count(rare_words) + _total_count(
            self.tree.where(is_rare_ngram)
        )
        lookups_per_token = rare_occurrences / max(
            self.train_tokens, 1
        ) + rare_filter.false_share * len(self.levels[1:])
        num_passes = max(
            math.ceil(min(lookups_per_token, len(self.levels)) / _PASS_LOOKUPS), 1
        )
        splits = (
            texts.where(pmod(xxhash64("key"), num_passes) == n)
            for n in range(num_passes)
        )
        return union_all(
            self._completed(
                split.mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA), rare_lookup
            )
            for split in splits
        )

    def _completed(
        self, partial_scores: DataFrame, rare_lookup: DataFrame
    ) -> DataFrame:
        """Add rare word and n-gram contributions to the partial scores and materialise them."""
        # The lookups are larger than the texts. To avoid storing them, attach each document's
        # partial score to its first lookup row.
        fields = "doc_id", "n_tokens", "n_known", "log_counts", "lift"
        lookups = partial_scores.select(
            "*", posexplode_outer("rare").alias("place", "code")
        )
        head_score = when(zeroifnull("place") == 0, struct(*fields)).alias("carried")
        totals = (
            lookups.select("key", "code", head_score)
            .join(rare_lookup, "code", "left")
            .groupBy("key")
            .agg(
                *(F.max(col("carried")[name]).alias(name) for name in fields),
                count("count").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
                F.sum("lift").alias("rare_lift"),
            )
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        base_score = log_counts - col("n_tokens") * log_total
        return stored(
            totals.select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("rare_known")).alias("n_known"),
                base_score.alias("base_score"),
                (base_score + col("lift") + zeroifnull("rare_lift")).alias("score"),
            )
        )


def train_language_model(
    documents: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 4,
    min_share: float = 5e-7,
    prior: float = 20.0,
    discount: float = 0.75,
    min_gain: float = 2.0,
) -> LanguageModel:
    """Train a model with contexts of up to ``max_depth`` tokens on all rows of ``documents``.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    Those with a relative frequency of at least ``min_share`` are broadcast, which speeds up scoring
    without affecting the scores.
    The last three arguments are passed to :func:`~ledgerload.llm.suffix_tree.estimate`.

    Null texts are treated as empty, and rows are not deduplicated. With no documents the model
    contains only the out-of-vocabulary token, so every text scores 0.
    """
    texts = select_texts(documents).select("text")
    partial_counts = texts.mapInArrow(_partial_token_counts, _TOKEN_COUNT_SCHEMA)
    vocabulary = stored(
        partial_counts.groupBy("code").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    frequent_words = vocabulary.where(col("count") >= min_count)
    with closing(
        _counts_by_level(texts, frequent_words, total_tokens, max_depth, min_count)
    ) as counts:
        tree = estimate(
            counts,
            total_tokens + distinct_tokens + 1,
            prior=prior,
            discount=discount,
            min_gain=min_gain,
        )

    head_count = max(min_count, math.ceil(min_share * total_tokens))
    head = tree.where(col("count") >= head_count)
    levels = [
        _collect_indexed_by_code(head.where(col("depth") == depth))
        for depth in range(max_depth + 1)
    ]
    return LanguageModel(
        vocabulary, tree, levels, total_tokens, distinct_tokens, head_count
    )


def _total_count(ngrams: DataFrame) -> int:
    return ngrams.agg(zeroifnull(F.sum("count"))).first()[0]


def _counts_by_level(
    texts: DataFrame,
    frequent_words: DataFrame,
    total_tokens: int,
    max_depth: int,
    min_count: int,
) -> Iterator[DataFrame]:
    """Yield ``frequent_words``, then the frequent n-grams of each level.

    Each n-gram level stays materialised only until the next one is requested.
    """
    buckets = max(_MIN_BUCKETS, total_tokens // _BUCKET_TOKENS)

    def plan_next_level(previous_level: DataFrame) -> tuple[Broadcast, int]:
        frequent_filter = BloomFilter.of(previous_level)
        candidates_per_token = min(
            _total_count(previous_level) / max(total_tokens, 1)
            + frequent_filter.false_share,
            1,
        )
        num_passes = max(math.ceil(candidates_per_token / _PASS_TALLIES), 1)
        return texts.sparkSession.sparkContext.broadcast(frequent_filter), num_passes

    yield frequent_words
    frequent_filter, num_passes = plan_next_level(frequent_words)
    for depth in range(1, max_depth + 1):
        with workspace() as store:
            count_batches = partial(
                _partial_ngram_counts, frequent_filter, depth, buckets, num_passes
            )
            pass_counters = (
                partial(count_batches, pass_index) for pass_index in range(num_passes)
            )
            ngrams = union_all(
                store(_count_frequent_ngrams(texts, counter, min_count))
                for counter in pass_counters
            )
            frequent_filter.destroy()
            yield ngrams
            if depth < max_depth:
                frequent_filter, num_passes = plan_next_level(ngrams)


def _count_frequent_ngrams(
    texts: DataFrame, count_batches: Callable, min_count: int
) -> DataFrame:
    """Count the frequent n-grams of one pass.

    Most partial counts are 1, so they are packed into binary buckets for the shuffle.
    """
    partial_counts = texts.mapInArrow(count_batches, "bucket bigint, tallies binary")
    return partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_and_filter_counts(bucket, min_count), _NGRAM_SCHEMA
    )


def _collect_indexed_by_code(level: DataFrame) -> pd.DataFrame:
    return level.drop("depth").toArrow().to_pandas().set_index("code")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hash codes and the offsets of the texts within it."""
    words = WordBatch.of(texts, lower=True)
    codes = np.insert(words.hashes().view(np.int64), words.first[1:], _END_TOKEN)
    return codes, words.first + np.arange(len(words.first))


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer a few million values so that map-side aggregation emits few rows per common value."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + array.size) >= _TALLY_VALUES:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)


def _partial_token_counts(batches: Batches) -> Batches:
    for tokens in _buffer_arrays(
        _tokenize(batch["text"])[0] for batch in rebatch_by_size(batches, "text")
    ):
        codes, counts = np.unique(tokens, return_counts=True)
        yield from pa.table({"code": codes, "count": counts}).to_batches(_TALLY_ROWS)


def _sum_counts_by_code(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes and an aggregated (context, parent, count) row for each."""
    codes = hash_ngrams(tallies[:, 0], tallies[:, 1])
    order = np.argsort(codes)
    starts = run_offsets(codes[order])[:-1]
    totals = tallies.take(order[starts], axis=0)
    totals[:, 2] = np.add.reduceat(tallies[order, 2], starts)
    return codes[order[starts]], totals


def _partial_ngram_counts(
    frequent_filter: Broadcast,
    depth: int,
    buckets: int,
    num_passes: int,
    number: int,
    batches: Batches,
) -> Batches:
    """Yield partial counts for pass ``number``. All occurrences of an n-gram hash to one pass."""

    def extract_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = _tokenize(batch["text"])
        *_, (codes, is_complete) = iter_ngrams_by_level(tokens, offsets[:-1], depth)
        indices = np.flatnonzero(
            is_marked_with_previous(
                is_complete & frequent_filter.value.may_hold(codes), offsets[:-1]
            )
        )
        indices = indices[(codes[indices - 1] + codes[indices]) % num_passes == number]
        return np.column_stack(
            [codes[indices - 1], codes[indices], np.ones(len(indices), np.int64)]
        )

    for codes, partial_counts in map(
        _sum_counts_by_code,
        _buffer_arrays(map(extract_candidates, rebatch_by_size(batches, "text"))),
    ):
        bucket_ids = (codes >> 32) * buckets >> 32
        offsets = run_offsets(bucket_ids)
        packed = as_binary(partial_counts.ravel(), offsets * partial_counts.shape[1])
        output_batch = pa.record_batch(
            {"bucket": bucket_ids[offsets[:-1]], "tallies": packed}
        )
        yield from rebatch_by_size([output_batch], "tallies")


def _merge_and_filter_counts(bucket: pa.Table, min_count: int) -> pa.Table:
    data, _ = get_bytes_and_offsets(bucket["tallies"].combine_chunks())
    codes, totals = _sum_counts_by_code(data.view(np.int64).reshape(-1, 3))
    is_frequent = totals[:, 2] >= min_count
    contexts, parents, counts = totals[is_frequent].T
    return pa.table(
        {
            "code": codes[is_frequent],
            "context": contexts,
            "parent": parents,
            "count": counts,
        }
    )


def _partial_scores(
    head: Broadcast, tail_filter: Broadcast, batches: Batches
) -> Batches:
    """Yield partial scores from the broadcast head, with the rare words and n-grams to look up."""
    levels = head.value
    # A code missing from a level gets index -1, which selects the appended zero.
    log_counts = np.append(np.log10(levels[0]["count"].to_numpy() + 1), 0.0)
    lifts = [np.append(level["lift"].to_numpy(), 0.0) for level in levels]
    for batch in rebatch_by_size(batches, "text"):
        tokens, offsets = _tokenize(batch["text"])
        word_indices = levels[0].index.get_indexer(tokens)
        text_starts = offsets[:-1]
        ngrams, is_complete = map(
            np.stack,
            zip(*iter_ngrams_by_level(tokens, text_starts, len(levels)), strict=True),
        )
        lift = lifts[0][word_indices]
        needs_lookup = np.zeros(ngrams.shape, bool)
        needs_lookup[0] = word_indices < 0
        for depth in range(1, len(levels)):
            indices = np.where(
                is_complete[depth], levels[depth].index.get_indexer(ngrams[depth]), -1
            )
            lift += lifts[depth][indices]
            needs_lookup[depth] = (
                is_complete[depth]
                & (indices < 0)
                & tail_filter.value.may_hold(ngrams[depth])
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    word_indices >= 0, text_starts, dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[word_indices], text_starts),
                "lift": np.add.reduceat(lift, text_starts),
                "rare": as_lists(
                    ngrams.T[needs_lookup.T],
                    sizes_to_offsets(needs_lookup.sum(axis=0))[offsets],
                ),
            }
        )
