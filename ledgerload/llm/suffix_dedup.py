"""Find passages that repeat across documents with a sparse suffix array.

One suffix is sampled from each window of ``min_words`` words: the minimizer, whose prefix of a few
words (its *head*) has the smallest hash (Grabowski and Raniszewski, "Sampling the suffix array with
minimizers", 2015). Sampling depends only on content, so all copies of a passage select the same
suffix, and no match is lost even though only about one suffix in sixteen is sampled.

1. Scan for heads that occur in multiple documents. No other suffix can match.
2. Sort the suffixes with those heads, each with its left and right context.
3. Compare adjacent suffixes and extend their matches in both directions.

Each task first runs steps 2 and 3 on its own partition, so that few copies of a common passage are
shuffled. Both steps then run globally on the remaining suffixes.

The global sort is range-partitioned, so suffixes with the same head can span many partitions. A
task cannot resolve a run of adjacent suffixes that may continue in the next partition. The few
suffixes in such runs are re-sorted by left context. Any still unresolved are compared by digest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from ledgerload.llm.arrays import (
    Batches,
    as_binary,
    get_bytes_and_offsets,
    changes,
    columns_to_numpy,
    mix64,
    rolling_hashes,
    run_offsets,
    rebatch_by_size,
    sliding_argmin,
)
from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import find_cross_document_duplicates, workspace
from ledgerload.llm.passages import RepeatedPassages
from ledgerload.llm.words import WordBatch
from ledgerload.operators.frames import union_all

# ``open`` is a mask of unresolved passages, indexed by the number of words left of the head.
_SUFFIX_SCHEMA = (
    "head bigint, after binary, before binary, open binary, key bigint, position int"
)
_MATCH_SCHEMA = "key bigint, start bigint, end bigint"
_RESULT_SCHEMA = f"{_MATCH_SCHEMA}, unsettled struct<{_SUFFIX_SCHEMA}>"
_SUFFIX_BATCH_SIZE = 20_000


def find_repeated_passages(
    documents: DataFrame, *, min_words: int = 50, head_words: int = 20
) -> RepeatedPassages:
    """Mark every word in a ``min_words``-word window that also occurs in an earlier document.

    Documents are ordered by ``doc_id``, nulls last, and the first one keeps the passage. Words must
    match exactly, but the whitespace between them may differ. They are compared by 32-bit hash, so
    one match in four billion extends a word too far. ``head_words`` only affects performance.

    Null, empty and short texts are ignored, as are repeats within one document. Long texts are not
    truncated. Among duplicate rows, the first keeps its text. Other columns are not read, and empty
    input gives an empty result.
    """
    if not 0 < head_words < min_words:
        raise ValueError("head_words must be positive and less than min_words")
    corpus = Corpus.of(documents)
    shape = _PassageShape(head_words, min_words - head_words)
    texts = corpus.texts().select("key", "text")
    with workspace() as store:
        heads = store(
            texts.mapInArrow(
                partial(_extract_heads, shape), "digest bigint, key bigint"
            )
        )
        shared_heads = find_cross_document_duplicates(heads, store)
        heads_by_doc = store(
            shared_heads.groupBy("key").agg(collect_list("digest").alias("heads"))
        )
        candidates = texts.join(heads_by_doc.hint("merge"), "key")
        local_results = store(
            candidates.mapInArrow(partial(_local_matches, shape), _RESULT_SCHEMA)
        )
        right_sorted = _get_unresolved_suffixes(local_results).orderBy(
            "head", "after", "key", "position"
        )
        right_results = store(
            right_sorted.mapInArrow(partial(_rightward_matches, shape), _RESULT_SCHEMA)
        )
        left_sorted = _get_unresolved_suffixes(right_results).orderBy(
            "head", "before", "key", "position"
        )
        schema = f"{_MATCH_SCHEMA}, digest bigint"
        left_results = store(
            left_sorted.mapInArrow(partial(_leftward_matches, shape), schema)
        )

        digest_matches = find_cross_document_duplicates(
            left_results.filter("digest IS NOT NULL"), store
        )
        matches = (
            local_results.filter("unsettled IS NULL"),
            right_results.filter("unsettled IS NULL"),
            left_results.filter("digest IS NULL"),
            digest_matches.filter("key > first_key"),
        )
        spans = union_all(df.select("key", "start", "end") for df in matches)
        return RepeatedPassages.of(corpus, spans, min_words)


def _get_unresolved_suffixes(results: DataFrame) -> DataFrame:
    return results.filter("unsettled IS NOT NULL").select("unsettled.*")


@dataclass(frozen=True)
class _PassageShape:
    """Passage size in words: a ``head`` plus ``reach`` context words split between its sides."""

    head: int
    reach: int


def _minimisers(
    shape: _PassageShape, words: WordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each minimizer's head hash, word index, and min and max left context length."""
    heads = rolling_hashes(hashes, shape.head)
    window_starts = words.windows(shape.head + shape.reach)
    window_minimizers = sliding_argmin(heads >> 32, shape.reach + 1)[window_starts]
    runs = run_offsets(window_minimizers)
    positions = window_minimizers[runs[:-1]]
    return (
        heads[positions].view(np.int64),
        positions,
        positions - window_starts[runs[1:] - 1],
        positions - window_starts[runs[:-1]],
    )


def _extract_heads(shape: _PassageShape, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        words = WordBatch.of(batch["text"])
        heads, positions, _, _ = _minimisers(shape, words, words.hashes())
        keys = batch["key"].to_numpy()[words.text_of(positions)]
        is_run_start = changes(heads, keys)
        yield pa.record_batch(
            {"digest": heads[is_run_start], "key": keys[is_run_start]}
        )


def _extract_suffixes(shape: _PassageShape, batches: Batches) -> Batches:
    """Yield suffixes with shared heads. Context runs outward and is zeroed past their passages."""
    offsets = np.arange(shape.reach)
    left_lengths = np.arange(shape.reach + 1)
    for batch in rebatch_by_size(batches, "text", 1 << 21):
        words = WordBatch.of(batch["text"])
        hashes = words.hashes()
        minimizers = _minimisers(shape, words, hashes)
        shared_indices = np.flatnonzero(
            np.isin(minimizers[0], batch["heads"].flatten().to_numpy())
        )
        codes = hashes.astype(np.uint32)
        for chunk in np.array_split(
            shared_indices, len(shared_indices) // _SUFFIX_BATCH_SIZE + 1
        ):
            heads, positions, min_left, max_left = (
                column[chunk] for column in minimizers
            )
            after = codes.take(positions[:, None] + shape.head + offsets, mode="clip")
            after[offsets >= shape.reach - min_left[:, None]] = 0
            before = codes.take(positions[:, None] - 1 - offsets, mode="clip")
            before[offsets >= max_left[:, None]] = 0
            text_indices = words.text_of(positions)
            yield pa.record_batch(
                {
                    "head": heads,
                    "after": _matrix_to_binary(after),
                    "before": _matrix_to_binary(before),
                    "open": _matrix_to_binary(
                        (min_left[:, None] <= left_lengths)
                        & (left_lengths <= max_left[:, None])
                    ),
                    "key": batch["key"].take(text_indices),
                    "position": (positions - words.first[text_indices]).astype(
                        np.int32
                    ),
                }
            )


def _local_matches(shape: _PassageShape, batches: Batches) -> Batches:
    """Yield matches within one partition, and the suffixes that still have unresolved passages."""
    for batch in filter(len, _extract_suffixes(shape, batches)):
        order = pc.sort_indices(
            batch, [("head", "ascending"), ("after", "ascending")]
        ).to_numpy()
        head, after, before, is_unresolved, key = _unpack_suffixes(batch.take(order))
        is_duplicate, _ = _extended_matches(head, after, before, is_unresolved, key)
        inverse_order = np.argsort(order)
        yield from _build_result_batches(
            shape,
            batch,
            is_duplicate[inverse_order],
            (is_unresolved & ~is_duplicate)[inverse_order],
        )


def _rightward_matches(shape: _PassageShape, batches: Batches) -> Batches:
    """Yield the matches and unresolved suffixes of each batch sorted by right context."""
    for batch in filter(len, batches):
        yield from _build_result_batches(
            shape, batch, *_extended_matches(*_unpack_suffixes(batch))
        )


def _build_result_batches(
    shape: _PassageShape,
    suffixes: pa.RecordBatch,
    is_duplicate: np.ndarray,
    is_unresolved: np.ndarray,
) -> Batches:
    """Yield batches whose rows hold either a span or an unresolved suffix in ``unsettled``."""
    unresolved = suffixes.set_column(
        suffixes.column_names.index("open"), "open", _matrix_to_binary(is_unresolved)
    )
    unresolved = unresolved.filter(is_unresolved.any(axis=1)).to_struct_array()
    spans = _build_spans(shape, suffixes, is_duplicate)
    yield spans.append_column("unsettled", pa.nulls(len(spans), unresolved.type))
    null_spans = dict.fromkeys(
        spans.column_names, pa.nulls(len(unresolved), pa.int64())
    )
    yield pa.record_batch(null_spans | {"unsettled": unresolved})


def _leftward_matches(shape: _PassageShape, batches: Batches) -> Batches:
    """Yield matches in batches sorted by left context, and unresolved passages with a digest."""
    for batch in filter(len, batches):
        head, after, before, is_unresolved, key = _unpack_suffixes(batch)
        flipped_masks = _extended_matches(
            head, before, after, np.fliplr(is_unresolved), key
        )
        is_duplicate, is_unresolved = map(np.fliplr, flipped_masks)
        spans = _build_spans(shape, batch, is_duplicate)
        yield spans.append_column("digest", pa.nulls(len(spans), pa.int64()))

        rows, left_lengths = np.nonzero(is_unresolved)
        left_digest = _prefix_digests(head, before)[rows, left_lengths]
        digest = (
            mix64(left_digest)
            ^ _prefix_digests(head, after)[rows, shape.reach - left_lengths]
        )
        start = batch["position"].to_numpy()[rows] - left_lengths
        end = start + shape.head + shape.reach
        yield pa.record_batch(
            {
                "key": key[rows],
                "start": start,
                "end": end,
                "digest": digest.view(np.int64),
            }
        )


def _extended_matches(
    head: np.ndarray,
    sort_context: np.ndarray,
    other_context: np.ndarray,
    is_unresolved: np.ndarray,
    key: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the passages found in an earlier document and of those still unresolved.

    Only unresolved passages are checked, and mask columns are indexed by ``other_context`` length.
    The suffixes are sorted by ``sort_context``, so those with a long enough common prefix on that
    side form a contiguous run. Suffixes in a run that also match on the other side are duplicates,
    even if they are not adjacent. The first and last runs may continue in another batch.
    """
    reach = sort_context.shape[1]
    digests = _prefix_digests(head, other_context)
    key_order = np.argsort(key)
    lcp_lengths = np.logical_and.accumulate(
        sort_context == np.roll(sort_context, 1, axis=0), axis=1
    ).sum(axis=1)
    lcp_lengths[changes(head)] = -1
    is_duplicate = np.zeros_like(is_unresolved)
    in_boundary_run = np.zeros_like(is_unresolved)
    for length in range(reach + 1):
        run_ids = np.cumsum(lcp_lengths < reach - length)
        rows = key_order[is_unresolved[key_order, length]]
        rows = rows[np.lexsort((digests[rows, length], run_ids[rows]))]
        group_offsets = run_offsets(run_ids[rows], digests[rows, length])
        is_duplicate[rows, length] = key[rows] > np.repeat(
            key[rows[group_offsets[:-1]]], np.diff(group_offsets)
        )
        in_boundary_run[:, length] = (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
    return is_duplicate, is_unresolved & in_boundary_run & ~is_duplicate


def _prefix_digests(head: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash each head with every prefix of its codes, starting with the empty prefix."""
    digests = [head.view(np.uint64)]
    for column in codes.T:
        digests.append(mix64(digests[-1] + column))
    return np.stack(digests, axis=1)


def _build_spans(
    shape: _PassageShape, suffixes: pa.RecordBatch, is_duplicate: np.ndarray
) -> pa.RecordBatch:
    """Merge duplicate passages into spans.

    A suffix's passages always overlap at its head, and often overlap those of the next row.
    """
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    key, position = (
        column[rows] for column in columns_to_numpy(suffixes, "key", "position")
    )
    start = position - shape.reach + is_duplicate[rows, ::-1].argmax(axis=1)
    end = position - is_duplicate[rows].argmax(axis=1) + shape.head + shape.reach
    is_span_start = changes(key)
    is_span_start[1:] |= (start[1:] < start[:-1]) | (start[1:] > end[:-1])
    end = np.maximum.reduceat(end, np.flatnonzero(is_span_start))
    return pa.record_batch(
        {"key": key[is_span_start], "start": start[is_span_start], "end": end}
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return as_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_suffixes(suffixes: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    after, before, is_unresolved = (
        get_bytes_and_offsets(suffixes[name])[0].view(dtype).reshape(len(suffixes), -1)
        for name, dtype in (("after", np.uint32), ("before", np.uint32), ("open", bool))
    )
    return (
        suffixes["head"].to_numpy(),
        after,
        before,
        is_unresolved,
        suffixes["key"].to_numpy(),
    )
