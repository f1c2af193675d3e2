"""Find duplicate text using content-defined chunking.

A rolling gear hash is computed over the text (Xia et al., "Ddelta", 2014). A chunk ends after each
word whose hash is the minimum of ``window`` consecutive words. Boundaries depend only on nearby text,
so an insertion shifts only the adjacent ones. Unlike testing the hash against a mask, using the
minimum also bounds how much of a passage can fall outside its complete chunks.

Chunks of a few words often repeat by chance, and in a large corpus nearly all of them do. A chunk
therefore counts as a duplicate only together with its neighbours: their digests are combined into
the digest of a *run*, and the entire run must occur in a single earlier document.

Only digests are shuffled, and a run's first document is found by aggregation, which tolerates skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerload.llm.arrays import (
    Batches,
    changes,
    columns_to_numpy,
    mix64,
    sizes_to_offsets,
    range_hashes,
    concat_ranges,
    rebatch_by_size,
    sliding_argmin,
)
from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import find_cross_document_duplicates, workspace
from ledgerload.llm.passages import RepeatedPassages
from ledgerload.llm.words import WordBatch

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16
_DIGEST_SCHEMA = "key bigint, start int, end int, digest bigint"


def find_repeated_chunks(
    documents: DataFrame, *, window: int = 10, min_run_words: int = 25
) -> RepeatedPassages:
    """Find runs of chunks with at least ``min_run_words`` words that occur in an earlier document.

    Documents are ordered by ``doc_id``, nulls last. At most ``2 * window + 6`` words at the ends of a
    duplicate passage fall outside its complete chunks, unless it starts within periodic text. The
    defaults therefore find passages of over 50 words, and some shorter ones. Spacing is ignored.

    Null, empty and short texts are not flagged, nor are repeats within a document. Long texts are
    not truncated. Among duplicate rows, the first keeps its text. Other columns are not read, and
    empty input produces an empty result.
    """
    if window < 1 or min_run_words < 1:
        raise ValueError("window and min_run_words must be positive")
    corpus = Corpus.of(documents)
    texts_df = corpus.texts().select("key", "text")
    with workspace() as store:
        runs_df = store(
            texts_df.mapInArrow(
                partial(_hash_chunk_runs, window, min_run_words), _DIGEST_SCHEMA
            )
        )
        duplicates_df = find_cross_document_duplicates(runs_df, store)
        return RepeatedPassages.of(
            corpus, duplicates_df.filter("key > first_key"), min_run_words
        )


def chunks(corpus: Corpus, window: int = 10) -> DataFrame:
    """Return each chunk's document ``key``, word range ``[start, end)`` and ``digest``."""
    return (
        corpus.texts()
        .select("key", "text")
        .mapInArrow(partial(_split_into_chunks, window), _DIGEST_SCHEMA)
    )


def gear_hashes(words: WordBatch) -> np.ndarray:
    """Return the value of ``h = (h << 1) + GEAR[byte]`` after each word, starting at 0 per text."""
    byte_hashes = GEAR.take(np.frombuffer(words.data, np.uint8))
    for span in (1, 2, 4, 8):
        byte_hashes[span:] += byte_hashes[:-span] << span
    word_ends = words.starts[1:] - 2
    hashes = byte_hashes[word_ends]

    # The batch was hashed as one text, so remove the carry-over from each text's leading words.
    leading_words = concat_ranges(
        words.first[:-1], np.minimum(words.counts, _GEAR_WINDOW_BYTES // 2)
    )
    text_starts = words.starts[words.first[words.text_of(leading_words)]]
    carry = np.where(text_starts > 0, byte_hashes[text_starts - 1], 0).astype(np.int64)
    hashes[leading_words] -= (
        carry
        << np.minimum(word_ends[leading_words] - text_starts + 1, _GEAR_WINDOW_BYTES)
    ).astype(np.uint16)
    return hashes


def _split_into_chunks(window: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        words = WordBatch.of(batch["text"])
        hashes = gear_hashes(words)
        min_indices = sliding_argmin(hashes, window)[words.windows(window)]
        min_indices = min_indices[changes(min_indices)]
        # Skip repeated minima, which would split periodic text into a tiny chunk per repetition.
        min_indices = min_indices[
            changes(hashes[min_indices], words.text_of(min_indices))
        ]

        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[min_indices + 1] = is_boundary[words.first] = True
        boundaries = np.flatnonzero(is_boundary)
        # Split periodic text at the maximum chunk size instead.
        num_chunks = (np.diff(boundaries) - 1) // window + 1
        starts = (
            np.repeat(boundaries[:-1], num_chunks)
            + concat_ranges(np.zeros_like(num_chunks), num_chunks) * window
        )
        ends = np.minimum(starts + window, np.repeat(boundaries[1:], num_chunks))
        text_indices = words.text_of(starts)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "start": (starts - words.first[text_indices]).astype(np.int32),
                "end": (ends - words.first[text_indices]).astype(np.int32),
                "digest": words.xxh64(starts, ends).view(np.int64),
            }
        )


def _hash_chunk_runs(window: int, min_words: int, batches: Batches) -> Batches:
    """Hash the shortest runs of at least ``min_words`` words that start or end at each chunk.

    These runs cover every longer run, so no others need to be hashed.
    """
    for batch in _split_into_chunks(window, batches):
        key, start, end, digest = columns_to_numpy(
            batch, "key", "start", "end", "digest"
        )
        offsets = sizes_to_offsets(end - start)
        forward_ends = np.searchsorted(offsets, offsets + min_words)
        remaining_ends = np.setdiff1d(np.arange(len(offsets)), forward_ends)
        backward_starts = (
            np.searchsorted(offsets, offsets[remaining_ends] - min_words, side="right")
            - 1
        )
        # No run is strictly nested in another, so starts and ends can be sorted independently.
        run_starts = np.sort(np.append(np.arange(len(offsets)), backward_starts))
        run_ends = np.sort(np.append(forward_ends, remaining_ends))

        valid_runs = np.flatnonzero((run_starts >= 0) & (run_ends < len(offsets)))
        valid_runs = valid_runs[
            key[run_starts[valid_runs]] == key[run_ends[valid_runs] - 1]
        ]
        run_starts = run_starts[valid_runs]
        run_ends = run_ends[valid_runs]
        yield pa.record_batch(
            {
                "key": key[run_starts],
                "start": start[run_starts],
                "end": end[run_ends - 1],
                "digest": range_hashes(
                    digest.view(np.uint64), run_starts, run_ends
                ).view(np.int64),
            }
        )
