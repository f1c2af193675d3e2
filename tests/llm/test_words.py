"""Test the array helpers against pure-Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerload.llm.arrays import (
    rolling_hashes,
    rebatch_by_size,
    rebatch_by_group,
    sliding_argmin,
)
from ledgerload.llm.chunk_dedup import GEAR, gear_hashes
from ledgerload.llm.words import WordBatch
from tests.llm import by_hand

hypothesis_settings = settings(deadline=None, database=None)
texts_strategy = st.lists(
    st.text("aAb é\x00\n\t\u00a0", max_size=60), min_size=1, max_size=6
)


@hypothesis_settings
@given(texts_strategy, st.booleans())
def test_word_batch_tokenizes_and_hashes_words(texts, lower):
    batch = WordBatch.of(pa.array(["skipped", *texts]).slice(1), lower=lower)
    expected = [by_hand.words(text, lower) for text in texts]
    all_words = [word for words in expected for word in words]
    assert batch.counts.tolist() == [*map(len, expected)]
    assert batch.data.decode() == "".join(f"{word} " for word in all_words)
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


@hypothesis_settings
@given(texts_strategy)
def test_gear_hash_resets_for_each_text(texts):
    expected = []
    for text in texts:
        state = 0
        for byte in "".join(f"{word} " for word in by_hand.words(text)).encode():
            expected += [state] * (byte == 0x20)
            state = ((state << 1) + int(GEAR[byte])) % 2**16
    assert gear_hashes(WordBatch.of(pa.array(texts))).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_sliding_argmin_and_rolling_hashes(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    array = np.array(values, np.uint64)
    expected_argmins = [
        i + window.index(min(window)) for i, window in enumerate(windows)
    ]
    assert sliding_argmin(array, width).tolist() == expected_argmins
    hashes = rolling_hashes(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_rebatching_preserves_all_rows():
    text_batch = pa.record_batch({"text": ["a" * size for size in (0, 3, 40, 0, 2, 9)]})
    assert [
        len(batch)
        for batch in rebatch_by_size([text_batch, text_batch.slice(0, 0)], "text", 10)
    ] == [3, 3]
    batches = [
        pa.record_batch({"n": values}) for values in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    groups = [batch["n"].to_pylist() for batch in rebatch_by_group(batches, "n")]
    assert groups == [[1], [2, 2, 2, 2, 3], [4, 4]]
