"""Split a batch of texts on ASCII whitespace and store the words as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerload.llm.arrays import (
    get_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WHITESPACE_TO_SPACE_LOWER = _WHITESPACE_TO_SPACE.lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space or one of the controls from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds every word followed by one space. ``starts`` holds each word's byte offset, and
    ``first`` the index of each text's first word. Both have a trailing entry that marks the end.
    """

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> WordBatch:
        """Split non-null texts into words. ``lower`` lowercases ASCII letters only."""
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        raw, offsets = get_bytes_and_offsets(padded)
        is_space = is_whitespace(raw)
        is_boundary = np.diff(is_space, prepend=True)
        starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        data = (
            raw[is_boundary | ~is_space]
            .tobytes()
            .translate(_WHITESPACE_TO_SPACE_LOWER if lower else _WHITESPACE_TO_SPACE)
        )
        return cls(
            data, sizes_to_offsets(ends - starts + 1), np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each non-empty range of words, joined by single spaces."""
        data, hash_fn = self.data, xxhash.xxh64_intdigest
        bounds = zip(
            self.starts[starts].tolist(), (self.starts[ends] - 1).tolist(), strict=True
        )
        return np.array(
            [hash_fn(data[start:end], seed) for start, end in bounds], np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two integers."""
        padded = self.data + bytes(16)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        low = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        high = uint64_view[starts + 8] & _LOW_BYTE_MASKS.take(sizes - 8, mode="clip")
        hashes = mix64(mix64(low) * (2 * sizes + 1).view(np.uint64) + high)
        long_word_indices = np.flatnonzero(sizes > 16)
        hashes[long_word_indices] = self.xxh64(long_word_indices, long_word_indices + 1)
        return hashes
