"""Locality-sensitive keys from the binary Golay code: close fingerprints always share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within 3 bits of exactly one codeword, and
decodes to that codeword's 12-bit index. Two words at Hamming distance ``2 * r`` are both ``r`` bit
flips from a midpoint, so decoding all words within ``r`` flips of each gives them a common index
(Berkovich and El-Qawasmeh, "Reversing the error-correction scheme", 2000).

A fingerprint is split into three segments, and a key concatenates the indices of two or all three.
By the pigeonhole principle, one segment has at least a third of the differing bits, so the other
two have at most the remainder: for example, 2 of 4.
"""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np

from ledgerload.llm.arrays import sizes_to_run_ids, concat_ranges

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the code's generator polynomial.
_GENERATOR = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_CORRECTED = 3

# The bit offset and width of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


class GolayKeys:
    """Generate keys such that any two fingerprints within ``max_distance`` bits share at least one.

    At distance 4, a fingerprint gets about 29 keys of 24 bits if ``key_segments`` is 2, and about
    120 keys of 36 bits if it is 3.
    """

    def __init__(self, max_distance: int, key_segments: int):
        max_errors = max_distance
        for num_segments in range(len(_SEGMENTS), key_segments, -1):
            max_errors -= math.ceil(max_errors / num_segments)
        self._flips = math.ceil(max_errors / 2)
        self._key_segments = key_segments
        extra_weights = range(_CORRECTED + 1, _CORRECTED + self._flips + 1)
        self._errors = [
            _error_patterns(*range(_CORRECTED + 1)),
            *map(_error_patterns, extra_weights),
        ]

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys of the 64-bit fingerprints as parallel arrays of row indices and keys."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        segments = [(words, syndromes(words)) for words in segments]
        flip_allocations = product(range(self._flips + 1), repeat=self._key_segments)
        flip_allocations = [
            allocation
            for allocation in flip_allocations
            if sum(allocation) <= self._flips
        ]
        results = []
        for subset_id, segment_subset in enumerate(
            combinations(segments, self._key_segments)
        ):
            for allocation in flip_allocations:
                rows = np.arange(len(fingerprints))
                keys = np.full(len(fingerprints), subset_id)
                for (words, syndrome), flips in zip(
                    segment_subset, allocation, strict=True
                ):
                    word_indices, codeword_indices = self._decode(
                        words[rows], syndrome[rows], flips
                    )
                    rows = rows[word_indices]
                    keys = keys[word_indices] << _INDEX_BITS | codeword_indices
                results.append((rows, keys))
        rows, keys = zip(*results, strict=True)
        return np.concatenate(rows), np.concatenate(keys)

    def _decode(
        self, words: np.ndarray, syndrome: np.ndarray, flips: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word and codeword indices for decodings that need ``flips`` bit flips and no fewer."""
        patterns, offsets = self._errors[flips]
        counts = np.diff(offsets)[syndrome]
        word_indices = sizes_to_run_ids(counts)
        codewords = (
            words[word_indices] ^ patterns[concat_ranges(offsets[syndrome], counts)]
        )
        return word_indices, codewords >> _CHECK_BITS


def _error_patterns(*weights: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all words of the given Hamming weights sorted by syndrome, and each syndrome's offset."""
    bits = [1 << bit for bit in range(_LENGTH)]
    patterns = np.array(
        [sum(set_bits) for weight in weights for set_bits in combinations(bits, weight)]
    )
    patterns = patterns[np.argsort(syndromes(patterns))]
    return patterns, np.searchsorted(
        syndromes(patterns), np.arange((1 << _CHECK_BITS) + 1)
    )
