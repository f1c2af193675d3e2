"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np
import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END = ""


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int = 4
) -> list[int]:
    """Link fingerprints by Hamming distance and label each with its component's lowest index."""
    labels: dict[int, int] = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in labels else [labels.setdefault(root, root)]
        while frontier:
            current = fingerprints[frontier.pop()]
            for index, candidate in enumerate(fingerprints):
                if (
                    index not in labels
                    and (current ^ candidate).bit_count() <= max_distance
                ):
                    labels[index] = root
                    frontier.append(index)
    return [labels[i] for i in range(len(fingerprints))]


def find_repeated_word_positions(
    texts: Sequence[str | None], min_length: int
) -> list[set[int]]:
    """Return each text's word positions covered by a ``min_length``-gram from an earlier text."""
    seen, repeated_positions = set(), []
    for tokens in map(words, texts):
        ngrams = [
            " ".join(tokens[i : i + min_length])
            for i in range(len(tokens) - min_length + 1)
        ]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        repeated_positions.append(
            {pos for start in starts for pos in range(start, start + min_length)}
        )
        seen.update(ngrams)
    return repeated_positions


def find_repeated_chunk_word_positions(
    texts: Sequence[str], end_offsets: Sequence[list[int]], min_length: int
) -> list[set[int]]:
    """Return each text's word positions covered by a run of whole chunks from an earlier text.

    Runs must span at least ``min_length`` words. ``end_offsets`` holds the word offsets at which
    each text's chunks end.
    """
    seen, repeated_positions = set(), []
    for tokens, chunk_ends in zip(map(words, texts), end_offsets, strict=True):
        bounds = [0, *chunk_ends]
        chunks = tuple(" ".join(tokens[start:end]) for start, end in pairwise(bounds))
        spans = {
            (i, j): range(bounds[i], bounds[j])
            for i, j in combinations(range(len(bounds)), 2)
        }
        runs = [
            (chunks[i:j], span)
            for (i, j), span in spans.items()
            if len(span) >= min_length
        ]
        repeated_positions.append(
            {pos for run, span in runs if run in seen for pos in span}
        )
        seen.update(run for run, _ in runs)
    return repeated_positions


def nearest(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    """Return (id, cosine similarity) for the ``k`` nearest neighbours, excluding the query."""
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    matrix = np.array([vectors[vec_id] for vec_id in candidate_ids])
    query_vec = np.array(vectors[query_id])
    scores = (matrix * query_vec).sum(axis=1) / (
        np.linalg.norm(matrix, axis=1) * np.linalg.norm(query_vec)
    )
    return sorted(
        zip(candidate_ids, scores, strict=True), key=lambda pair: (-pair[1], pair[0])
    )[:k]


def deficit_round_robin(queues: Sequence[Sequence], quanta: Sequence[float]) -> list:
    """Interleave the items of all queues using sequential deficit round-robin scheduling."""
    queues, deficits, scheduled = (
        [list(queue) for queue in queues],
        [0.0] * len(queues),
        [],
    )
    while any(queues):
        for i, queue in enumerate(queues):
            deficits[i] += quanta[i]
            while queue and deficits[i] >= 1:
                scheduled.append(queue.pop(0))
                deficits[i] -= 1
    return scheduled


class SuffixTree:
    """Reference suffix-tree language model, backed by dictionaries keyed by word n-grams."""

    def __init__(
        self, texts, depth=3, min_count=4, prior=20.0, discount=0.75, min_gain=2.0
    ):
        self.depth = depth
        self.prior = prior
        self.discount = discount
        self.counts = Counter(
            tuple(tokens[i : i + order])
            for tokens in map(self.tokens, texts)
            for order in range(1, depth + 2)
            for i in range(len(tokens) - order + 1)
        )
        self.total = 1 + sum(
            count + 1 for ngram, count in self.counts.items() if len(ngram) == 1
        )
        self.entries = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.entries[ngram[:-1]].append(ngram[-1])
        retained = [
            c
            for c, next_tokens in self.entries.items()
            if self.gain(c) > min_gain * len(next_tokens)
        ]
        self.states = {
            (),
            *(context[i:] for context in retained for i in range(len(context))),
        }

    @staticmethod
    def tokens(text):
        return [*words(text, lower=True), END]

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 1) / self.total
        parent_prob = self.probability(context[1:], token)
        if token not in self.entries.get(context, ()):
            return self.backoff(context) * parent_prob
        smoothed_count = (
            self.counts[(*context, token)] - self.discount + self.prior * parent_prob
        )
        return smoothed_count / (self.counts[context] + self.prior)

    def backoff(self, context):
        context_mass, parent_mass = (
            sum(
                self.probability(state, token)
                for token in self.entries.get(context, ())
            )
            for state in (context, context[1:])
        )
        return (1 - context_mass) / (1 - parent_mass)

    def gain(self, context):
        counts = {
            token: self.counts[(*context, token)] for token in self.entries[context]
        }
        backoff_gain = (self.counts[context] - sum(counts.values())) * math.log(
            self.backoff(context)
        )
        return backoff_gain + sum(
            count
            * math.log(self.probability(context, t) / self.probability(context[1:], t))
            for t, count in counts.items()
        )

    def score(self, text):
        tokens, log_prob = self.tokens(text), 0.0
        for i, token in enumerate(tokens):
            suffixes = (
                tuple(tokens[j:i]) for j in range(max(i - self.depth, 0), i + 1)
            )
            state = next(suffix for suffix in suffixes if suffix in self.states)
            log_prob += math.log10(self.probability(state, token))
        return log_prob
