"""A word-level probabilistic suffix tree, stored as DataFrames (Ron, Singer and Tishby, 1996).

Level ``k`` holds the frequent n-grams of ``k + 1`` tokens. Each n-gram has two roles. It is a
context, whose ``parent`` in the tree is the n-gram without its first token. It is also an entry in
the next-token distribution of its ``context``, the n-gram without its last token.

Probabilities are stored as score adjustments (``lift``): the amount one occurrence of an n-gram
adds to a text's log10 probability under the lower-order n-grams. A text's score is the root score
plus the lifts of all its n-grams, so they can be looked up independently and in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, ln, log10, zeroifnull

from ledgerload.llm.arrays import mix64
from ledgerload.llm.frames import Store, stored, workspace
from ledgerload.operators.frames import union_all


def hash_ngrams(contexts: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Compute each n-gram's 64-bit id by hashing its two overlapping (n-1)-grams."""
    return mix64(mix64(contexts.view(np.uint64)) + parents.view(np.uint64)).view(
        np.int64
    )


def is_marked_with_previous(mask: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return whether each token and its predecessor in the same text are both set in ``mask``."""
    pair_mask = mask & np.roll(mask, 1)
    pair_mask[text_starts] = False
    return pair_mask


def iter_ngrams_by_level(
    tokens: np.ndarray, text_starts: np.ndarray, num_levels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per level, the code of the n-gram ending at each token and whether it is in one text.

    ``tokens`` holds the level 0 codes, and ``text_starts`` the index of each text's first token.
    """
    codes = tokens
    is_valid = np.ones(len(tokens), bool)
    yield codes, is_valid
    for _ in range(1, num_levels):
        codes = hash_ngrams(np.roll(codes, 1), codes)
        is_valid = is_marked_with_previous(is_valid, text_starts)
        yield codes, is_valid


def estimate(
    counts: Iterable[DataFrame],
    root_total: int,
    *,
    prior: float,
    discount: float,
    min_gain: float,
) -> DataFrame:
    """Smooth and prune the tree, given each level's ``count`` by ``code``.

    Each entry of a context has probability ``(count - discount + prior * p) / (total + prior)``,
    where ``p`` is the parent's probability. Other tokens share the remaining mass in proportion to
    the parent distribution. A context is retained if its count times its Kullback-Leibler
    divergence from the parent exceeds ``min_gain`` nats per entry, or if a descendant is retained.

    The materialized result has each n-gram's ``depth``, ``code``, ``count``, ``retained`` and
    ``lift``. Below the root, a level's counts are not read again once the next level is requested.
    """
    levels, tree = iter(counts), []
    root = next(levels).withColumns(
        {
            "parent": lit(None).cast("bigint"),
            "probability": (col("count") + 1) / root_total,
        }
    )

    def build_levels(
        lower_order: DataFrame, depth: int, store_contexts: Store
    ) -> DataFrame | None:
        """Add the levels from ``depth`` onward and return the retained ``lower_order`` n-grams."""
        if (ngrams := next(levels, None)) is None:
            return None
        with workspace() as store:
            entries = store(
                _compute_smoothed_probabilities(ngrams, lower_order, prior, discount)
            )
            child_contexts = build_levels(entries, depth + 1, store_contexts)
            contexts = store_contexts(
                _prune_contexts(entries, child_contexts, min_gain)
            )
            tree.append(
                stored(
                    _compute_score_adjustments(entries, depth, child_contexts, contexts)
                )
            )
        return contexts

    with workspace() as store:
        child_contexts = build_levels(root, 1, store)
        return union_all(
            [
                stored(_compute_score_adjustments(root, 0, child_contexts, None)),
                *reversed(tree),
            ]
        )


def _compute_smoothed_probabilities(
    ngrams: DataFrame, lower_order: DataFrame, prior: float, discount: float
) -> DataFrame:
    parents = lower_order.selectExpr("code AS parent", "probability AS inherited")
    contexts = lower_order.selectExpr(
        "code AS context", "count AS total", "parent AS context_parent"
    )
    smoothed_count = col("count") - discount + prior * col("inherited")
    entries = ngrams.join(parents, "parent").join(contexts, "context")
    return entries.withColumn("probability", smoothed_count / (col("total") + prior))


def _prune_contexts(
    entries: DataFrame, child_contexts: DataFrame | None, min_gain: float
) -> DataFrame:
    """Return the contexts of one level's entries that have enough gain or a retained child."""
    backoff = (1 - F.sum("probability")) / (1 - F.sum("inherited"))
    gain = F.sum(col("count") * ln(col("probability") / col("inherited")))
    gain += (F.max("total") - F.sum("count")) * ln(backoff)
    contexts = entries.groupBy("context").agg(
        F.max("context_parent").alias("parent"),
        log10(backoff).alias("backoff"),
        (gain > min_gain * count("*")).alias("diverges"),
    )
    is_retained = col("diverges")
    if child_contexts is not None:
        required_parents = child_contexts.selectExpr(
            "parent AS context", "true AS needed"
        ).distinct()
        contexts = contexts.join(required_parents, "context", "left")
        is_retained = is_retained | isnotnull("needed")
    return contexts.filter(is_retained).select("context", "parent", "backoff")


def _compute_score_adjustments(
    ngrams: DataFrame,
    depth: int,
    child_contexts: DataFrame | None,
    contexts: DataFrame | None,
) -> DataFrame:
    """Compute each n-gram's ``lift``.

    A retained context adds its log backoff weight for any next token, so its entries subtract it.
    """
    lift, is_retained = lit(0.0), lit(False)
    if contexts is not None:
        ngrams = ngrams.join(contexts.select("context", "backoff"), "context", "left")
        lift += zeroifnull(
            log10(col("probability") / col("inherited")) - col("backoff")
        )
    if child_contexts is not None:
        ngrams = ngrams.join(
            child_contexts.selectExpr("context AS code", "backoff AS own"),
            "code",
            "left",
        )
        lift = lift + zeroifnull("own")
        is_retained = isnotnull("own")
    return ngrams.select(
        lit(depth).alias("depth"),
        "code",
        "count",
        is_retained.alias("retained"),
        lift.alias("lift"),
    )
