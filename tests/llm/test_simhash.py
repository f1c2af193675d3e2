"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgerload.llm import queries
from ledgerload.llm.frames import workspace
from ledgerload.llm.golay import GolayKeys, syndromes
from ledgerload.llm.simhash import find_near_duplicates, find_near_duplicate_edges
from ledgerload.operators.graph import connected_components
from tests.comparison import assert_rows_equal
from tests.llm import by_hand
from tests.llm.texts import COLUMNS, EDGE_CASE_DOCS, documents
from tests.rows import create_df


def flip_random_bits(rng: Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    bit_masks = [1 << bit for bit in range(23)]
    error_patterns = [
        sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)
    ]
    assert sorted(syndromes(np.array(error_patterns))) == list(range(2048))


@pytest.mark.parametrize("key_segments", [2, 3])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_similar_fingerprints_share_a_key_and_unrelated_ones_rarely_collide(
    distance, key_segments
):
    rng, count = Random(distance), 1000
    originals = [rng.getrandbits(64) for _ in range(count)]
    near_duplicates = [flip_random_bits(rng, value, distance) for value in originals]
    keys_by_row = defaultdict(set)
    row_indices, bucket_keys = GolayKeys(distance, key_segments)(
        to_signed_int64(originals + near_duplicates)
    )
    for row, key in zip(row_indices.tolist(), bucket_keys.tolist(), strict=True):
        keys_by_row[row].add(key)
    assert all(keys_by_row[row] & keys_by_row[row + count] for row in range(count))
    assert (
        sum(bool(keys_by_row[row] & keys_by_row[row + 1]) for row in range(count))
        < count / 100
    )


def test_sparse_edges_preserve_components_for_chains_and_skewed_buckets(
    spark, large_plan
):
    rng = Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 10 == 9 else 4))
    cluster = [
        flip_random_bits(rng, centre, rng.choice([1, 2, 2, 2, 3, 7]))
        for _ in range(300)
    ]
    fingerprints = list(dict.fromkeys(chain + cluster))
    rows = [
        (fingerprint, node)
        for node, fingerprint in enumerate(to_signed_int64(fingerprints).tolist())
    ]
    with workspace() as store:
        nodes_df = create_df(spark, "fingerprint bigint, node bigint", *rows)
        edges_df = store(
            find_near_duplicate_edges(nodes_df, 4, block_rows=100, store=store)
        )
        components = dict(connected_components(edges_df).collect())
        edge_count = edges_df.distinct().count()
    assert [
        components.get(node, node) for node in range(len(fingerprints))
    ] == by_hand.find_connected_components(fingerprints)
    assert (
        edge_count
        < sum((a ^ b).bit_count() <= 4 for a, b in combinations(fingerprints, 2)) / 4
    )


def test_sample_groups_match_reference(spark, sample_dir):
    rows = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    fingerprints = [by_hand.fingerprint(row.text) for row in rows]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", rows[root].doc_id)
        for row, fingerprint, root in zip(
            rows,
            fingerprints,
            by_hand.find_connected_components(fingerprints),
            strict=True,
        )
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    ids, texts = zip(
        *EDGE_CASE_DOCS, (None, "ONE"), (None, "tied votes give zero bits"), strict=True
    )
    fingerprints = [*map(by_hand.fingerprint, texts)]
    roots = by_hand.find_connected_components(fingerprints)
    groups = find_near_duplicates(documents(spark, zip(ids, texts, strict=True)))
    expected = zip(
        ids,
        to_signed_int64(fingerprints).tolist(),
        [ids[root] for root in roots],
        strict=True,
    )
    assert_rows_equal(groups.report(), expected)
    deduplicated_df = groups.documents()
    assert deduplicated_df.columns == COLUMNS
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(ids[root], texts[root]) for root in set(roots)],
    )


def test_empty_input_returns_empty_report(spark):
    assert find_near_duplicates(documents(spark, [])).report().collect() == []
