"""Tests for approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerload.llm import queries
from ledgerload.llm.neighbours import nearest_neighbours
from ledgerload.llm.pstable import HashTables, tune_hash_tables
from tests.llm import by_hand
from tests.rows import create_df


def embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, vector string, cell string"
    return create_df(spark, schema, *[(*row, "mine", "mine") for row in rows]).coalesce(
        3
    )


def group_neighbours_by_query(neighbours_df) -> dict[int, list[tuple[int, float]]]:
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(neighbours, vectors) -> float:
    """Return mean recall@5, asserting that each query's neighbour order and scores are correct."""
    recall_sum = 0
    for query_id, actual in neighbours.items():
        exact = by_hand.nearest(vectors, query_id, len(vectors))
        assert actual == [
            (n, pytest.approx(score)) for n, score in exact if n in dict(actual)
        ]
        assert len(actual) == min(5, len(exact))
        recall_sum += len(dict(actual).keys() & dict(exact[:5]).keys()) / len(actual)
    return recall_sum / len(neighbours)


def test_multi_probe_starts_at_query_buckets_and_reaches_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    unit_vecs = rng.normal(size=(500, 1, 32)) + 0.2 * rng.normal(size=(500, 6, 32))
    unit_vecs /= np.linalg.norm(unit_vecs, axis=2, keepdims=True)
    query_vecs = unit_vecs[:, 0]
    neighbour_vecs = list(unit_vecs[:, 1:])
    tables = tune_hash_tables(
        query_vecs[:200],
        neighbour_vecs[:200],
        buckets=500,
        cells=9,
        tables=4,
        recall=0.97,
        max_probes=999,
        seed=0,
    )
    assert tables.probing(4).recall(query_vecs[200:], neighbour_vecs[200:]) < 0.9
    assert tables.recall(query_vecs[200:], neighbour_vecs[200:]) > 0.9

    probed_buckets = tables.probe_order(query_vecs[:1])[0]
    index = tables.buckets(unit_vecs.reshape(-1, 32))
    assert set(probed_buckets[:4]) == set(index[0])
    assert len(set(probed_buckets)) == tables.probes
    assert np.isin(index, probed_buckets).any(axis=1).mean() < 0.15
    assert HashTables.single_bucket(32).recall(query_vecs, neighbour_vecs) == 1


def test_recall_on_sample_data(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    neighbours = group_neighbours_by_query(
        queries.similar_embeddings(spark, sample_dir)
    )
    assert set(neighbours) == {n for n in vectors if n % 50 == 0}
    assert recall(neighbours, vectors) >= 0.9


def test_handles_heavily_duplicated_vector(spark, large_plan):
    points = np.random.default_rng(1).normal(size=(450, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    neighbours = group_neighbours_by_query(
        nearest_neighbours(embeddings_df, col("vec_id") % 2 == 0, tile_rows=100)
    )
    assert [n for n, _ in neighbours[6]] == [0, 3, 9, 12, 15]
    assert len(neighbours) == 225
    assert recall(neighbours, vectors) >= 0.9


def test_skips_invalid_rows_and_returns_all_valid_neighbours(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [4.0, 0.0],
        3: [-1.0, 0.0],
        4: [0.0, 2.0],
        5: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 6),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
    ]
    neighbours = group_neighbours_by_query(
        nearest_neighbours(embeddings(spark, rows), lit(True), recall=0.1)
    )
    assert set(neighbours) == set(vectors)
    assert recall(neighbours, vectors) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_rows(spark, rows):
    assert (
        group_neighbours_by_query(
            nearest_neighbours(embeddings(spark, rows), lit(True))
        )
        == {}
    )
