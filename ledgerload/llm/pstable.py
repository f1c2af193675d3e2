"""P-stable LSH tables (Datar et al., 2004) with multi-probe search (Lv et al., 2007).

Each hash is ``floor((a . v + b) / width)`` with Gaussian ``a``, and a table's bucket is the tuple
of its hashes. A neighbour outside the query's bucket most likely lies across the boundaries
closest to the query. That probability decreases with the sum of squared distances to the crossed
boundaries, so buckets are probed in ascending order of that sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Only a table's first hashes affect the upper 32 bits of a bucket id, which identify its cell.
# Nearby buckets therefore share a cell, and a query's probes touch few cells.
CELL_SHIFT = 32

_MIN_HASHES, _MAX_HASHES = 4, 40
_MIN_WIDTH = 0.05


@dataclass(frozen=True)
class HashTables:
    """LSH tables for unit vectors. ``moves`` holds the perturbation vectors a query may probe.

    Column ``j`` of a perturbation applies to the hash whose nearer boundary is the ``j``-th closest
    to the query: 1 crosses that boundary, -1 crosses the opposite one, and 0 crosses neither.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    moves: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        hashes: int,
        cell_hashes: int,
        width: float,
        seed: int,
    ) -> HashTables:
        """Create random tables in which a query probes only its own bucket in each table."""
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(1 << 31, size=(tables, hashes)) << CELL_SHIFT
        multipliers[:, cell_hashes:] >>= CELL_SHIFT + 8
        directions = rng.normal(size=(tables, hashes, dimensions)) / width
        shifts = rng.random((tables, hashes))
        return cls(
            directions, shifts, multipliers, np.zeros((1, hashes), np.int64), tables
        )

    @classmethod
    def single_bucket(cls, dimensions: int) -> HashTables:
        """Create a single table with no hashes, for brute-force search."""
        return cls.draw(dimensions, tables=1, hashes=0, cell_hashes=0, width=1, seed=0)

    def probing(self, probes: int) -> HashTables:
        """Return a copy that probes up to ``probes`` buckets per query across all tables."""
        tables, hashes = self.shifts.shape
        perturbations = np.zeros((1, 0), np.int64)
        costs = np.zeros(1)
        for rank in range(hashes):
            expected_dist = (rank + 1) / (2 * hashes + 2)
            costs = np.add.outer(
                costs, [0, expected_dist**2, (1 - expected_dist) ** 2]
            ).ravel()
            best = np.argsort(costs, kind="stable")[: math.ceil(2 * probes / tables)]
            perturbations = np.column_stack(
                [perturbations[best // 3], np.array([0, 1, -1])[best % 3]]
            )
            costs = costs[best]
        return replace(
            self, moves=perturbations, probes=min(probes, tables * len(perturbations))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self._numbered(np.floor(self._project(unit_vectors)))

    def probe_order(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets each query probes across all tables, lowest cost first."""
        projected = self._project(unit_vectors)
        hash_values = np.floor(projected)
        fractions = projected - hash_values
        boundary_dist = np.minimum(fractions, 1 - fractions)
        order = np.argsort(boundary_dist, axis=2)
        boundary_dist = np.take_along_axis(boundary_dist, order, axis=2)
        deltas = np.take_along_axis(
            np.where(fractions < 0.5, -1, 1) * self.multipliers, order, axis=2
        )

        costs = (
            boundary_dist**2 @ (self.moves == 1).T
            + (1 - boundary_dist) ** 2 @ (self.moves == -1).T
        )
        buckets = self._numbered(hash_values)[:, :, None] + deltas @ self.moves.T
        best = np.argsort(costs.reshape(len(unit_vectors), -1), axis=1)[
            :, : self.probes
        ]
        return np.take_along_axis(buckets.reshape(len(unit_vectors), -1), best, axis=1)

    def recall(self, queries: np.ndarray, neighbours: list[np.ndarray]) -> float:
        """Return the fraction of true neighbours that fall in a bucket probed by their query."""
        hits = [
            (self.buckets(vectors)[:, :, None] == probed).any(axis=(1, 2))
            for probed, vectors in zip(
                self.probe_order(queries), neighbours, strict=True
            )
        ]
        return float(np.concatenate(hits).mean())

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self.directions, axes=(1, 2)) + self.shifts

    def _numbered(self, hash_values: np.ndarray) -> np.ndarray:
        table_offsets = (2 * np.arange(len(self.shifts)) + 1) << (CELL_SHIFT - 1)
        return (hash_values.astype(np.int64) * self.multipliers).sum(
            axis=2
        ) + table_offsets


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    *,
    buckets: float,
    cells: float,
    tables: int,
    recall: float,
    max_probes: int,
    seed: int,
) -> HashTables:
    """Tune LSH tables to reach the target ``recall`` on a sample of true neighbours.

    ``buckets`` and ``cells`` are approximate target counts. The bucket width is derived from the
    neighbour distances. The probe count is increased until the recall is met, and the buckets are
    enlarged if ``max_probes`` isn't enough.
    """
    pairs = zip(queries, neighbours, strict=True)
    neighbour_dists = np.concatenate(
        [np.linalg.norm(vectors - query, axis=1) for query, vectors in pairs]
    )
    width = max(3 * np.quantile(neighbour_dists, 0.9), _MIN_WIDTH)
    median_query_dist = np.median(
        np.linalg.norm(queries - np.roll(queries, 1, axis=0), axis=1)
    )
    selectivity = -math.log(
        _collision_probability(max(median_query_dist, _MIN_WIDTH) / width)
    )
    hashes = min(
        max(math.ceil(math.log(buckets) / selectivity), _MIN_HASHES), _MAX_HASHES
    )
    cell_hashes = max(round(math.log(cells) / selectivity), 0)
    probe_counts = np.geomspace(tables, max(max_probes, tables), 24).round().astype(int)
    while True:
        hash_tables = HashTables.draw(
            queries.shape[1], tables, hashes, cell_hashes, width, seed
        )
        if hash_tables.probing(probe_counts[-1]).recall(queries, neighbours) >= recall:
            candidates = map(hash_tables.probing, probe_counts)
            return next(
                lsh for lsh in candidates if lsh.recall(queries, neighbours) >= recall
            )
        hashes, width = (
            (hashes - 2, width) if hashes > _MIN_HASHES else (hashes, 2 * width)
        )


def _collision_probability(distance: float) -> float:
    """Return the single-hash collision probability for vectors ``distance`` bucket widths apart."""
    tail = distance * math.sqrt(2 / math.pi) * (1 - math.exp(-0.5 / distance**2))
    return math.erf(1 / (distance * math.sqrt(2))) - tail
