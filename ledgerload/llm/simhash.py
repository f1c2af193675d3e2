"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates cost one row. Distinct fingerprints are
bucketed by Golay key, and Hamming distances are verified within each bucket. No pair within the
distance threshold is missed. Skewed buckets are split into blocks, and block pairs are distributed
across tasks. Each task emits only enough edges to connect its matches, rather than all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerload.llm.arrays import (
    Batches,
    columns_to_numpy,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_size,
    rebatch_by_group,
)
from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import Store, measured, stored, workspace
from ledgerload.llm.golay import GolayKeys
from ledgerload.llm.words import WordBatch
from ledgerload.operators.graph import connected_components

# At about this size a 24-bit bucket holds 600 unrelated fingerprints, so 36-bit keys are cheaper.
_LARGE_CORPUS_THRESHOLD = 1 << 30
_BUCKETED_SCHEMA = "fingerprint bigint, node bigint, bucket bigint"


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate groups in a corpus. Each is a connected component of the similarity graph."""

    corpus: Corpus
    members: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``doc_id``, ``fingerprint`` and the minimum id in its group."""
        members_df = self.corpus.with_ids(self.members, "component")
        return members_df.select(
            "doc_id", "fingerprint", col("component").alias("component_id")
        )

    def documents(self) -> DataFrame:
        """Return the first document of each group, with all original columns."""
        duplicates_df = stored(self.members.filter("key != component").select("key"))
        return self.corpus.restore(
            self.corpus.rows.join(measured(duplicates_df), "key", "left_anti")
        )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    block_rows: int = 2048,
) -> NearDuplicates:
    """Link documents whose 64-bit fingerprints differ in at most ``max_distance`` bits.

    A fingerprint bit is set if it is set in more than half the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle. Buckets
    larger than ``block_rows`` are split, which doesn't affect the result.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are hashed
    in full. Identical rows are treated as duplicates. Null ids sort last, so a group's id is null
    only if all its ids are null. Other columns are not read. Empty input produces no groups.
    """
    corpus = Corpus.of(documents)
    schema = "key bigint, doc_id bigint, fingerprint bigint"
    fingerprints_df = stored(
        corpus.texts().mapInArrow(
            partial(_compute_fingerprints, shingle_words, seed), schema
        )
    )
    with workspace() as store:
        grouped = fingerprints_df.groupBy("fingerprint")
        nodes_df = store(
            grouped.agg(F.min("key").alias("node"), count("*").alias("copies"))
        )
        edges_df = find_near_duplicate_edges(
            nodes_df.drop("copies"), max_distance, block_rows, store
        )
        groups_df = stored(
            nodes_df.join(
                measured(store(connected_components(edges_df))), "node", "left"
            )
            .filter("copies > 1 OR component IS NOT NULL")
            .select("fingerprint", coalesce("component", "node").alias("component"))
        )
    members_df = fingerprints_df.join(measured(groups_df), "fingerprint", "left")
    return NearDuplicates(
        corpus, members_df.withColumn("component", coalesce("component", "key"))
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, block_rows: int, store: Store
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect each ``node`` to its near-duplicates.

    Nodes whose ``fingerprint`` values are within ``max_distance`` bits are connected directly or
    transitively.
    """
    keys = GolayKeys(
        max_distance, key_segments=2 if nodes.count() < _LARGE_CORPUS_THRESHOLD else 3
    )
    bucketed_df = nodes.mapInArrow(partial(_assign_buckets, keys), _BUCKETED_SCHEMA)
    sizes_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    skewed_buckets_df = store(sizes_df.filter("blocks > 1"))

    # A tile is a pair of blocks within a bucket. Most buckets have one block and thus one tile.
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tile = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    return (
        bucketed_df.join(measured(skewed_buckets_df), "bucket", "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(tile.alias("tile"), "fingerprint", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidate_edges, max_distance), "a bigint, b bigint"
        )
    )


def _compute_fingerprints(shingle_words: int, seed: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        words = WordBatch.of(batch["text"], lower=True)
        nonempty_rows = np.flatnonzero(words.counts)
        widths = np.minimum(words.counts[nonempty_rows], shingle_words)
        num_shingles = words.counts[nonempty_rows] - widths + 1
        starts = concat_ranges(words.first[nonempty_rows], num_shingles)
        hashes = words.xxh64(
            starts, starts + np.repeat(widths, num_shingles), seed
        ).view(np.int64)

        fingerprints = np.zeros(len(batch), np.int64)
        offsets = sizes_to_offsets(num_shingles)[:-1]
        for bit in range(64):
            votes = np.add.reduceat((hashes >> bit) & 1, offsets)
            fingerprints[nonempty_rows] |= (2 * votes > num_shingles).astype(
                np.int64
            ) << bit
        yield batch.select(["key", "doc_id"]).append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _assign_buckets(keys: GolayKeys, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints, nodes = columns_to_numpy(batch, "fingerprint", "node")
        rows, buckets = keys(fingerprints)
        yield pa.record_batch(
            {"fingerprint": fingerprints[rows], "node": nodes[rows], "bucket": buckets}
        )


def _verify_candidate_edges(max_distance: int, batches: Batches) -> Batches:
    """Compare all pairs in each tile and link each matched node to its component's minimum node."""
    for batch in rebatch_by_group(batches, "tile"):
        tiles, fingerprints, nodes = columns_to_numpy(
            batch, "tile", "fingerprint", "node"
        )
        fingerprints = fingerprints.view(np.uint64)
        offsets = run_offsets(tiles)
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(batch))
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < tile_ends[rows]]
            distances = np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + gap])
            matches = rows[distances <= max_distance]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + gap]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on all pairs (a, b) and return each element's root, the minimum of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
