"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Vectors are L2-normalised before hashing, so Euclidean distance and cosine give the same ranking.
The index is partitioned by cell, a group of adjacent buckets, and each query is shuffled only to
the cells it probes. Candidates in the probed buckets are ranked exactly, and the top results are
merged across hash tables. A cell with many rows or queries is split into tiles, so neither side has
to fit in a single task or a broadcast.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ledgerload.llm.arrays import (
    Batches,
    as_lists,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
)
from ledgerload.llm.frames import (
    Store,
    bounded_sample,
    literal_dataframe,
    measured,
    stored,
    workspace,
)
from ledgerload.llm.pstable import CELL_SHIFT, HashTables, tune_hash_tables
from ledgerload.session import configure

_RESULT_SCHEMA = "query_id: bigint, rank: int, vec_id: bigint, score: double"
_PROBE_BATCH_SIZE = 1 << 17


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    *,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 4,
    bucket_rows: int = 32,
    max_probes: int = 4096,
    tuning_queries: int = 200,
    tile_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find the ``k`` nearest other rows for each row whose ``vec_id`` satisfies ``is_query``.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the cosine
    similarity of the two ``embedding`` values in double precision. Ties go to the smaller id. Every
    row is indexed. The hash tables are tuned to reach ``recall`` on a sample of ``tuning_queries``
    rows, whose ground truth is computed by brute force. Queries whose probes yield fewer than ``k``
    rows also fall back to brute force.

    Rows are excluded if the id is null, or the vector is null or zero, has a null or non-finite
    component, or doesn't have the most common dimension. Ids are deduplicated by keeping the
    greatest vector. Fewer than two valid rows give an empty result. Other columns are not read.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    spark = configure(embeddings.sparkSession)
    with workspace() as store:
        vectors = store(_clean_embeddings(embeddings))
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if num_vectors < 2:
            return literal_dataframe(spark, [], _RESULT_SCHEMA)
        vectors = vectors.filter(size("vector") == dimensions)
        search = partial(_search, vectors, k=k, tile_rows=tile_rows, store=store)
        brute_force_tables = HashTables.single_bucket(dimensions)

        sample = store(bounded_sample(vectors, tuning_queries, "vec_id"))
        tuned_tables = tune_hash_tables(
            *_collect_tuning_vectors(
                sample, search(sample, brute_force_tables), vectors
            ),
            buckets=num_vectors / bucket_rows,
            cells=num_vectors / tile_rows,
            tables=tables,
            recall=recall,
            max_probes=max_probes,
            seed=seed,
        )

        queries = vectors.filter(is_query)
        neighbours = stored(search(queries, tuned_tables))
        complete_ids = neighbours.filter(col("rank") == min(k, num_vectors - 1)).select(
            "query_id"
        )
        fallback_queries = store(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return neighbours
        return stored(
            neighbours.join(complete_ids, "query_id").unionByName(
                search(fallback_queries, brute_force_tables)
            )
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    values = col("vector").cast("array<double>")
    squared_norm = aggregate(values, lit(0.0), lambda acc, value: acc + value * value)
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _collect_tuning_vectors(
    sample: DataFrame, ground_truth: DataFrame, vectors: DataFrame
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Collect the unit vectors of the sampled queries and of each query's ``k`` true neighbours."""
    neighbours = (
        vectors.join(broadcast(ground_truth), "vec_id").toArrow().sort_by("query_id")
    )
    offsets = run_offsets(neighbours["query_id"].to_numpy())
    return _to_unit_vectors(sample.toArrow().sort_by("vec_id")), np.split(
        _to_unit_vectors(neighbours), offsets[1:-1]
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    tile_rows: int,
    store: Store,
) -> DataFrame:
    """Return the top ``k`` candidates from the buckets that each query probes."""
    base_schema = f"vec_id bigint, vector {dict(vectors.dtypes)['vector']}, cell bigint"
    entries = vectors.mapInArrow(
        partial(_build_index_entries, tables), f"{base_schema}, bucket bigint"
    )
    probes = queries.mapInArrow(
        partial(_build_query_probes, tables), f"{base_schema}, buckets array<bigint>"
    )

    tagged_cells = entries.select("cell", lit(True).alias("entry")).union(
        probes.select("cell", lit(False))
    )
    block_counts = tagged_cells.groupBy("cell").agg(
        ceil(count_if("entry") / tile_rows).alias("entry_blocks"),
        ceil(count_if(~col("entry")) / tile_rows).alias("visit_blocks"),
    )
    block_counts = measured(
        store(block_counts.filter("entry_blocks > 0 AND visit_blocks > 0"))
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = (
            df.join(block_counts, "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), f"{salt_col}s"))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
        )
        tile = xxhash64("cell", "entry_block", "visit_block")
        return salted.select(*df.columns, tile.alias("tile")).groupBy("tile")

    def rank_tile(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _nearest_in_tile(k, tile_entries, tile_probes)

    candidates = (
        group_by_tile(entries, "entry_block", "visit_block")
        .cogroup(group_by_tile(probes, "visit_block", "entry_block"))
        .applyInArrow(rank_tile, "query_id bigint, vec_id bigint, score double")
    )
    # Duplicates from different hash tables share a dense rank, and each task keeps only its top k.
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(rank_window).alias("rank")
    return (
        candidates.select("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["vector"].to_numpy(zero_copy_only=False), dtype=np.float64)


def _to_unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _to_matrix(batch)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_index_entries(tables: HashTables, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        for buckets in tables.buckets(_to_unit_vectors(batch)).T:
            with_cell = batch.append_column("cell", pa.array(buckets >> CELL_SHIFT))
            yield with_cell.append_column("bucket", pa.array(buckets))


def _build_query_probes(tables: HashTables, batches: Batches) -> Batches:
    """Yield one row per query and cell, listing the buckets to probe in that cell."""
    queries_per_batch = _PROBE_BATCH_SIZE // tables.probes + 1
    for batch in batches:
        for start in range(0, len(batch), queries_per_batch):
            queries = batch.slice(start, queries_per_batch)
            buckets = np.sort(
                tables.probe_order(_to_unit_vectors(queries)), axis=1
            ).ravel()
            query_indices = sizes_to_run_ids(np.full(len(queries), tables.probes))
            cells = buckets >> CELL_SHIFT
            offsets = run_offsets(query_indices, cells)
            run_starts = offsets[:-1]
            with_cell = queries.take(query_indices[run_starts]).append_column(
                "cell", pa.array(cells[run_starts])
            )
            yield with_cell.append_column("buckets", as_lists(buckets, offsets))


def _nearest_in_tile(k: int, entries: pa.Table, probes: pa.Table) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(probes):
        entries = entries.sort_by("bucket")
        buckets = entries["bucket"].to_numpy()
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries)
        norms = np.linalg.norm(vectors, axis=1)
        queries = (
            probes["vec_id"].to_numpy(),
            _to_matrix(probes),
            probes["buckets"].to_numpy(),
        )
        for query_id, query, probed_buckets in zip(*queries, strict=True):
            starts = buckets.searchsorted(probed_buckets)
            candidates = concat_ranges(
                starts, buckets.searchsorted(probed_buckets, side="right") - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            # Sum row by row, because a matrix product may round identical vectors differently.
            dot_products = (vectors[candidates] * query).sum(axis=1)
            scores = dot_products / (norms[candidates] * np.sqrt((query * query).sum()))
            kth_score = np.partition(scores, -k)[-k] if len(candidates) > k else -np.inf
            top_k = np.flatnonzero(scores >= kth_score)
            top_k = top_k[np.lexsort((ids[candidates[top_k]], -scores[top_k]))[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
