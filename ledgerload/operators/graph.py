"""Root finding and connected components, with iterations logarithmic in the longest path length.

Each iteration is materialized to shared storage, so plans stay short and a lost executor costs at
most one iteration. No step collects a node's neighbours, so a hub node is only a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from ledgerload.operators.frames import aggregate_for_skew_join, union_all
from ledgerload.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links until the parent is null.

    Every parent must also be a node. Returns ``node``, ``root`` and ``steps``; the last two are
    null if the path enters a cycle. Pointer jumping doubles the distance covered in each iteration.
    """
    is_root = isnull("parent")
    pointers = parents.select(
        "node",
        coalesce("parent", "node").alias("target"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("arrived"),
    )
    resolved_dfs = []
    while True:
        pointers = materialize(pointers)
        resolved_dfs.append(pointers.filter("arrived"))
        unresolved = pointers.filter("NOT arrived")
        total_count, resolved_count = pointers.agg(
            count("*"), count_if("arrived")
        ).first()
        # Each iteration resolves a node on every remaining path to a root. If none did, all hit cycles.
        if resolved_count in (0, total_count):
            break
        pointers = _jump_pointers(unresolved, union_all([*resolved_dfs[:-1], pointers]))
    roots = union_all(resolved_dfs).select("node", col("target").alias("root"), "steps")
    return roots.unionByName(unresolved.select("node"), allowMissingColumns=True)


def _jump_pointers(unresolved: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its target's target."""
    sources = unresolved.alias("here")
    targets = all_pointers.alias("ahead")
    return sources.join(targets, col("here.target") == col("ahead.node")).select(
        "here.node",
        "ahead.target",
        (col("here.steps") + col("ahead.steps")).alias("steps"),
        "ahead.arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``'s minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    """
    links = materialize(
        edges.filter("a != b")
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    centres = links.select(col("low").alias("high"), "low").distinct()
    return links.unionByName(centres).toDF("node", "component")


def _get_min_lower_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low")).toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(
        _get_min_lower_neighbours(edges), col("low") == col("node"), "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = edges.join(_get_min_lower_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbours."""
    endpoints = union_all(
        edges.select(
            col(endpoint).alias("node"), lit(endpoint == "high").alias("has_lower")
        )
        for endpoint in ("high", "low")
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("has_lower").alias("leaf"), count("*").alias("n")
    )
    return nodes.filter("leaf AND n > 1").isEmpty()
