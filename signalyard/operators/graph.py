"""Compute degrees, connected components and multi-source shortest paths on a directed graph using iterative joins.

A graph is a DataFrame of distinct ``source``, ``target`` edges with no self-loops. It is scanned many times, so it
should be backed by a table. The algorithms run to convergence and materialize each iteration in the shared directory,
where only the final result is retained.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import join_lookup
from signalyard.session import as_work_table, leaves_one_table, ship_library

EDGES_PER_TASK = 1_000_000
# Shortcut edges on a cycle double in length every iteration and would overflow unless dropped.
_INFINITE_DISTANCE = 2**60


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return the in-degree (``links_in``) and out-degree (``links_out``) of every ``node`` that appears in an edge."""
    nodes = links.selectExpr("posexplode(array(source, target)) AS (side, node)")
    is_target = F.col("side") == 1
    return nodes.groupBy("node").agg(
        F.count_if(is_target).alias("links_in"),
        F.count_if(~is_target).alias("links_out"),
    )


def assign_node_ids(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return node degrees with a numeric ID as ``node`` and the original value as ``name``, plus the relabeled edges.

    Numeric IDs are several times cheaper than strings to shuffle and compare in iterative algorithms.
    """
    degrees = compute_degrees(links).withColumnRenamed("node", "name")
    nodes = as_work_table(degrees.withColumn("node", F.monotonically_increasing_id()))
    return nodes, as_work_table(relabel_edges(links, nodes.select("name", "node")))


def relabel_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Map both endpoints of each edge from the first column of ``labels`` to the second."""
    joined = links.join(labels.toDF("source", "one"), "source").join(
        labels.toDF("target", "other"), "target"
    )
    return joined.selectExpr("one AS source", "other AS target")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to each ``left``, ``right`` pair. ``roots`` maps each element to the smallest in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


@leaves_one_table
def components(links: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` (a 64-bit integer) with the smallest node in its weakly connected ``component``.

    In each iteration, tasks run union-find on their local edges and every node merges into the first of its local
    roots in a new pseudo-random order. The graph shrinks by a constant fraction per iteration regardless of topology,
    so chains converge in O(log n) iterations and a high-degree node yields one row per task (based on Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Duplicate edges are allowed.
    """
    ship_library(links.sparkSession)
    merges, edge_count = [], links.count()
    for seed in itertools.count():
        ranked = links.select(
            "source",
            "target",
            *(F.xxhash64(F.lit(seed), col) for col in ("source", "target")),
        )
        shards = ranked.coalesce(max(1, math.ceil(edge_count / links_per_task)))
        stars = as_work_table(
            shards.mapInArrow(
                partial(_build_star_edges, limit=links_per_task),
                "source long, target long",
            )
        )
        first_root = F.min_by("target", F.xxhash64(F.lit(seed), "target")).alias(
            "group"
        )
        merges.append(
            as_work_table(stars.groupBy(F.col("source").alias("node")).agg(first_root))
        )
        links = as_work_table(
            relabel_edges(stars, merges[-1]).where("source != target").distinct()
        )
        if not (edge_count := links.count()):
            break
    groups = reduce(_apply_component_merges, reversed(merges))
    component_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    return join_lookup(groups, component_ids, "group", how="inner").drop("group")


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield an edge from every node to the lowest-ranked node in its local component."""
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < limit and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        source, target, *ranks = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # The hash is one-to-one on 64-bit integers, so a rank uniquely identifies its node.
        _, first_indices, ids = np.unique(
            np.concatenate(ranks), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([source, target])[first_indices]
        yield pa.record_batch(
            {
                "source": nodes,
                "target": nodes[union_sets(np.arange(len(nodes)), *np.split(ids, 2))],
            }
        )


def _apply_component_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = join_lookup(earlier, later.toDF("group", "merged_into"), "group")
    return joined.select("node", F.coalesce("merged_into", "group").alias("group"))


@leaves_one_table
def nearest_origin(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for every ``node`` reachable from ``origins``.

    ``origins`` must have a ``node`` column of distinct values. Ties go to the smallest origin. A single multi-source
    search keeps one row per node, however many origins reach it. Edges are shortcut after each step, so chains
    converge in O(log n) iterations.
    """
    distances = as_work_table(
        origins.selectExpr("node", "node AS origin", "0L AS hops")
    )
    links = links.withColumn("length", F.lit(1).cast("bigint"))
    while True:
        updates = links.join(
            distances.withColumnRenamed("node", "source"), "source"
        ).selectExpr(
            "target AS node", "origin", "hops + length AS hops", "true AS is_new"
        )
        candidates = distances.withColumn("is_new", F.lit(False)).unionByName(updates)
        shortest = candidates.groupBy("node").agg(
            F.min(F.struct("hops", "origin", "is_new")).alias("best")
        )
        materialized = as_work_table(
            shortest.select("node", "best.origin", "best.hops", "best.is_new")
        )
        distances = materialized.drop("is_new")
        if materialized.where("is_new").isEmpty():
            return distances.withColumn("hops", F.col("hops").cast("int"))
        links = as_work_table(_shortcut_edges(links))


def _shortcut_edges(links: DataFrame) -> DataFrame:
    """Prune and shortcut edges after a relaxation step. The edge count never increases.

    A source with in-degree 0 receives no further updates, so its outgoing edges are dropped. A source with in-degree 1
    is updated only by its predecessor, so its outgoing edges are rewired to start there (pointer jumping).
    """
    incoming = links.groupBy(F.col("target").alias("via")).agg(
        F.count("*").alias("ways"),
        F.min("source").alias("before"),
        F.min("length").alias("lead"),
    )
    shortcuts = join_lookup(
        links.withColumnRenamed("source", "via"), incoming, "via", how="inner"
    ).selectExpr(
        "IF(ways = 1, before, via) AS source",
        "target",
        "length + IF(ways = 1, lead, 0) AS length",
    )
    return shortcuts.where(F.col("length") < _INFINITE_DISTANCE)
