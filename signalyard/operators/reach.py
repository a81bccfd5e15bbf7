"""Directed graph reachability, computed for all nodes at once with a multi-source breadth-first search on bitsets.

Nodes are ordered by connected component and assigned to blocks of 512. Each row encodes which nodes of one block are at
a given shortest distance from a node, so one row can cover hundreds of pairs in a strongly connected component. Only the
frontier is propagated, nothing is written twice, and the final totals come from counting set bits.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.graph import components, compute_degrees
from signalyard.operators.joins import join_lookup
from signalyard.operators.ordered import with_row_numbers
from signalyard.session import as_work_table, leaves_one_table

HOPS_PER_PASS = 8
_BITSET_COLUMNS = [f"bits_{word_index}" for word_index in range(8)]
_NODES_PER_BLOCK = 64 * len(_BITSET_COLUMNS)


@leaves_one_table
def reach(links: DataFrame, hops_per_pass: int = HOPS_PER_PASS) -> DataFrame:
    """Return ``links_out``, the count of other nodes ``reached``, ``max_hops`` to them and ``on_cycle`` per ``node``.

    ``links`` must be distinct ``source``, ``target`` pairs of 64-bit integers read from a table. The result is exact at
    any depth.
    """
    nodes_df = as_work_table(compute_degrees(links))
    # Exclude nodes with in-degree 0 and out-degree 1 from the search: their reachability follows from their target's.
    pruned_nodes_df = nodes_df.where("links_in = 0 AND links_out = 1").selectExpr(
        "node AS source"
    )
    search_links_df = as_work_table(links.join(pruned_nodes_df, "source", "left_anti"))
    indexed_nodes_df = with_row_numbers(
        components(search_links_df), ["component", "node"], "place"
    )
    seed_df = indexed_nodes_df.selectExpr(
        "node",
        f"place DIV {_NODES_PER_BLOCK} AS block",
        "0 AS hops",
        *(
            f"IF(place % {_NODES_PER_BLOCK} DIV 64 = {word_index}, shiftleft(1L, int(place % 64)), 0L) AS {column}"
            for word_index, column in enumerate(_BITSET_COLUMNS)
        ),
    )
    seed_df = as_work_table(seed_df)
    reachable_df = _run_multi_source_bfs(search_links_df, seed_df, hops_per_pass)

    bit_count = F.expr(" + ".join(f"bit_count({column})" for column in _BITSET_COLUMNS))
    counts_df = reachable_df.groupBy("node").agg(
        (F.sum(bit_count) - 1).alias("reached"), F.max("hops").alias("max_hops")
    )
    totals_df = as_work_table(counts_df)
    target_totals_df = join_lookup(
        links.join(pruned_nodes_df, "source"),
        totals_df.withColumnRenamed("node", "target"),
        "target",
    ).fillna(0)
    totals_df = totals_df.union(
        target_totals_df.selectExpr("source", "reached + 1", "max_hops + 1")
    )
    joined_df = nodes_df.join(totals_df, "node", "left").join(
        _find_cycle_nodes(search_links_df, seed_df, reachable_df), "node", "left"
    )
    return joined_df.drop("links_in").fillna(
        {"reached": 0, "max_hops": 0, "on_cycle": False}
    )


def _run_multi_source_bfs(
    links: DataFrame, seed_df: DataFrame, hops_per_pass: int
) -> DataFrame:
    """Return ``node``, ``block``, ``hops`` and the bitset of nodes whose shortest distance from it is ``hops``."""
    reachable_df = frontier_df = seed_df
    prior_hops_window = (
        Window.partitionBy("node", "block")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unvisited_bits = {
        column: F.col(column).bitwiseAND(
            F.bitwise_not(F.zeroifnull(F.bit_or(column).over(prior_hops_window)))
        )
        for column in _BITSET_COLUMNS
    }
    bitset_union = [F.bit_or(column).alias(column) for column in _BITSET_COLUMNS]
    depth = 0
    while not frontier_df.isEmpty():
        hop_dfs = []
        for depth in range(depth + 1, depth + hops_per_pass + 1):
            messages_df = links.join(
                frontier_df.withColumnRenamed("node", "target"), "target"
            )
            frontier_df = messages_df.groupBy(
                F.col("source").alias("node"), "block"
            ).agg(*bitset_union)
            hop_dfs.append(frontier_df.withColumn("hops", F.lit(depth)))
        visited_df = (
            reachable_df.groupBy("node", "block")
            .agg(*bitset_union)
            .withColumn("hops", F.lit(0))
        )
        first_seen_df = reduce(DataFrame.unionByName, hop_dfs, visited_df).withColumns(
            unvisited_bits
        )
        discovered_df = as_work_table(
            first_seen_df.where(f"hops > 0 AND ({' | '.join(_BITSET_COLUMNS)}) != 0")
        )
        reachable_df = reachable_df.unionByName(discovered_df)
        frontier_df = discovered_df.where(F.col("hops") == depth)
    return reachable_df


def _find_cycle_nodes(
    links: DataFrame, seed_df: DataFrame, reachable_df: DataFrame
) -> DataFrame:
    """Return the nodes on a cycle, i.e. those reachable from one of their own successors."""
    source_bits_df = seed_df.selectExpr(
        "node AS source",
        "block",
        *(f"{column} AS own_{column}" for column in _BITSET_COLUMNS),
    )
    successor_bits_df = links.join(source_bits_df, "source").join(
        reachable_df.withColumnRenamed("node", "target"), ["target", "block"]
    )
    cycle_links_df = successor_bits_df.where(
        " OR ".join(f"({column} & own_{column}) != 0" for column in _BITSET_COLUMNS)
    )
    return cycle_links_df.selectExpr("source AS node", "true AS on_cycle").distinct()
