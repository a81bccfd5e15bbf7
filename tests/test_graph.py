"""Tests that compare the graph operators with a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from signalyard.operators import graph
from signalyard.operators.reach import reach
from signalyard.session import as_work_table
from tests.support import make_df, collect_rows


def _generate_edges() -> list[tuple[str, str]]:
    randrange = random.Random(3).randrange
    random_edges = {(f"t{randrange(30)}", f"t{randrange(30)}") for _ in range(50)}
    chain_edges = {(f"c{i:02d}", f"c{i + 1:02d}") for i in range(18)}
    cycle_edges = {(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)}
    hub_edges = {
        edge
        for spoke in range(12)
        for edge in ((f"in{spoke}", "hub"), ("hub", f"out{spoke}"))
    }
    bypass_edges = {
        ("in0", "out0"),
        ("out1", "in1"),
        ("out2", "t0"),
        ("in3", "x"),
        ("x", "y"),
        ("y", "out3"),
    }
    edges = random_edges | chain_edges | cycle_edges | hub_edges | bypass_edges
    return sorted((source, target) for source, target in edges if source != target)


EDGES = _generate_edges()
NODES = sorted({node for edge in EDGES for node in edge})
REACHABILITY_COLUMNS = ("node", "links_out", "reached", "max_hops", "on_cycle")


def shortest_path_lengths(edges: list[tuple[str, str]], start: str) -> dict[str, int]:
    """Return the minimum hop count from ``start`` to each reachable node, including ``start`` only if it is on a cycle."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        frontier, hops = {
            target for source, target in edges if source in frontier
        } - distances.keys(), hops + 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.fixture
def links(spark):
    return make_df(spark, "source string, target string", EDGES)


def test_assign_node_ids_preserves_edges(links, as_on_a_cluster):
    nodes_df, indexed_edges_df = graph.assign_node_ids(links)
    names_by_id = dict(collect_rows(nodes_df, "node", "name"))
    assert (
        sorted(
            (names_by_id[source], names_by_id[target])
            for source, target in collect_rows(indexed_edges_df)
        )
        == EDGES
    )


def make_edge_table(spark, edges):
    return as_work_table(make_df(spark, "source long, target long", edges))


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_ignore_edge_direction(spark, links_per_task):
    indexed_edges = [
        (NODES.index(source), NODES.index(target)) for source, target in EDGES
    ]
    random.Random(0).shuffle(indexed_edges)
    undirected_edges = indexed_edges + [
        (target, source) for source, target in indexed_edges
    ]
    components_df = graph.components(
        make_edge_table(spark, indexed_edges), links_per_task
    )
    assert collect_rows(components_df) == [
        (node, min(shortest_path_lengths(undirected_edges, node)))
        for node in range(len(NODES))
    ]


def reference_reachability(edges: list[tuple[int, int]], nodes) -> list[tuple]:
    expected = []
    for node in nodes:
        distances = shortest_path_lengths(edges, node)
        hops = [distance for target, distance in distances.items() if target != node]
        expected.append(
            (node, hops.count(1), len(hops), max(hops, default=0), node in distances)
        )
    return expected


@pytest.mark.parametrize("hops_per_pass", [3, 8])
def test_reach_is_exact_at_any_depth(spark, hops_per_pass):
    indexed_edges = [
        (NODES.index(source), NODES.index(target)) for source, target in EDGES
    ] + [(-2, -1)]
    reachability_df = reach(make_edge_table(spark, indexed_edges), hops_per_pass)
    assert collect_rows(
        reachability_df, *REACHABILITY_COLUMNS
    ) == reference_reachability(indexed_edges, range(-2, len(NODES)))


def test_reach_does_not_materialize_all_pairs_on_random_graph(spark, monkeypatch):
    randrange = random.Random(0).randrange
    written_row_counts = []
    edges = [
        edge
        for edge in {(node, randrange(5000)) for node in [*range(5000)] * 2}
        if edge[0] != edge[1]
    ]

    def materialize_and_count(df):
        written_row_counts.append((table := as_work_table(df)).count())
        return table

    monkeypatch.setattr(
        "signalyard.operators.reach.as_work_table", materialize_and_count
    )
    results = collect_rows(reach(make_edge_table(spark, edges)), *REACHABILITY_COLUMNS)
    assert results[:40] == reference_reachability(edges, range(40))
    assert sum(written_row_counts) < sum(reached for _, _, reached, *_ in results) / 20


def test_reach_avoids_pair_explosion_on_fan_in_fan_out_graph(spark):
    """The maximum node degree is only 201, but the graph has 1.6 billion reachable pairs."""
    leaves_df = spark.range(200 * 200).selectExpr(
        "'leaf' || id AS leaf", "'branch' || id % 200 AS branch"
    )
    edge_exprs = "'in' || leaf, 'in' || branch, 'in' || branch, 'a', 'a', 'b', 'b', branch, branch, leaf"
    edges_df = as_work_table(
        leaves_df.selectExpr(f"stack(5, {edge_exprs}) AS (source, target)").distinct()
    )
    node_counts_df = (
        reach(graph.assign_node_ids(edges_df)[1]).groupBy("max_hops", "reached").count()
    )
    assert collect_rows(node_counts_df) == [
        (0, 0, 40_000),
        (1, 200, 200),
        (2, 40_200, 1),
        (3, 40_201, 1),
        (4, 40_202, 200),
        (5, 40_203, 40_000),
    ]


def test_nearest_origin_minimizes_hops_and_breaks_ties_by_smallest_origin(spark, links):
    origins = ["c00", "c11", "in5", "in4", "r2", "t7", "unlinked"]
    candidates = defaultdict(list)
    for origin in origins:
        for node, hops in (shortest_path_lengths(EDGES, origin) | {origin: 0}).items():
            candidates[node].append((hops, origin))
    nearest_df = graph.nearest_origin(
        links, make_df(spark, "node string", [(origin,) for origin in origins])
    )
    assert collect_rows(nearest_df, "node", "hops", "origin") == sorted(
        (node, *min(paths)) for node, paths in candidates.items()
    )


def test_nearest_origin_has_no_depth_limit(spark):
    chain_df = spark.range(300).selectExpr("id AS source", "id + 1 AS target")
    nearest_df = graph.nearest_origin(chain_df, spark.range(1).toDF("node"))
    assert collect_rows(nearest_df) == [(node, 0, node) for node in range(301)]
