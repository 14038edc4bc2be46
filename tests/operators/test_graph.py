"""Test graph algorithms against pure-Python references on small random graphs, using large-graph query plans."""

import os
import random
from itertools import combinations, pairwise
from urllib.parse import urlparse

import pytest

from crowdlens.operators.graph import louvain
from crowdlens.operators.graph.components import label_components
from crowdlens.operators.graph.edges import weighted_degrees
from crowdlens.operators.graph.louvain import (
    GainCriterion,
    ProgressCriterion,
    alternating_moves,
    find_levels,
    local_moves,
)
from crowdlens.operators.graph.modularity import (
    collapse_communities,
    modularity_by_community,
)
from crowdlens.operators.graph.neighbourhoods import PartitioningConfig, Neighbourhoods
from crowdlens.operators.graph.propagation import (
    propagate_labels,
    propagate_labels_by_component,
)
from crowdlens.operators.graph.triangles import count_triangles
from tests.support import (
    build_adjacency,
    assert_rows_equal,
    compute_hop_distances,
    get_executed_plan,
    modularity,
    generate_random_graphs,
    compute_sequential_louvain_modularity,
    get_shuffle_write_bytes,
    run_synchronous_louvain_moves,
    run_reference_label_propagation,
)

EDGES = generate_random_graphs(seed=1, graphs=100)
WEIGHTS = build_adjacency(EDGES)
LAYOUTS = {
    "broadcast": PartitioningConfig(),
    "broadcast with hubs": PartitioningConfig(hub_arcs=3),
    "shuffled": PartitioningConfig(broadcast_vertices=0),
    "shuffled with hubs": PartitioningConfig(broadcast_vertices=0, hub_arcs=3),
}


@pytest.fixture
def graph(table, as_if_large):
    return lambda edges: table(edges, "src bigint, dst bigint, weight bigint")


def test_weighted_degrees(graph):
    expected = [
        (vertex, neighbours.total(), len(set(neighbours) - {vertex}))
        for vertex, neighbours in WEIGHTS.items()
    ]
    assert_rows_equal(weighted_degrees(graph(EDGES)), expected)


@pytest.mark.parametrize(
    "block_edges", [50, 10**6], ids=["several blocks per task", "one block per task"]
)
def test_connected_components_with_long_chain_and_hub(graph, settings, block_edges):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    chain = [(-n, -n - 1, 1) for n in range(1, 400)]
    star = [(2**62, 10_000 + n, 1) for n in range(700)]
    adjacency = build_adjacency(EDGES + chain + star)
    distances = {
        vertex: compute_hop_distances(adjacency, vertex) for vertex in adjacency
    }
    expected = [
        (vertex, min(reachable), len(reachable))
        for vertex, reachable in distances.items()
    ]
    assert_rows_equal(
        label_components(graph(EDGES + chain + star), block_edges), expected
    )


def test_triangles(graph):
    def count_vertex_triangles(vertex):
        return sum(
            b in WEIGHTS[a] for a, b in combinations(set(WEIGHTS[vertex]) - {vertex}, 2)
        )

    assert_rows_equal(
        count_triangles(graph(EDGES)),
        [(vertex, count_vertex_triangles(vertex)) for vertex in WEIGHTS],
    )


def test_triangle_count_avoids_enumerating_hub_neighbour_pairs(spark):
    spokes_df = spark.range(1, 100_001).selectExpr("0L AS src", "id AS dst")
    chain_df = spark.range(1, 100_000).selectExpr("id AS src", "id + 1 AS dst")
    assert (
        count_triangles(spokes_df.union(chain_df))
        .filter("vertex = 0")
        .first()
        .triangle_cnt
        == 99_999
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_label_propagation(graph, layout):
    assert_rows_equal(
        propagate_labels(graph(EDGES), 5, LAYOUTS[layout]),
        run_reference_label_propagation(WEIGHTS, 5),
    )


@pytest.mark.parametrize("iterations", [1_000, 1_001])
def test_converged_labels_are_not_recomputed(graph, iterations):
    edges = [(1, 2, 1), (3, 4, 1), (4, 5, 1), (3, 5, 1), (5, 6, 1)]
    assert_rows_equal(
        propagate_labels(graph(edges), iterations),
        run_reference_label_propagation(build_adjacency(edges), iterations),
    )


@pytest.mark.parametrize("layout", ["broadcast", "shuffled"])
def test_message_aggregation_adds_no_extra_shuffle(graph, layout):
    with Neighbourhoods(graph(EDGES), LAYOUTS[layout]) as neighbourhoods:
        aggregated_df = neighbourhoods.poll(
            neighbourhoods.vertices.select("vertex"),
            lambda messages: messages.groupBy("dst").sum("weight"),
        )
        assert (
            "ENSURE_REQUIREMENTS"
            not in get_executed_plan(aggregated_df).split("InMemoryRelation")[0]
        )
        assert_rows_equal(
            aggregated_df,
            [(vertex, neighbours.total()) for vertex, neighbours in WEIGHTS.items()],
        )


@pytest.mark.parametrize("small_arcs", [20, 10_000], ids=["mixed", "all in tasks"])
def test_label_propagation_by_component(graph, small_arcs):
    assert_rows_equal(
        propagate_labels_by_component(graph(EDGES), 2, small_arcs),
        run_reference_label_propagation(WEIGHTS, 2),
    )


def test_voting_resolves_label_oscillation(graph):
    assert_rows_equal(
        propagate_labels(graph([(1, 2, 1)]), 1), [(1, 2, 2, False), (2, 1, 2, False)]
    )


def test_modularity_is_additive_and_preserved_by_collapsing_communities(graph, table):
    communities = {vertex: vertex // 5 for vertex in WEIGHTS}
    communities_df = table(communities.items(), "vertex bigint, community bigint")
    contributions = modularity_by_community(graph(EDGES), communities_df).collect()
    assert sum(row.modularity for row in contributions) == pytest.approx(
        modularity(WEIGHTS, communities)
    )
    assert all(
        row.clamped_modularity >= max(row.modularity, 0) for row in contributions
    )
    collapsed = build_adjacency(
        collapse_communities(graph(EDGES), communities_df).collect()
    )
    assert modularity(
        collapsed, {vertex: vertex for vertex in collapsed}
    ) == pytest.approx(modularity(WEIGHTS, communities))


@pytest.mark.parametrize(
    ("progress", "scale", "layout"),
    [
        (ProgressCriterion(), 1, "broadcast"),
        (ProgressCriterion(), 1, "shuffled with hubs"),
        (ProgressCriterion(20), 10**8, "shuffled"),
    ],
    ids=["plain", "with hubs", "heavy"],
)
def test_local_moves(graph, progress, scale, layout):
    edges = [(src, dst, weight * scale) for src, dst, weight in EDGES]
    communities_df = local_moves(graph(edges), progress, layout=LAYOUTS[layout]).select(
        "vertex", "community"
    )
    assert_rows_equal(
        communities_df,
        run_synchronous_louvain_moves(build_adjacency(edges), progress).items(),
    )


def test_sweep_shuffles_vertex_state_but_not_edges(spark, graph, monkeypatch):
    rng = random.Random(3)
    shuffle_bytes = []
    original_sweep = louvain._sweep
    edges = [(a, b, rng.randint(1, 9)) for a, b in combinations(range(300), 2)]

    def instrumented_sweep(*args, **kwargs):
        bytes_before = get_shuffle_write_bytes(spark)
        result = original_sweep(*args, **kwargs)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return result

    monkeypatch.setattr(louvain, "_sweep", instrumented_sweep)
    communities_df = local_moves(graph(edges), layout=LAYOUTS["shuffled"]).select(
        "vertex", "community"
    )
    assert_rows_equal(
        communities_df,
        run_synchronous_louvain_moves(
            build_adjacency(edges), ProgressCriterion()
        ).items(),
    )
    assert max(shuffle_bytes) < 4 * len(edges)


def test_levels_are_nested_and_modularity_is_close_to_sequential_louvain(graph):
    rng = random.Random(2)
    pairs = combinations(range(240), 2)
    edges = [
        (a, b, 1)
        for a, b in pairs
        if rng.random() < (0.4 if a // 12 == b // 12 else 0.004)
    ]
    adjacency = build_adjacency(edges + [(0, 0, 3)])
    levels = [
        (level.modularity, dict(level.members.collect()))
        for level in find_levels(graph(edges + [(0, 0, 3)]))
    ]
    for level_modularity, members in levels:
        assert level_modularity == pytest.approx(modularity(adjacency, members))
        assert all(
            members[community] == community <= vertex
            for vertex, community in members.items()
        )
    for (fine_modularity, fine), (coarse_modularity, coarse) in pairwise(levels):
        assert coarse_modularity > fine_modularity + 0.001
        assert all(
            coarse[vertex] == coarse[community] for vertex, community in fine.items()
        )
    assert levels[-1][0] >= 0.95 * compute_sequential_louvain_modularity(adjacency)


def test_modularity_is_close_to_sequential_louvain_without_community_structure(graph):
    rng = random.Random(1)
    edges = [(rng.randrange(2_000), rng.randrange(2_000), 1) for _ in range(10_000)]
    *_, last_level = find_levels(graph(edges))
    assert last_level.modularity >= 0.95 * compute_sequential_louvain_modularity(
        build_adjacency(edges)
    )


def test_distributed_and_single_task_sweeps_match(graph):
    distributed_df, single_task_df = (
        alternating_moves(graph(EDGES), 3, GainCriterion(0.02, 1), limit)
        for limit in (0, len(EDGES))
    )
    assert_rows_equal(distributed_df, single_task_df.collect())


def test_sweep_output_size_per_vertex_is_bounded(graph):
    communities_df = alternating_moves(
        graph([(n, n + 1, 1) for n in range(20_000)]),
        0,
        GainCriterion(1.0, 0),
        small_edges=0,
    )
    assert (
        sum(
            os.path.getsize(urlparse(file).path) for file in communities_df.inputFiles()
        )
        < 18 * communities_df.count()
    )


def test_first_level_always_uses_distributed_sweeps(graph, monkeypatch):
    calls, original_sweep = [], louvain._sweep
    monkeypatch.setattr(
        louvain,
        "_sweep",
        lambda *args, **kwargs: calls.append(True) or original_sweep(*args, **kwargs),
    )
    first_level = next(
        find_levels(graph([(1, 2, 1), (2, 3, 1), (1, 3, 1)]), GainCriterion(1.0, 0))
    )
    assert calls and first_level.members.count() == 3


def test_first_level_coarsens_chain_with_ascending_ids(graph):
    first_level = next(find_levels(graph([(n, n + 1, 1) for n in range(3_000)])))
    assert first_level.members.select("community").distinct().count() < 1_500


@pytest.mark.parametrize("edges", [[], [(1, 2, 0)]], ids=["no edges", "no weight"])
def test_degenerate_graphs(graph, edges):
    vertex_count = len(build_adjacency(edges))
    assert [
        (level.modularity, level.members.count()) for level in find_levels(graph(edges))
    ] == [(0, vertex_count)]
    assert label_components(graph(edges)).count() == vertex_count
    assert propagate_labels_by_component(graph(edges), 1).count() == vertex_count
