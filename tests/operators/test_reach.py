"""Tests that reachability matches a reference breadth-first search regardless of the hub degree threshold."""

import pytest
from pyspark.sql import functions as F

from crowdlens.operators.graph.reach import Reachability
from tests.support import (
    build_adjacency,
    assert_rows_equal,
    compute_hop_distances,
    generate_random_graphs,
    get_shuffle_write_bytes,
)

EDGES = generate_random_graphs(seed=3, graphs=100, size=16)
SOURCES = [vertex for vertex in range(-1, 1_600) if vertex % 3]
TARGETS = {vertex for vertex in range(1_600) if vertex % 4}
MAX_HOPS = 3


@pytest.fixture(scope="module")
def expected():
    adjacency = build_adjacency(EDGES)
    reachable = {
        source: compute_hop_distances(adjacency, source, MAX_HOPS) for source in SOURCES
    }
    return {
        source: {
            target: hops for target, hops in distances.items() if target in TARGETS
        }
        for source, distances in reachable.items()
    }


@pytest.fixture(
    scope="module", params=[0, 3, 100], ids=["all hubs", "some hubs", "no hubs"]
)
def reach(request, table):
    sources, targets = (
        table([(vertex,) for vertex in vertices], "vertex bigint")
        for vertices in (SOURCES, TARGETS)
    )
    edges = table(EDGES, "src bigint, dst bigint, weight bigint")
    return Reachability.search(
        edges, sources, targets, MAX_HOPS, hub_degree=request.param
    )


def test_target_lists_match_bfs(reach, expected):
    target_lists = {
        source: sorted(target for target, hops in distances.items() if hops >= 2)
        for source, distances in expected.items()
    }
    assert_rows_equal(
        reach.lists(min_hops=2),
        [(source, targets) for source, targets in target_lists.items() if targets],
    )


def test_farthest_pairs_match_bfs(reach, expected):
    pairs = [
        (source, target)
        for source, distances in expected.items()
        for target, hops in distances.items()
        if hops == MAX_HOPS
    ]
    assert_rows_equal(reach.farthest_pairs(), pairs)


def test_summary_matches_bfs(reach, expected):
    reachable = {
        source: [(hops, target) for target, hops in distances.items() if hops]
        for source, distances in expected.items()
    }
    assert_rows_equal(
        reach.summary(),
        [
            (source, len(targets), *min(targets))
            for source, targets in reachable.items()
            if targets
        ],
    )


def test_summary_handles_hub_with_too_many_neighbor_pairs_to_materialize(spark):
    accounts = spark.range(1, 60_001)
    household_edges = accounts.selectExpr("id AS src", "-((id + 1) DIV 2) AS dst")
    edges = accounts.selectExpr("id AS src", "0L AS dst").union(household_edges)
    summary = Reachability.search(
        edges, accounts, accounts.filter("id % 2 = 0"), max_hops=4
    ).summary()
    assert_rows_equal(
        summary.groupBy("target_cnt", "hops", "nearest").count(),
        [(30_000, 2, 2, 30_000), (29_999, 2, 2, 29_999), (29_999, 2, 4, 1)],
    )


def test_search_from_small_hubs_does_not_traverse_larger_hub(spark):
    accounts = spark.range(1, 100_001)
    small_hub_edges = accounts.selectExpr("id AS src", "-((id + 49) DIV 50) AS dst")
    reach = Reachability.search(
        accounts.selectExpr("id AS src", "0L AS dst").union(small_hub_edges),
        accounts,
        accounts,
        max_hops=4,
    )
    assert reach.hubs.beyond.count() == 200_000
    assert_rows_equal(
        reach.summary().groupBy("target_cnt", "nearest").count(),
        [(99_999, 1, 99_999), (99_999, 2, 1)],
    )


def test_hub_neighbor_target_lists_are_complete_and_not_shuffled(spark):
    accounts = spark.range(5_000).selectExpr("xxhash64(id) AS src")
    bytes_before = get_shuffle_write_bytes(spark)
    target_lists = Reachability.search(
        accounts.withColumn("dst", F.lit(0)), accounts, accounts, max_hops=2
    ).lists(min_hops=2)
    assert_rows_equal(target_lists.groupBy(F.size("targets")).count(), [(4_999, 5_000)])
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 8 * 5_000 * 4_999 / 50
