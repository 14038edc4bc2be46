"""Tests for the follow graph jobs. The malformed input lines are synthetic."""

from itertools import combinations

import pytest

from crowdlens.operators.graph.louvain import ProgressCriterion
from crowdlens.plans.follows import ingest, queries, structure
from crowdlens.plans.follows.communities import detect_communities
from tests.support import (
    build_adjacency,
    assert_rows_equal,
    compute_hop_distances,
    run_synchronous_louvain_moves,
    run_reference_label_propagation,
)

TWO_TRIANGLES = ["1;2", "1;3", "2;3", "4;5", "4;6", "5;6", "3;4"]


@pytest.fixture
def export(tmp_path):
    def write_edge_file(lines):
        (tmp_path / "edges.txt").write_text("\n".join(lines))
        return str(tmp_path / "edges.txt")

    return write_edge_file


def test_ingestion_routes_each_line_to_edge_table_or_quarantine(
    spark, workspace_of, export
):
    workspace = workspace_of()
    ingest.ingest_edge_files(
        workspace, export(["1;2", "1;2", "2;2;0", "src;dst", "1,2"]), delimiter=";"
    )
    edges = spark.read.parquet(workspace.path("tables", ingest.EDGE_TABLE))
    quarantine = spark.read.parquet(workspace.path("tables", ingest.QUARANTINE_TABLE))
    assert_rows_equal(
        edges.select("src", "dst", "weight"), [(1, 2, 1), (1, 2, 1), (2, 2, 0)]
    )
    assert_rows_equal(
        quarantine.select("line_text", "status"),
        [("src;dst", "bad_number"), ("1,2", "field_count")],
    )


def test_strict_ingestion_reports_malformed_line_and_writes_nothing(
    workspace_of, export, tmp_path
):
    with pytest.raises(ValueError, match=r"edges\.txt.*1,two.*bad_number"):
        ingest.ingest_edge_files(workspace_of(), export(["1,2", "1,two"]), strict=True)
    assert not (tmp_path / "output").exists()


def test_community_detection_rerun_removes_stale_levels(spark, workspace_of, export):
    workspace = workspace_of()
    first_run = detect_communities(
        workspace, export([f"{n},{n + 1}" for n in range(30)])
    )
    assert first_run.select("level").distinct().count() > 1

    members = detect_communities(
        workspace, export([*TWO_TRIANGLES, "oops"]), delimiter=";"
    )
    assert_rows_equal(
        members,
        [(0, vertex, 1 if vertex <= 3 else 4, 5 / 14) for vertex in range(1, 7)],
    )

    def read_output(name):
        return spark.read.parquet(workspace.path("communities", name))

    assert_rows_equal(read_output("modularity"), [(5 / 14, 0)])
    assert_rows_equal(read_output("malformed").select("line_text"), [("oops",)])
    assert (read_output("vertices").count(), read_output("edges").count()) == (6, 7)


def test_louvain_local_moves_match_reference(spark, generated):
    workspace = generated("sf0.001")
    expected = run_synchronous_louvain_moves(
        build_adjacency(ingest.read_follow_edges(workspace).collect()),
        ProgressCriterion(2_000, 1),
    )
    assert_rows_equal(
        queries.louvain_local_moves(spark, workspace.data_dir), expected.items()
    )


def test_edge_table_profile_matches_reference(spark, generated):
    workspace = generated("sf0.01")
    adjacency = build_adjacency(ingest.read_follow_edges(workspace).collect())
    cluster_labels = {
        vertex: label
        for vertex, _, label, _ in run_reference_label_propagation(adjacency, 5)
    }
    expected, unvisited = [], set(adjacency)
    while unvisited:
        component = set(compute_hop_distances(adjacency, min(unvisited)))
        neighbor_sets = [set(adjacency[vertex]) - {vertex} for vertex in component]
        triplet_is_closed = [
            b in adjacency[a]
            for neighbors in neighbor_sets
            for a, b in combinations(neighbors, 2)
        ]
        total_weight = sum(adjacency[vertex].total() for vertex in component) // 2
        stats = (
            len(component),
            sum(map(len, neighbor_sets)) // 2,
            sum(triplet_is_closed) // 3,
            total_weight,
        )
        transitivity = (
            sum(triplet_is_closed) / len(triplet_is_closed)
            if triplet_is_closed
            else None
        )
        expected.append(
            (
                min(component),
                *stats,
                transitivity,
                len({cluster_labels[vertex] for vertex in component}),
            )
        )
        unvisited -= component
    assert_rows_equal(queries.edge_table_profile(spark, workspace.data_dir), expected)


def test_jobs_accept_custom_edge_table_and_column_names(table, workspace_of):
    workspace = workspace_of(
        gifts=table(
            [(1, 2, 5), (2, 1, None), (None, 3, 1)], "giver int, taker int, coins int"
        )
    )
    for weight_column, total_weight in (("coins", 6), ("", 2)):
        edge_source = ingest.EdgeSource("gifts", "giver", "taker", weight_column)
        assert_rows_equal(
            structure.weigh_follows(workspace, edge_source),
            [(1, total_weight, 1), (2, total_weight, 1)],
        )
