"""Assertion helpers and simple, unoptimized reference implementations of the library's algorithms."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd

from crowdlens.plans.sql import load_equivalent_sql


def assert_rows_equal(actual, expected) -> None:
    """Assert that a DataFrame matches the expected tuples in any order, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_null_safe_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_null_safe_sort_key)
    assert len(actual_rows) == len(expected_rows)
    assert [
        (row, expected_row)
        for row, expected_row in zip(actual_rows, expected_rows)
        if not _is_close(row, expected_row)
    ] == []


def run_sql(data_dir, sql: str):
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.execute(sql)


def read_source_as_pandas(
    workspace, name: str, condition: str = "true", finite_columns=()
) -> pd.DataFrame:
    """Read the source rows that match ``condition`` and have finite values in all ``finite_columns``."""
    finite_checks = "".join(f" AND isfinite({column})" for column in finite_columns)
    return run_sql(
        workspace.data_dir, f"SELECT * FROM {name} WHERE ({condition}){finite_checks}"
    ).df()


def to_records(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    selected_pdf = pdf[list(columns)].astype(object)
    return list(
        selected_pdf.where(selected_pdf.notna(), None).itertuples(
            index=False, name=None
        )
    )


def collect_validated_scores(scores_df) -> pd.DataFrame:
    """Collect scores to pandas and check that probabilities are valid and consistent with predictions."""
    pdf = scores_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert (pdf.prediction == (pdf.probability > 0.5)).all()
    return pdf


def read_auc_by_split(workspace, model_name: str) -> dict[str, float]:
    return {
        row.split: row.auc
        for row in workspace.reports(f"{model_name}_quality").read().collect()
    }


def assert_matches_sql(spark, query, data_dir) -> None:
    result_df = query(spark, str(data_dir))
    expected = run_sql(data_dir, load_equivalent_sql(query))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle write bytes of the local application."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def collect_stage_metrics(spark, action) -> list:
    """Call ``action`` and return the Spark metrics for each stage it ran."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]


def is_plausible_draw(drawn: int, total: int, rate: float) -> bool:
    return abs(drawn - total * rate) <= 5 * math.sqrt(total * rate * (1 - rate))


def compute_pairwise_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    negative_scores = np.sort(scores[labels == 0])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return float(negatives_below.mean() / len(negative_scores))


def generate_random_graphs(
    seed: int, graphs: int, size: int = 12
) -> list[tuple[int, int, int]]:
    """Generate weighted edges for small disjoint graphs, with self-loops, duplicate edges and zero weights."""
    rng = random.Random(seed)
    return [
        (
            graph_index * size + rng.randrange(size),
            graph_index * size + rng.randrange(size),
            rng.choice([0, 1, 1, 1, 2, 5]),
        )
        for graph_index in range(graphs)
        for _ in range(rng.randrange(1, 2 * size))
    ]


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    return dict(adjacency)


def compute_hop_distances(adjacency: dict, source, max_hops: float = math.inf) -> dict:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances and distances[vertex] < max_hops:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def modularity(adjacency: dict, community: dict) -> float:
    community_degrees, internal_weight = Counter(), 0
    for vertex, neighbours in adjacency.items():
        community_degrees[community[vertex]] += neighbours.total()
        internal_weight += sum(
            weight
            for neighbour, weight in neighbours.items()
            if community[neighbour] == community[vertex]
        )
    return internal_weight / community_degrees.total() - sum(
        (total / community_degrees.total()) ** 2 for total in community_degrees.values()
    )


def compute_sequential_louvain_modularity(adjacency: dict) -> float:
    """Return the modularity reached by standard sequential Louvain, which moves one vertex at a time."""
    community = {vertex: vertex for vertex in adjacency}
    community_degrees = Counter(
        {vertex: neighbours.total() for vertex, neighbours in adjacency.items()}
    )
    total_degree = community_degrees.total()
    moved = True
    while moved:
        moved = False
        for vertex in sorted(adjacency):
            previous_community, degree = community[vertex], adjacency[vertex].total()
            community_degrees[previous_community] -= degree
            weight_by_community = Counter({previous_community: 0})
            for neighbour, weight in adjacency[vertex].items():
                weight_by_community[community[neighbour]] += weight * (
                    neighbour != vertex
                )
            community[vertex] = max(
                weight_by_community,
                key=lambda candidate: weight_by_community[candidate] * total_degree
                - degree * community_degrees[candidate],
            )
            community_degrees[community[vertex]] += degree
            moved |= community[vertex] != previous_community
    community_graph = defaultdict(Counter)
    for vertex, neighbours in adjacency.items():
        for neighbour, weight in neighbours.items():
            community_graph[community[vertex]][community[neighbour]] += weight
    if len(community_graph) == len(adjacency):
        return modularity(adjacency, community)
    return compute_sequential_louvain_modularity(community_graph)


def run_reference_label_propagation(adjacency, iterations):
    history = [{vertex: vertex for vertex in adjacency}]
    for _ in range(iterations + 3):
        history.append({})
        for vertex, neighbours in adjacency.items():
            label_weights = Counter()
            for neighbour, weight in neighbours.items():
                label_weights[history[-2][neighbour]] += weight
            history[-1][vertex] = max(
                label_weights, key=lambda label: (label_weights[label], label)
            )
    for vertex in adjacency:
        recent_labels = [labels[vertex] for labels in history[-4:]]
        yield vertex, recent_labels[0], max(
            recent_labels, key=lambda label: (recent_labels.count(label), label)
        ), len(set(recent_labels)) == 1


def run_synchronous_louvain_moves(adjacency, stopping_criteria):
    degree = {vertex: neighbours.total() for vertex, neighbours in adjacency.items()}
    total_degree, community = sum(degree.values()), {
        vertex: vertex for vertex in adjacency
    }

    def find_best_community(vertex, community_degrees):
        weight_by_community = Counter()
        gains = [(0, None)]
        for neighbour, weight in adjacency[vertex].items():
            weight_by_community[community[neighbour]] += weight
        for candidate, weight in weight_by_community.items():
            other_members_degree = community_degrees[candidate] - degree[vertex] * (
                candidate == community[vertex]
            )
            gain = (
                0
                if candidate == community[vertex] and not other_members_degree
                else weight * total_degree - degree[vertex] * other_members_degree
            )
            gains += [(gain, candidate)] * (gain > 0)
        return community[vertex] if len(gains) == 1 else max(gains)[1]

    stalled_rounds = previous_moves = 0
    while True:
        moves = 0
        for direction in (min, max):
            community_degrees = Counter()
            for vertex in adjacency:
                community_degrees[community[vertex]] += degree[vertex]
            next_community = {
                vertex: direction(
                    community[vertex], find_best_community(vertex, community_degrees)
                )
                for vertex in adjacency
            }
            moves += sum(
                next_community[vertex] != community[vertex] for vertex in adjacency
            )
            community = next_community
        stalled_rounds = stalled_rounds + (
            moves >= previous_moves - stopping_criteria.min_progress
        )
        previous_moves = moves
        if not moves or stalled_rounds > stopping_criteria.slow_pairs:
            return community


def _null_safe_sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_null_safe_sort_key(entry) for entry in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(value, other) -> bool:
    if isinstance(value, (list, tuple)) and other is not None:
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-8, abs_tol=1e-9)
    return value == other
