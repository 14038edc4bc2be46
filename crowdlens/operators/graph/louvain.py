"""Louvain community detection (Blondel et al., 2008) with synchronous moves.

In each sweep every vertex scores its adjacent communities by ``w * M - k * S``: its edge weight into the
community times the total graph weight, minus its weighted degree times the community's weight. Scores are
exact integers, so results do not depend on the partitioning. Neighbours that move simultaneously could swap
communities indefinitely. ``local_moves`` prevents this oscillation by alternating the direction of moves, and
``alternating_moves``, which finds better communities, by alternating which half of the vertices may move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.kernels import graphs
from crowdlens.operators.graph.edges import symmetrize_edges
from crowdlens.operators.graph.modularity import collapse_communities
from crowdlens.operators.graph.neighbourhoods import PartitioningConfig, Neighbourhoods
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.sources.scratch import ScratchTable, materialize

MIN_MODULARITY_GAIN = 0.001
SMALL_GRAPH_EDGES = 50_000


@dataclass(frozen=True)
class ProgressCriterion:
    """Stopping criterion for ``local_moves``.

    Moves are counted per pair of sweeps. A pair is slow unless its move count drops by more than ``min_progress``
    from the previous pair. Iteration stops when a pair has no moves, or after more than ``slow_pairs`` slow pairs.
    """

    min_progress: int = 2_000
    slow_pairs: int = 1


@dataclass(frozen=True)
class GainCriterion:
    """Stops a level once more than ``slow_pairs`` pairs of sweeps each gain at most ``min_gain`` in modularity."""

    min_gain: float = MIN_MODULARITY_GAIN
    slow_pairs: int = 2


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy. Each community is labelled by its minimum original vertex id.

    ``vertices`` and ``edges`` form this level's graph, in which each vertex is a community of the previous
    level; ``members`` maps each original ``vertex`` to its ``community``.
    """

    number: int
    modularity: float
    vertices: DataFrame
    edges: DataFrame
    members: DataFrame


def local_moves(
    edges: DataFrame,
    criterion: ProgressCriterion = ProgressCriterion(),
    layout: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Run sweeps until ``criterion`` is met; return each ``vertex`` with its ``community`` and ``node_weight``.

    Each community is labelled by its initial vertex. Odd sweeps only allow moves to smaller labels, and even
    sweeps to larger ones. A self-loop counts towards the vertex's current community, which discourages moving.
    """
    with Neighbourhoods(edges, layout, own_state=True) as graph:
        states, current = graph.vertices.withColumn("community", F.col("vertex")), None
        slow_pairs = previous_moves = 0
        while True:
            moves = 0
            for direction in ("best < home", "best > home"):
                previous, current = current, _sweep(
                    graph,
                    states,
                    F.expr(direction),
                    F.col("community"),
                    loops_hold=True,
                )
                if previous:
                    previous.discard()
                states = current.rows.select("vertex", "community", "node_weight")
                moves += current.measures["moves"]
            slow_pairs += moves >= previous_moves - criterion.min_progress
            if moves == 0 or slow_pairs > criterion.slow_pairs:
                return states
            previous_moves = moves


def alternating_moves(
    edges: DataFrame,
    seed: int,
    criterion: GainCriterion = GainCriterion(),
    small_edges: int = SMALL_GRAPH_EDGES,
) -> DataFrame:
    """Run sweeps until ``criterion`` is met; return each ``vertex`` with its ``community`` and ``node_weight``.

    Each community is labelled by a hash of its initial vertex, and each pair of sweeps splits the vertices in half
    on the next bit of that hash. Self-loops move with their vertex, so scores exclude them. A graph with at most
    ``small_edges`` edges, typical of the upper levels, runs all its sweeps in a single task, with the same result.
    """
    edge_count, graph_weight = edges.agg(
        F.count("*"), 2 * F.zeroifnull(F.sum("weight"))
    ).first()
    if edge_count <= small_edges and graph_weight**2 < 2**63:
        arcs = symmetrize_edges(edges).withColumn(
            "name", F.xxhash64(F.lit(seed), "dst")
        )
        thresholds = criterion.min_gain, criterion.slow_pairs
        assignments = (
            arcs.coalesce(1)
            .groupBy()
            .applyInArrow(
                lambda table: graphs.alternating_moves(table, *thresholds),
                "vertex bigint, community bigint, node_weight bigint",
            )
        )
        return materialize(assignments)

    # Hashes do not compress, so communities are shuffled as their initial vertex id and hashed only when needed.
    hash_label = partial(F.xxhash64, F.lit(seed))
    modularities = []
    with Neighbourhoods(edges, own_state=True) as graph:
        states, current = graph.vertices.withColumn("community", F.col("vertex")), None
        while not graphs.has_converged(
            modularities, criterion.min_gain, criterion.slow_pairs
        ):
            pair_index, parity = divmod(len(modularities), 2)
            may_move = F.getbit(hash_label("vertex"), F.lit(pair_index % 64)) == parity
            previous, current = current, _sweep(
                graph, states, may_move, hash_label("community"), loops_hold=False
            )
            if previous:
                previous.discard()
            states = current.rows.select("vertex", "community", "node_weight")
            modularities.append(current.measures["modularity"] or 0.0)
    return current.rows.select(
        "vertex", hash_label("home").alias("community"), "node_weight"
    )


def find_levels(
    edges: DataFrame, criterion: GainCriterion = GainCriterion()
) -> Iterator[Level]:
    """Yield levels while each improves the modularity by more than ``MIN_MODULARITY_GAIN``.

    The original graph is processed with joins regardless of size; only small collapsed graphs run in a single task.
    """
    members, best_modularity = None, -math.inf
    for level in count():
        assignments = alternating_moves(
            edges, level, criterion, SMALL_GRAPH_EDGES if level else 0
        )
        aggregates = F.min("vertex").alias("name"), F.sum("node_weight").alias(
            "community_weight"
        )
        vertices = ScratchTable(
            with_group_aggregates(assignments, "community", *aggregates).selectExpr(
                "vertex", "name AS community", "node_weight", "community_weight"
            ),
            weight=F.sum("node_weight"),
            squares=F.sum(
                F.col("node_weight").cast("double") * F.col("community_weight")
            ),
        )
        collapsed = ScratchTable(
            collapse_communities(edges, vertices.rows),
            inside=F.expr("sum(if(src = dst, 2 * weight, 0))"),
        )
        graph_weight = vertices.measures["weight"]
        modularity = 0.0
        if graph_weight:
            modularity = (
                collapsed.measures["inside"] / graph_weight
                - vertices.measures["squares"] / graph_weight**2
            )
        if modularity <= best_modularity + MIN_MODULARITY_GAIN:
            return
        members = _reassign_communities(members, vertices.rows)
        yield Level(level, modularity, vertices.rows, edges, members)
        edges = collapsed.rows
        best_modularity = modularity


def _reassign_communities(members: DataFrame | None, vertices: DataFrame) -> DataFrame:
    if members is None:
        return vertices.select("vertex", "community")
    merged = join_dimension(
        members,
        vertices.selectExpr("vertex AS community", "community AS merged"),
        "community",
    )
    return materialize(merged.selectExpr("vertex", "merged AS community"))


def _sweep(
    graph: Neighbourhoods,
    states: DataFrame,
    may_move: Column,
    name: Column,
    loops_hold: bool,
) -> ScratchTable:
    """Move each vertex that satisfies ``may_move`` from its current community (``home``) to its ``best`` one.

    Ties are broken by ``name``. The table's metrics are the number of ``moves`` and the ``modularity`` before them.
    """
    totals = states.groupBy("community").agg(F.sum("node_weight").alias("total"))
    # Join the totals last so that the states end up ordered by community, which compresses best.
    routed_states = join_dimension(
        graph.addressed(states.drop("node_weight")), totals, "community", "left"
    )
    candidates = graph.poll(
        routed_states,
        lambda messages: _find_best_community(messages, graph.weight, name, loops_hold),
        by_task=True,
    )
    modularity_term = f"(inside - node_weight * (home_total / {graph.weight or 1})) / {graph.weight or 1}"
    updated = candidates.withColumn(
        "moved", (may_move & F.expr("best != home")).eqNullSafe(True)
    ).selectExpr(
        "vertex",
        "home",
        "if(moved, best, home) AS community",
        "node_weight",
        "moved",
        "inside",
        "home_total",
    )
    return ScratchTable(
        updated, moves=F.count_if("moved"), modularity=F.sum(F.expr(modularity_term))
    )


def _find_best_community(
    messages: DataFrame, graph_weight: int, name: Column, loops_hold: bool
) -> DataFrame:
    """Return each vertex's ``best`` community, if any scores above zero, and its current one (``home``) with weights."""
    weight_sql = "weight" if loops_hold else "if(src = dst, 0, weight)"
    exact_type = "bigint" if graph_weight**2 < 2**63 else "decimal(19, 0)"
    score_sql = f"cast(pull AS {exact_type}) * {graph_weight} - cast(node_weight AS {exact_type}) * others"
    return (
        messages.groupBy("dst", "task", "node_weight", "community")
        .agg(
            F.expr(f"sum({weight_sql}) AS pull"),
            F.expr("sum(weight) AS weight"),
            F.expr("max(total) AS total"),
            F.expr("max(src = dst) AS is_own"),
        )
        .selectExpr("*", "if(is_own, total - node_weight, total) AS others")
        .selectExpr("*", f"if(is_own AND others = 0, 0, {score_sql}) AS rating")
        .groupBy(F.col("dst").alias("vertex"), "task", "node_weight")
        .agg(
            F.max(
                F.when(
                    F.col("rating") > 0,
                    F.struct("rating", name.alias("name"), "community"),
                )
            ).alias("best"),
            F.expr("max(if(is_own, community, null)) AS home"),
            F.expr("max(if(is_own, weight, null)) AS inside"),
            F.expr("max(if(is_own, total, null)) AS home_total"),
        )
        .withColumn("best", F.col("best.community"))
    )
