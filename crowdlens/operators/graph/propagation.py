"""Weighted label propagation with a final plurality vote.

Labels are initialised to the vertex id. In each iteration all vertices synchronously adopt the label with the largest
total weight among their neighbours, with ties broken by the larger label. Synchronous updates make many vertices
oscillate between two labels, so a vertex's final label is the most frequent over four consecutive iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.kernels.graphs import propagate_labels_locally
from crowdlens.operators.graph.components import find_component_roots
from crowdlens.operators.graph.neighbourhoods import PartitioningConfig, Neighbourhoods
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.session import task_count
from crowdlens.sources.scratch import ScratchTable, materialize

VOTING_ITERATIONS = 4
SMALL_COMPONENT_ARCS = 100_000


def propagate_labels(
    edges: DataFrame, iterations: int, layout: PartitioningConfig = PartitioningConfig()
) -> DataFrame:
    """Return each ``vertex``'s ``plain_label`` after ``iterations``, and its ``voted_label``.

    The vote covers that label and those of the next three iterations; the vertex is ``stable`` if all are equal.
    """
    return _vote_on_labels(
        _propagate_with_joins(edges, _voting_range(iterations), layout)
    )


def propagate_labels_by_component(
    edges: DataFrame, iterations: int, max_local_arcs: int = SMALL_COMPONENT_ARCS
) -> DataFrame:
    """Return the same result as ``propagate_labels``, much faster when most components are small.

    Labels never cross components. Components with at most ``max_local_arcs`` arcs are batched into tasks that run
    all iterations without a shuffle, and only larger components require a join in every iteration.
    """
    voting_range = _voting_range(iterations)
    edges = materialize(edges)
    edges_with_root = join_dimension(
        edges, find_component_roots(edges).withColumnRenamed("vertex", "src"), "src"
    )
    flagged_edges = ScratchTable(
        with_group_aggregates(
            edges_with_root,
            "root",
            (2 * F.count("*") <= max_local_arcs).alias("is_small"),
        ),
        small=F.count_if("is_small"),
        large=F.count_if(~F.col("is_small")),
    )
    labels = _propagate_in_tasks(
        flagged_edges.rows.filter("is_small"),
        flagged_edges.measures["small"],
        voting_range,
    )
    if flagged_edges.measures["large"]:
        large_component_edges = flagged_edges.rows.filter("NOT is_small").select(
            "src", "dst", "weight"
        )
        labels = labels.unionByName(
            _propagate_with_joins(
                large_component_edges, voting_range, PartitioningConfig()
            )
        )
    return _vote_on_labels(labels)


def _voting_range(iterations: int) -> range:
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, got {iterations}")
    return range(iterations, iterations + VOTING_ITERATIONS)


def _propagate_in_tasks(
    edges: DataFrame, edge_count: int, voting_range: range
) -> DataFrame:
    num_partitions = task_count(
        edges.sparkSession, edge_count, fewest_per_task=5_000, most_per_task=500_000
    )
    bucketed = edges.select(
        "src",
        "dst",
        "weight",
        F.pmod(F.xxhash64("root"), num_partitions).cast("int").alias("task"),
    )
    label_cols = [f"label_{iteration}" for iteration in voting_range]
    schema = ", ".join(f"{name} bigint" for name in ["vertex", *label_cols])
    groups = bucketed.repartitionById(num_partitions, "task").groupBy("task")
    labels = groups.applyInArrow(
        lambda table: propagate_labels_locally(
            table, voting_range[0], voting_range[-1]
        ),
        schema,
    )
    return labels.select("vertex", F.array(*label_cols).alias("labels"))


def _propagate_with_joins(
    edges: DataFrame, voting_range: range, layout: PartitioningConfig
) -> DataFrame:
    """Propagate labels with joins, materializing each iteration and retaining the last four for the vote."""
    history: list[ScratchTable] = []
    with Neighbourhoods(edges, layout) as graph:
        labels = graph.vertices.selectExpr("vertex", "vertex AS label")
        for _ in range(voting_range[-1]):
            # Once all labels match those from two iterations ago, they repeat with period two and can be reused.
            if len(history) > 2 and history[-1].measures == history[-3].measures:
                history.append(history[-2])
            else:
                checksum = F.bit_xor(F.xxhash64("vertex", "label"))
                history.append(
                    ScratchTable(
                        graph.poll(labels, _select_max_weight_label, by_task=True),
                        checksum=checksum,
                    )
                )
            labels = history[-1].rows
            if (
                len(history) > VOTING_ITERATIONS
                and (oldest := history.pop(0)) not in history
            ):
                oldest.discard()
    label_dfs = [
        table.rows.withColumn("ballot", F.lit(i)) for i, table in enumerate(history)
    ]
    ordered_labels = F.array(
        *[
            F.max(F.when(F.col("ballot") == i, F.col("label")))
            for i in range(VOTING_ITERATIONS)
        ]
    )
    return (
        reduce(DataFrame.union, label_dfs)
        .groupBy("vertex")
        .agg(ordered_labels.alias("labels"))
    )


def _select_max_weight_label(offers: DataFrame) -> DataFrame:
    label_weights = offers.groupBy("dst", "task", "label").agg(
        F.sum("weight").alias("weight")
    )
    best_labels = label_weights.groupBy("dst", "task").agg(
        F.max(F.struct("weight", "label")).alias("best")
    )
    return best_labels.selectExpr("dst AS vertex", "best.label")


def _vote_on_labels(labels: DataFrame) -> DataFrame:
    vote_counts = F.transform(
        "labels",
        lambda label: F.struct(
            (VOTING_ITERATIONS - F.size(F.array_remove("labels", label))).alias(
                "votes"
            ),
            label.alias("label"),
        ),
    )
    return labels.withColumn("winner", F.array_max(vote_counts)).select(
        "vertex",
        F.col("labels")[0].alias("plain_label"),
        F.col("winner.label").alias("voted_label"),
        (F.col("winner.votes") == VOTING_ITERATIONS).alias("stable"),
    )
