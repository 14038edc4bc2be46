"""Connected components by iterative graph contraction.

Each task merges its edges into local components and labels each with a representative vertex, the root.
A vertex assigned several roots by different tasks connects them, and these connections form the next,
smaller graph. Roots are chosen by a new random rank at each level, so the vertex count shrinks by a constant
factor regardless of the diameter (Boegeholz, Brand and Todor, 2020), and the edge count never grows. The result
is correct for any partitioning of the edges, so a hub's edges can be spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.kernels.graphs import contract_partition
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.sources.scratch import ScratchTable, materialize

BLOCK_EDGES = 2_000_000


def find_component_roots(
    edges: DataFrame, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Return each bigint ``vertex`` with its ``root``, an arbitrary representative vertex of its component."""
    levels = [_contract_edges(edges, 0, edges_per_block)]
    while levels[-1].measures["shared"]:
        root_edges = levels[-1].rows.select(
            F.array_min("roots").alias("src"), F.explode("roots").alias("dst")
        )
        levels.append(
            _contract_edges(
                root_edges.filter("src != dst"), len(levels), edges_per_block
            )
        )

    *lower_levels, roots = [
        level.rows.select("vertex", F.array_min("roots").alias("root"))
        for level in levels
    ]
    if not lower_levels:
        return roots
    for level in reversed(lower_levels):
        joined = join_dimension(level, roots.toDF("root", "final"), "root", "left")
        roots = joined.select("vertex", F.coalesce("final", "root").alias("root"))
    roots = materialize(roots)
    for level in levels:
        level.discard()
    return roots


def label_components(edges: DataFrame, edges_per_block: int = BLOCK_EDGES) -> DataFrame:
    """Return each ``vertex`` with its ``component``, labelled by minimum vertex id, and the ``component_size``."""
    aggregates = F.min("vertex").alias("component"), F.count("*").alias(
        "component_size"
    )
    return with_group_aggregates(
        find_component_roots(edges, edges_per_block), "root", *aggregates
    ).drop("root")


def _contract_edges(edges: DataFrame, level: int, edges_per_block: int) -> ScratchTable:
    """Materialize each vertex with its local ``roots``, at most one per block that contains one of its edges.

    Sorting makes the blocks deterministic, so a retried task produces roots consistent with the earlier output.
    """
    ranks = [
        F.xxhash64(F.lit(level), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    ranked = edges.select("src", "dst", *ranks).withColumn(
        "owner", F.greatest("src_rank", "dst_rank")
    )
    sorted_edges = (
        ranked.hint("rebalance", "owner")
        .sortWithinPartitions("owner", "src", "dst")
        .drop("owner")
    )
    local_roots = sorted_edges.mapInArrow(
        lambda batches: contract_partition(batches, edges_per_block),
        "vertex bigint, root bigint",
    )
    roots_by_vertex = local_roots.groupBy("vertex").agg(
        F.collect_set("root").alias("roots")
    )
    return ScratchTable(roots_by_vertex, shared=F.count_if(F.size("roots") > 1))
