"""Modularity scoring and community aggregation for a weighted graph with given community assignments.

An assignments table maps every ``vertex`` to one ``community``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.graph.edges import join_vertex_values
from crowdlens.operators.joins import with_group_aggregates
from crowdlens.sources.scratch import ScratchTable


def modularity_by_community(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each ``community``'s size, weights and contribution to the modularity.

    The ``modularity`` column sums to the standard metric. ``clamped_modularity`` excludes vertices with a
    negative contribution, i.e. those less connected to their community than expected by chance.
    """
    endpoints = join_vertex_values(edges, assignments, "community").selectExpr(
        "stack(2, src, src_community, dst, dst_community) AS (vertex, community)",
        "weight",
        "if(src_community = dst_community, weight, 0) AS inside",
    )
    vertices = ScratchTable(
        endpoints.groupBy("vertex", "community").agg(
            F.sum("weight").alias("degree"), F.sum("inside").alias("inside")
        ),
        weight=F.sum("degree"),
    )
    graph_weight = float(vertices.measures["weight"] or 1)
    terms = with_group_aggregates(
        vertices.rows, "community", F.sum("degree").alias("total")
    ).withColumn(
        "term",
        (
            F.col("inside") * graph_weight
            - F.col("total") * F.col("degree").cast("double")
        )
        / graph_weight**2,
    )
    return terms.groupBy("community").agg(
        F.count("*").alias("vertex_cnt"),
        F.sum("inside").alias("internal_weight"),
        F.sum("degree").alias("total_weight"),
        F.sum("term").alias("modularity"),
        F.sum(F.greatest("term", F.lit(0.0))).alias("clamped_modularity"),
    )


def collapse_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the community-level graph, with ``src <= dst``; intra-community edges become self-loops."""
    community_cols = ("src_community", "dst_community")
    return (
        join_vertex_values(edges, assignments, "community")
        .groupBy(
            F.least(*community_cols).alias("src"),
            F.greatest(*community_cols).alias("dst"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def build_community_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the weight between each pair of adjacent communities, and each community's internal weight.

    The internal weight counts each edge twice, once per endpoint, as a degree does.
    """
    return collapse_communities(edges, assignments).selectExpr(
        "src AS src_community",
        "dst AS dst_community",
        "if(src = dst, 2 * weight, weight) AS weight",
    )
