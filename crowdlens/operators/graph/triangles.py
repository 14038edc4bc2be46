"""Triangle counting that scales to graphs with high-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.graph.edges import symmetrize_edges, join_vertex_values
from crowdlens.operators.joins import join_dimension
from crowdlens.sources.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``triangle_cnt`` for each ``vertex``, ignoring edge direction, duplicate edges and self-loops.

    Each edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii, 2011). This bounds the
    out-degree by sqrt(2 * edge count) and leaves hubs with almost no outgoing edges. Each triangle is found once,
    as a common out-neighbour of an edge's endpoints, so neighbour pairs are never enumerated.
    """
    unique_edges = materialize(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    degrees = (
        symmetrize_edges(unique_edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.count("*").alias("degree"))
    )
    adjacency = materialize(
        join_vertex_values(unique_edges.filter("src != dst"), degrees, "degree")
        .selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS low",
            "if(src_degree <= dst_degree, dst, src) AS high",
        )
        .groupBy("low")
        .agg(F.collect_list("high").alias("above_low"))
    )
    edge_neighbours = join_dimension(
        adjacency.withColumn("high", F.explode("above_low")),
        adjacency.toDF("high", "above_high"),
        "high",
    )
    triangles = edge_neighbours.select(
        "low",
        "high",
        F.explode(F.array_intersect("above_low", "above_high")).alias("top"),
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(low, high, top)) AS vertex", "1 AS found"
    )
    all_vertices = degrees.selectExpr("vertex", "0 AS found")
    return (
        triangle_vertices.unionByName(all_vertices)
        .groupBy("vertex")
        .agg(F.sum("found").alias("triangle_cnt"))
    )
