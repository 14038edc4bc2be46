"""Basic transformations of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.joins import join_dimension


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return both arcs of each edge in a single scan; a self-loop appears twice."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *attribute_cols,
    )


def weighted_arcs(edges: DataFrame) -> DataFrame:
    """Return one arc per ordered pair of adjacent vertices, summing the weights of duplicate and reversed edges."""
    return (
        symmetrize_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``vertex``'s weighted degree (``node_weight``, counting self-loops twice) and ``neighbour_cnt``."""
    return (
        weighted_arcs(edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(
            F.sum("weight").alias("node_weight"),
            F.count_if(F.expr("src != dst")).alias("neighbour_cnt"),
        )
    )


def join_vertex_values(
    edges: DataFrame, vertices: DataFrame, value_col: str
) -> DataFrame:
    """Add ``src_<value_col>`` and ``dst_<value_col>`` from a ``vertex`` table; drop edges with unmatched endpoints."""
    for endpoint in ("src", "dst"):
        edges = join_dimension(
            edges,
            vertices.selectExpr(
                f"vertex AS {endpoint}", f"{value_col} AS {endpoint}_{value_col}"
            ),
            endpoint,
        )
    return edges
