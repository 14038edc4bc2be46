"""The shortest path from every vertex to its nearest target."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.graph.edges import symmetrize_edges
from crowdlens.operators.joins import join_dimension
from crowdlens.sources.scratch import materialize


def shortest_paths_to_targets(
    edges: DataFrame, targets: DataFrame, max_hops: int
) -> DataFrame:
    """Return each ``vertex`` within ``max_hops`` of a target with the nearest ``target``, ``hops`` and ``path``.

    Ties are broken by the smaller target, then by the lexicographically smaller path from the vertex. A single
    multi-source breadth-first search starts from all ``targets``, which must be distinct, and keeps one path per
    vertex, so the cost of a hub is linear in its degree.
    """
    if max_hops < 1:
        raise ValueError(f"The hop limit must be at least 1, got {max_hops}")
    arcs = symmetrize_edges(materialize(edges.select("src", "dst")))
    levels = [
        targets.toDF("vertex").selectExpr(
            "vertex", "0 AS hops", "vertex AS target", "array(vertex) AS path"
        )
    ]
    for hops in range(1, max_hops + 1):
        frontier_arcs = join_dimension(
            arcs, levels[-1].withColumnRenamed("vertex", "src"), "src"
        )
        candidates = frontier_arcs.selectExpr(
            "dst AS vertex",
            f"{hops} AS hops",
            "target",
            "array_prepend(path, dst) AS path",
        )
        # A neighbour of the frontier is either unvisited or in one of the last two levels.
        shortest = reduce(DataFrame.union, levels[-2:], candidates).groupBy("vertex")
        shortest = shortest.agg(
            F.min(F.struct("hops", "target", "path")).alias("best")
        ).select("vertex", "best.*")
        levels.append(materialize(shortest.filter(F.col("hops") == hops)))
    return reduce(DataFrame.union, levels)
