"""Structural metrics for the follow graph, and fraud rates per cluster.

These help detect purchased followers, which form isolated components and do not follow each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import parse_canonical_long
from crowdlens.operators.graph.components import label_components
from crowdlens.operators.graph.edges import weighted_degrees
from crowdlens.operators.graph.louvain import ProgressCriterion, local_moves
from crowdlens.operators.graph.propagation import propagate_labels
from crowdlens.operators.graph.triangles import count_triangles
from crowdlens.plans.follows.ingest import EdgeSource, read_follow_edges
from crowdlens.plans.fraud.profiles import read_known_fraud_accounts
from crowdlens.sources.workspace import Workspace


def weigh_follows(workspace: Workspace, edges: EdgeSource = EdgeSource()) -> DataFrame:
    """Return each account's weighted degree and neighbour count."""
    return weighted_degrees(read_follow_edges(workspace, edges))


def find_follow_components(
    workspace: Workspace, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Return each account's connected component, labelled by its smallest account ID, and the component size."""
    return label_components(read_follow_edges(workspace, edges))


def count_follow_triangles(
    workspace: Workspace, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Count the triangles that contain each account."""
    return count_triangles(read_follow_edges(workspace, edges))


def cluster_follows(
    workspace: Workspace, iterations: int = 5, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Cluster the accounts by label propagation; return their labels before and after the final vote."""
    return propagate_labels(read_follow_edges(workspace, edges), iterations)


def find_follow_circles(
    workspace: Workspace,
    progress: ProgressCriterion = ProgressCriterion(),
    edges: EdgeSource = EdgeSource(),
) -> DataFrame:
    """Return each account's fine-grained ``community`` after one level of Louvain local moves."""
    return local_moves(read_follow_edges(workspace, edges), progress).select(
        "vertex", "community"
    )


def profile_components(
    workspace: Workspace, iterations: int = 5, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Compute size, triangle and cluster metrics for each connected component.

    These distinguish densely connected groups from chains and large, sparse components.
    """
    edges_df = read_follow_edges(workspace, edges)
    degree = F.col("neighbour_cnt")
    vertices = label_components(edges_df)
    for vertex_metrics in (
        weighted_degrees(edges_df),
        count_triangles(edges_df),
        propagate_labels(edges_df, iterations),
    ):
        vertices = vertices.join(vertex_metrics, "vertex")
    return vertices.groupBy("component").agg(
        F.count("*").alias("vertex_cnt"),
        F.expr("sum(neighbour_cnt) DIV 2 AS pair_cnt"),
        F.expr("sum(triangle_cnt) DIV 3 AS triangle_cnt"),
        F.expr("sum(node_weight) DIV 2 AS total_weight"),
        F.try_divide(F.sum("triangle_cnt"), F.sum(degree / 2 * (degree - 1))).alias(
            "transitivity"
        ),
        F.count_distinct("voted_label").alias("cluster_cnt"),
    )


def summarise_cluster_fraud(
    workspace: Workspace, iterations: int = 5, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Return each follow cluster's known fraud count and rate, to find fraud rings that share no phone or identity."""
    fraud_accounts = read_known_fraud_accounts(workspace).select(
        parse_canonical_long("uid").alias("vertex"), F.lit(True).alias("is_fraud")
    )
    accounts = cluster_follows(workspace, iterations, edges).join(
        fraud_accounts, "vertex", "left"
    )
    return accounts.groupBy(F.col("voted_label").alias("cluster")).agg(
        F.count("*").alias("account_cnt"),
        F.count("is_fraud").alias("fraud_cnt"),
        (F.count("is_fraud") / F.count("*")).alias("fraud_rate"),
    )
