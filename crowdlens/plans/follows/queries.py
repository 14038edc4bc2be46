"""Follow graph queries over the ``edge_line`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.operators.graph.louvain import ProgressCriterion
from crowdlens.plans.follows import ingest, seniority, structure
from crowdlens.sources.workspace import Workspace

AS_OF_DAY = "20211130"


def edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export and return each line's parsed edge or quarantine reason."""
    workspace = Workspace.temporary(spark, data_dir)
    return ingest.ingest_lines(workspace, workspace.source("edge_line"), delimiter=",")


def older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean account age of each account's older followers."""
    return seniority.count_older_followers(
        Workspace.temporary(spark, data_dir), AS_OF_DAY
    )


def weighted_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's weighted degree and neighbour count."""
    return structure.weigh_follows(Workspace.temporary(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's connected component and its size."""
    return structure.find_follow_components(Workspace.temporary(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each account."""
    return structure.count_follow_triangles(Workspace.temporary(spark, data_dir))


def label_propagation_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five label propagation iterations and return each account's cluster before and after the final vote."""
    return structure.cluster_follows(Workspace.temporary(spark, data_dir), iterations=5)


def louvain_local_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's community after one level of Louvain local moves."""
    progress = ProgressCriterion(min_progress=2_000, slow_pairs=1)
    return structure.find_follow_circles(Workspace.temporary(spark, data_dir), progress)


def follow_cluster_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of known fraud accounts in each cluster of the follow graph."""
    return structure.summarise_cluster_fraud(
        Workspace.temporary(spark, data_dir), iterations=5
    )


def edge_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest edges into the typed table and return each component's size, triangle count and cluster count."""
    workspace = Workspace.temporary(spark, data_dir)
    ingest.ingest_lines(workspace, workspace.source("edge_line"))
    return structure.profile_components(
        workspace, iterations=5, edges=ingest.EdgeSource(ingest.EDGE_TABLE)
    )
