"""Identity graph jobs for the snapshots of 15 and 16 November 2021."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans.identity import lasting_index, links, neighbours, one_id
from crowdlens.plans.identity.risk_groups import (
    compare_risk_groups,
    publish_risk_groups,
    summarise_group_fraud,
)
from crowdlens.sources.workspace import Workspace

PREVIOUS_DAY = "20211115"
RUN_DAY = "20211116"
PAYMENT_DAY = "20211130"


def identity_vertex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic id to every vertex in the run day's snapshot."""
    return links.publish_vertex_index(Workspace.temporary(spark, data_dir), RUN_DAY)


def identity_edge_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the run day's links as typed, weighted edges between vertex ids."""
    return links.encode_edges(Workspace.temporary(spark, data_dir), RUN_DAY)


def vertex_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persistent vertex index through the previous day, then upsert the remaining snapshots."""
    workspace = Workspace.temporary(spark, data_dir)
    lasting_index.merge_snapshots(workspace, PREVIOUS_DAY)
    return lasting_index.merge_snapshots(workspace)


def risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts, phone numbers and identity numbers by connected component."""
    return publish_risk_groups(Workspace.temporary(spark, data_dir), RUN_DAY)


def risk_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's risk group between consecutive snapshots."""
    return compare_risk_groups(
        Workspace.temporary(spark, data_dir), PREVIOUS_DAY, RUN_DAY
    )


def risk_group_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise known fraud and payment activity per risk group."""
    return summarise_group_fraud(Workspace.temporary(spark, data_dir), RUN_DAY)


def risk_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's neighbouring accounts within four hops via phone and identity numbers."""
    return neighbours.publish_risk_neighbours(
        Workspace.temporary(spark, data_dir), RUN_DAY
    )


def risk_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's neighbouring accounts within four hops, without listing them."""
    return neighbours.count_risk_neighbours(
        Workspace.temporary(spark, data_dir), RUN_DAY
    )


def nickname_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's neighbouring accounts within four hops via nicknames."""
    return neighbours.publish_nickname_neighbours(
        Workspace.temporary(spark, data_dir), RUN_DAY
    )


def account_phone_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phone numbers indirectly reachable from each account within four hops."""
    return neighbours.indirect_phones(Workspace.temporary(spark, data_dir), RUN_DAY)


def exact_three_hop_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex pairs that are exactly three hops apart."""
    return neighbours.vertices_at_distance(
        Workspace.temporary(spark, data_dir), RUN_DAY, hops=3
    )


def typed_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths from each device to an identity number, and from each nickname to a phone number."""
    workspace = Workspace.temporary(spark, data_dir)
    device_paths = neighbours.trace_typed_paths(workspace, RUN_DAY, "hdid", "idnum")
    return device_paths.union(
        neighbours.trace_typed_paths(workspace, RUN_DAY, "nick", "mobile")
    )


def payers_near_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that paid on 30 November and are within four hops of a known fraud account."""
    return neighbours.flag_payers_near_fraud(
        Workspace.temporary(spark, data_dir), PAYMENT_DAY, RUN_DAY
    )


def one_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map accounts and devices to their resolved identities."""
    return one_id.publish_identities(Workspace.temporary(spark, data_dir), RUN_DAY)


def one_id_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing time per identity."""
    workspace = Workspace.temporary(spark, data_dir)
    one_id.publish_identities(workspace, RUN_DAY)
    return one_id.roll_up_viewing(workspace, RUN_DAY)
