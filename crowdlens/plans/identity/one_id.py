"""Identity resolution: cluster accounts and devices into one identity per person by co-usage frequency.

Connected components would merge everyone who ever used a shared device. Label propagation follows the
highest-weight edges instead, so a borrowed phone does not merge two identities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.graph.propagation import propagate_labels_by_component
from crowdlens.operators.joins import join_dimension
from crowdlens.plans.identity.links import (
    ACCOUNT_TYPE,
    VERTEX_KEYS,
    is_established,
    read_links,
    publish_index,
    with_vertex_ids,
)
from crowdlens.sources.workspace import Workspace

GROUP_TABLE = "one_id_group"
GROUP_KEYS = ["group_type", "group_value"]
VIEWING_TIME_COLUMNS = ("talk_dr", "sing_dr")


def publish_identities(
    workspace: Workspace, run_day: str, iterations: int = 20
) -> DataFrame:
    """Publish a day's mapping from each account and device to the representative vertex of its identity."""
    links = read_links(workspace, run_day, ["hdid"]).filter(is_established())
    index = publish_index(workspace, "one_id_vertex_index", run_day, links)
    edges = with_vertex_ids(links, index).selectExpr("src", "dst", "cnt AS weight")
    labels = propagate_labels_by_component(edges, iterations).selectExpr(
        "vertex AS vertex_id", "voted_label"
    )
    group_lookup = index.select(*VERTEX_KEYS, "vertex_id").toDF(
        *GROUP_KEYS, "voted_label"
    )
    groups = join_dimension(
        index.join(labels, "vertex_id"), group_lookup, "voted_label"
    ).select(*VERTEX_KEYS, *GROUP_KEYS)
    return (
        workspace.table(GROUP_TABLE).replace(groups, format_iso_day(run_day)).drop("dt")
    )


def roll_up_viewing(workspace: Workspace, run_day: str) -> DataFrame:
    """Aggregate device viewing times for each identity published for the run day."""
    profiles_by_device = workspace.source("device_profile").groupBy(
        F.col("hdid").alias("vertex_value")
    )
    viewing_times = profiles_by_device.agg(
        F.lit("hdid").alias("vertex_type"),
        *[F.max(name).alias(name) for name in VIEWING_TIME_COLUMNS],
    )
    members = (
        workspace.table(GROUP_TABLE)
        .partition(format_iso_day(run_day))
        .join(viewing_times, VERTEX_KEYS, "left")
    )
    return members.groupBy(GROUP_KEYS).agg(
        F.count_if(F.col("vertex_type") == ACCOUNT_TYPE).alias("account_cnt"),
        F.count_if(F.col("vertex_type") == "hdid").alias("device_cnt"),
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in VIEWING_TIME_COLUMNS
        ],
    )
