"""Statistics for the click and link tables after an initial load and two reruns of one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans.snapshots import upkeep
from crowdlens.sources.workspace import Workspace

RERUNS = 2


def snapshot_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts for the click table after cleaning the 2021-05-28 partition."""
    workspace = Workspace.temporary(spark, data_dir)
    target = "push_click_daily"
    upkeep.load_clicks(workspace, target)
    for _ in range(RERUNS):
        upkeep.rerun_click_day(workspace, target, "20210528")
    return upkeep.describe_clicks(workspace, target)


def link_subpartition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition counts for the link table after cleaning the 2021-11-16 device subpartition."""
    workspace = Workspace.temporary(spark, data_dir)
    target = "identity_link_daily"
    upkeep.load_links(workspace, target)
    for _ in range(RERUNS):
        upkeep.rerun_link_type(workspace, target, "20211116", "hdid")
    return upkeep.describe_links(workspace, target)
