"""Initial loads and single-partition reruns for the click and link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day, parse_strict_date
from crowdlens.plans.identity.links import is_established
from crowdlens.sources.workspace import Workspace

LINK_KEYS = ("dt", "link_type")
LINK_TYPES = ("mobile", "idnum", "hdid", "nick")


def load_clicks(workspace: Workspace, target: str) -> None:
    """Load raw clicks with a valid date into ``target``, partitioned by day."""
    workspace.table(target).load(
        workspace.source("push_click").filter(parse_strict_date("dt").isNotNull())
    )


def rerun_click_day(workspace: Workspace, target: str, run_day: str) -> DataFrame:
    """Overwrite one daily partition with deduplicated clicks that have non-null device and push IDs."""
    clean_df = (
        workspace.period("push_click", run_day)
        .dropna(subset=["hdid", "doc_id"])
        .distinct()
    )
    return workspace.table(target).replace(clean_df, format_iso_day(run_day))


def describe_clicks(workspace: Workspace, target: str) -> DataFrame:
    """Count the rows, distinct devices and distinct pushes in each daily partition."""
    device_count = F.count_distinct("hdid").alias("device_cnt")
    push_count = F.count_distinct("doc_id").alias("push_cnt")
    return (
        workspace.table(target)
        .read()
        .groupBy("dt")
        .agg(F.count("*").alias("row_cnt"), device_count, push_count)
    )


def load_links(workspace: Workspace, target: str) -> None:
    """Load raw links with a valid date and a known type into ``target``, partitioned by day and type."""
    has_valid_keys = parse_strict_date("dt").isNotNull() & F.col("link_type").isin(
        *LINK_TYPES
    )
    workspace.table(target, LINK_KEYS).load(
        workspace.source("identity_link").filter(has_valid_keys)
    )


def rerun_link_type(
    workspace: Workspace, target: str, run_day: str, link_type: str
) -> DataFrame:
    """Overwrite one (day, link type) partition with its established links."""
    links_df = workspace.period("identity_link", run_day).filter(
        (F.col("link_type") == link_type) & is_established()
    )
    return workspace.table(target, LINK_KEYS).replace(
        links_df, format_iso_day(run_day), link_type
    )


def describe_links(workspace: Workspace, target: str) -> DataFrame:
    """Count the rows and distinct accounts in each (day, link type) partition."""
    by_partition = workspace.table(target, LINK_KEYS).read().groupBy(*LINK_KEYS)
    return by_partition.agg(
        F.count("*").alias("row_cnt"), F.count_distinct("uid").alias("account_cnt")
    )
