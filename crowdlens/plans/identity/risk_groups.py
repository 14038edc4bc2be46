"""Risk groups: connected components of accounts linked by phone or identity numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.graph.components import find_component_roots
from crowdlens.operators.joins import with_group_aggregates
from crowdlens.plans.fraud.profiles import read_known_fraud_accounts
from crowdlens.plans.identity.links import (
    ACCOUNT_TYPE,
    VERIFIED_TYPES,
    read_links,
    publish_index,
    with_vertex_ids,
)
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

GROUP_TABLE = "risk_group"


def publish_risk_groups(workspace: Workspace, run_day: str) -> DataFrame:
    """Publish a day's vertices, each with its group's minimum account ``uid`` and vertex count."""
    links = read_links(workspace, run_day, VERIFIED_TYPES)
    index = publish_index(workspace, "risk_vertex_index", run_day, links)
    roots = find_component_roots(with_vertex_ids(links, index)).toDF(
        "vertex_id", "root"
    )
    min_uid = F.min(F.when(F.col("vertex_type") == ACCOUNT_TYPE, F.col("vertex_value")))
    agg_exprs = min_uid.alias("group_uid"), F.count("*").alias("group_size")
    groups = with_group_aggregates(
        index.join(roots, "vertex_id"), "root", *agg_exprs
    ).drop("vertex_id", "root")
    return (
        workspace.table(GROUP_TABLE).replace(groups, format_iso_day(run_day)).drop("dt")
    )


def compare_risk_groups(
    workspace: Workspace, previous_day: str, run_day: str
) -> DataFrame:
    """Classify each account's group membership across two snapshots as ``new``, ``gone``, ``same`` or ``changed``.

    Deleted links can split groups, so each day's groups are computed from its own snapshot. Two groups contain
    the same accounts if their intersection size equals both group sizes, so no member lists are needed.
    """

    def get_memberships(prefix: str, day: str) -> DataFrame:
        memberships = with_group_aggregates(
            _get_or_create_account_groups(workspace, day),
            "group_uid",
            F.count("*").alias(f"{prefix}_size"),
        )
        return memberships.withColumnRenamed("group_uid", f"{prefix}_group")

    old_groups = get_memberships("old", previous_day)
    new_groups = get_memberships("new", run_day)
    joined = materialize(old_groups.join(new_groups, "uid", "full"))
    with_overlap = with_group_aggregates(
        joined, ["old_group", "new_group"], F.count("*").alias("overlap")
    )
    status = (
        F.when(F.col("old_group").isNull(), "new")
        .when(F.col("new_group").isNull(), "gone")
        .when(F.expr("overlap = old_size AND overlap = new_size"), "same")
        .otherwise("changed")
    )
    return with_overlap.select(
        "uid", "old_group", "new_group", "old_size", "new_size", status.alias("status")
    )


def summarise_group_fraud(workspace: Workspace, run_day: str) -> DataFrame:
    """Return the known fraud count, fraud rate and order count for each group with at least two accounts."""
    fraud_accounts = read_known_fraud_accounts(workspace).withColumn(
        "is_fraud", F.lit(True)
    )
    orders_by_account = workspace.source("pay_order").groupBy(
        F.col("userid").alias("uid")
    )
    orders_by_account = orders_by_account.agg(
        F.count_distinct("order_id").alias("orders")
    )
    return (
        _get_or_create_account_groups(workspace, run_day)
        .join(fraud_accounts, "uid", "left")
        .join(orders_by_account, "uid", "left")
        .groupBy("group_uid")
        .agg(
            F.count("*").alias("account_cnt"),
            F.count("is_fraud").alias("fraud_cnt"),
            (F.count("is_fraud") / F.count("*")).alias("fraud_rate"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_cnt"),
        )
        .filter(F.col("account_cnt") >= 2)
    )


def _get_or_create_account_groups(workspace: Workspace, day: str) -> DataFrame:
    """Return each account's ``group_uid``, publishing the day's groups first if they are missing."""
    table = workspace.table(GROUP_TABLE)
    groups = (
        table.partition(format_iso_day(day))
        if table.is_complete(format_iso_day(day))
        else publish_risk_groups(workspace, day)
    )
    return groups.filter(F.col("vertex_type") == ACCOUNT_TYPE).selectExpr(
        "vertex_value AS uid", "group_uid"
    )
