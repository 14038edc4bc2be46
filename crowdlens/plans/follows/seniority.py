"""Follower account age metrics. Being followed by older accounts is a signal that an account is genuine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import date_literal, days_between
from crowdlens.functions.values import parse_canonical_long
from crowdlens.operators.graph.edges import join_vertex_values
from crowdlens.plans.follows.ingest import read_follow_edges
from crowdlens.sources.workspace import Workspace


def count_older_followers(workspace: Workspace, as_of_day: str) -> DataFrame:
    """Return each account's count of follows from older accounts, and their mean account age in days."""
    age_days = days_between(F.min("regtime"), date_literal(as_of_day))
    account_ages = (
        workspace.source("risk_feature")
        .groupBy(parse_canonical_long("uid").alias("vertex"))
        .agg(age_days.alias("age"))
    )
    follows = join_vertex_values(
        read_follow_edges(workspace), account_ages, "age"
    ).filter("src_age > dst_age")
    return follows.groupBy(F.col("dst").alias("vertex")).agg(
        F.count("*").alias("older_cnt"), F.avg("src_age").alias("avg_age_days")
    )
