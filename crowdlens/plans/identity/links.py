"""Graph representation of a daily ``identity_link`` snapshot.

A vertex is keyed by ``vertex_type`` and ``vertex_value``, so an account number entered as a phone number
does not collide with that account. Every link connects an account to a vertex of another type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.functions.values import is_non_empty
from crowdlens.operators.joins import join_dimension
from crowdlens.operators.ordering import with_global_row_number
from crowdlens.sources.workspace import Workspace

ACCOUNT_TYPE = "uid"
VERTEX_KEYS = ["vertex_type", "vertex_value"]

# Phone and identity numbers are hard to obtain, so sharing one is strong evidence that accounts are related.
VERIFIED_TYPES = ("mobile", "idnum")
LINK_TYPES = (*VERIFIED_TYPES, "hdid", "nick")
MIN_LOGIN_DAYS = 2


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Keep links with a non-empty ``uid`` and ``link_value``."""
    return links.filter(is_non_empty("uid") & is_non_empty("link_value"))


def read_links(
    workspace: Workspace, day: str, link_types: Sequence[str] | None = None
) -> DataFrame:
    """Read a day's valid links, optionally filtered by link type."""
    links = filter_valid_links(workspace.period("identity_link", day))
    return (
        links
        if link_types is None
        else links.filter(F.col("link_type").isin(*link_types))
    )


def is_established() -> Column:
    """Return a predicate matching non-device links, and device links with at least ``MIN_LOGIN_DAYS`` login days.

    The result is null for a device link with a null ``cnt``.
    """
    return (F.col("link_type") != "hdid") | (F.col("cnt") >= MIN_LOGIN_DAYS)


def link_endpoints(links: DataFrame, *extra_exprs: str) -> DataFrame:
    """Unpivot each link into one row per endpoint, also selecting ``extra_exprs``."""
    return links.selectExpr(
        f"stack(2, '{ACCOUNT_TYPE}', uid, link_type, link_value) AS (vertex_type, vertex_value)",
        *extra_exprs,
    )


def index_vertices(links: DataFrame) -> DataFrame:
    """Assign each vertex a zero-based ``vertex_id``, ordered by type and value so that ids are deterministic."""
    return with_global_row_number(
        link_endpoints(links).distinct(), VERTEX_KEYS, "vertex_id"
    )


def publish_index(
    workspace: Workspace, table_name: str, run_day: str, links: DataFrame
) -> DataFrame:
    """Build the vertex index and publish it as the run day's partition of ``table_name``."""
    return (
        workspace.table(table_name)
        .replace(index_vertices(links), format_iso_day(run_day))
        .drop("dt")
    )


def with_vertex_ids(links: DataFrame, index: DataFrame) -> DataFrame:
    """Add the vertex ids of each link's value (``src``) and account (``dst``)."""
    account_ids = index.filter(F.col("vertex_type") == ACCOUNT_TYPE).selectExpr(
        "vertex_value AS uid", "vertex_id AS dst"
    )
    value_ids = index.selectExpr(
        "vertex_type AS link_type", "vertex_value AS link_value", "vertex_id AS src"
    )
    return join_dimension(
        join_dimension(links, value_ids, ["link_type", "link_value"]),
        account_ids,
        "uid",
    )


def publish_vertex_index(workspace: Workspace, run_day: str) -> DataFrame:
    """Assign dense ids to a day's vertices of all types and publish the index."""
    return publish_index(
        workspace, "identity_vertex_index", run_day, read_links(workspace, run_day)
    )


def encode_edges(workspace: Workspace, run_day: str) -> DataFrame:
    """Encode a day's established links as typed edges between vertex ids, weighting device edges by login days."""
    links = read_links(workspace, run_day)
    login_days = F.sum(F.when(F.col("link_type") == "hdid", F.col("cnt")))
    grouped_links = links.filter(is_established()).groupBy(
        "link_type", "link_value", "uid"
    )
    edges = with_vertex_ids(
        grouped_links.agg(F.coalesce(login_days, F.lit(1)).alias("weight")),
        index_vertices(links),
    )
    return edges.selectExpr(
        "src AS src_id", "dst AS dst_id", "concat(link_type, '_conn') AS conn", "weight"
    )
