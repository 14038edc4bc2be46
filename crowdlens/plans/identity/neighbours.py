"""K-hop neighbourhood queries on the identity graph.

Two accounts that share a phone are two hops apart. These traversals are shallow, so they run on vertex names
of the form ``type:value``: assigning numeric ids first would cost more shuffles than it saves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.graph.paths import shortest_paths_to_targets
from crowdlens.operators.graph.reach import Reachability
from crowdlens.operators.joins import join_dimension
from crowdlens.plans.fraud.profiles import read_known_fraud_accounts, read_payers
from crowdlens.plans.identity.links import (
    ACCOUNT_TYPE,
    LINK_TYPES,
    VERIFIED_TYPES,
    read_links,
    publish_index,
)
from crowdlens.sources.csv_graph import EDGE_SCHEMA, VERTEX_SCHEMA, read_csv
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

MAX_HOPS = 4
MIN_INDIRECT_HOPS = 2


def build_named_edges(links: DataFrame) -> DataFrame:
    """Convert each link to an edge between the vertex names of its value (``src``) and account (``dst``)."""
    src_name = F.concat_ws(":", "link_type", "link_value")
    return links.select(
        src_name.alias("src"), _account_name().alias("dst"), "link_type"
    )


def publish_risk_neighbours(
    workspace: Workspace, run_day: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Publish each account's neighbours within ``max_hops`` via shared phone and identity numbers."""
    neighbour_lists = _find_nearby_accounts(
        read_links(workspace, run_day, VERIFIED_TYPES), max_hops
    )
    return (
        workspace.table("risk_neighbour")
        .replace(neighbour_lists, format_iso_day(run_day))
        .drop("dt")
    )


def count_risk_neighbours(
    workspace: Workspace, run_day: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each account's neighbour count and nearest neighbour via shared phone and identity numbers.

    Unlike the neighbour lists, the output is one small row per account even if millions of accounts share a phone.
    """
    return (
        _search_accounts(read_links(workspace, run_day, VERIFIED_TYPES), max_hops)
        .summary()
        .select(
            _value("source").alias("uid"),
            F.col("target_cnt").alias("neighbour_cnt"),
            _value("nearest").alias("nearest_uid"),
        )
    )


def publish_nickname_neighbours(
    workspace: Workspace, run_day: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Publish the nickname graph's vertex index and each account's neighbouring accounts within ``max_hops``."""
    links = read_links(workspace, run_day, ["nick"])
    publish_index(workspace, "nickname_vertex_index", run_day, links)
    neighbour_lists = _find_nearby_accounts(links, max_hops)
    return (
        workspace.table("nickname_neighbour")
        .replace(neighbour_lists, format_iso_day(run_day))
        .drop("dt")
    )


def neighbours_from_csv(
    workspace: Workspace, vertex_path: str, edge_path: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """List each account's neighbouring accounts in a graph read from CSV, ignoring edges to unknown vertices."""
    raw_vertices = read_csv(workspace.spark, vertex_path, VERTEX_SCHEMA)
    edges = read_csv(workspace.spark, edge_path, EDGE_SCHEMA)
    vertex_refs = raw_vertices.selectExpr(
        "vertices AS vertex",
        f"types <=> '{ACCOUNT_TYPE}' AS is_account",
        "0 AS edge_cnt",
    ).union(edges.selectExpr("explode(array(src, dst))", "null", "1"))
    degrees = vertex_refs.groupBy("vertex").agg(
        F.bool_or("is_account").alias("is_account"), F.sum("edge_cnt")
    )
    # Prune non-account vertices with degree below 2, since no path can pass through them.
    pruned_vertices = (
        degrees.toDF(*vertex_refs.columns).dropna().filter("is_account OR edge_cnt > 1")
    )
    vertices = materialize(pruned_vertices.drop("edge_cnt"))
    for endpoint in ("src", "dst"):
        edges = join_dimension(
            edges,
            vertices.select(F.col("vertex").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    accounts = vertices.filter("is_account").select("vertex")
    neighbour_lists = Reachability.search(edges, accounts, accounts, max_hops).lists(
        MIN_INDIRECT_HOPS
    )
    return neighbour_lists.select(
        F.col("source").alias("item"), F.array_join("targets", ",").alias("nlist")
    )


def indirect_phones(
    workspace: Workspace, run_day: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """List the phone numbers reachable from each account via non-device links, excluding its own."""
    links = read_links(workspace, run_day, [*VERIFIED_TYPES, "nick"])
    shared_edges = _shared_value_edges(links)
    accounts = shared_edges.select("dst").distinct()
    phone_edges = build_named_edges(links.filter(F.col("link_type") == "mobile")).drop(
        "link_type"
    )
    phone_edges = materialize(join_dimension(phone_edges, accounts, "dst", "left_semi"))
    reachability = Reachability.search(
        shared_edges.unionByName(phone_edges),
        accounts,
        phone_edges.select("src").distinct(),
        max_hops,
    )
    return reachability.lists(MIN_INDIRECT_HOPS).select(
        _value("source").alias("uid"),
        F.transform("targets", _value).alias("phones"),
        F.size("targets").cast("bigint").alias("phone_cnt"),
    )


def vertices_at_distance(
    workspace: Workspace, run_day: str, hops: int = 3
) -> DataFrame:
    """Return the ordered pairs of accounts, phones and identity numbers that are exactly ``hops`` apart."""
    edges = build_named_edges(read_links(workspace, run_day, VERIFIED_TYPES))
    vertices = materialize(edges.select(F.explode(F.array("src", "dst"))).distinct())
    return (
        Reachability.search(edges, vertices, vertices, hops)
        .farthest_pairs()
        .select(
            _vertex_type("source").alias("src_type"),
            _value("source").alias("src_value"),
            _vertex_type("target").alias("dst_type"),
            _value("target").alias("dst_value"),
        )
    )


def list_typed_neighbours(
    workspace: Workspace,
    run_day: str,
    source_type: str,
    target_type: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """List the ``target_type`` vertices reachable from each ``source_type`` vertex via links of any type."""
    edges = materialize(build_named_edges(read_links(workspace, run_day, LINK_TYPES)))
    sources, targets = (
        _vertices_of_type(edges, vertex_type)
        for vertex_type in (source_type, target_type)
    )
    return Reachability.search(edges, sources, targets, max_hops).lists(min_hops=1)


def trace_typed_paths(
    workspace: Workspace,
    run_day: str,
    source_type: str,
    target_type: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the shortest path from each ``source_type`` vertex to the nearest ``target_type`` vertex."""
    edges = build_named_edges(read_links(workspace, run_day, LINK_TYPES))
    paths = shortest_paths_to_targets(
        edges, _vertices_of_type(edges, target_type), max_hops
    )
    type_cols = F.lit(source_type).alias("source_type"), F.lit(target_type).alias(
        "target_type"
    )
    source_paths = paths.filter(_vertex_type("vertex") == source_type)
    return source_paths.select(
        *type_cols, F.col("vertex").alias("source"), "target", "hops", "path"
    )


def flag_payers_near_fraud(
    workspace: Workspace, run_day: str, snapshot_day: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return a day's payers within ``max_hops`` of known fraud accounts, with the count and nearest such account."""
    edges = _shared_value_edges(read_links(workspace, snapshot_day, VERIFIED_TYPES))
    sources, targets = (
        df.select(_account_name())
        for df in (
            read_payers(workspace, run_day),
            read_known_fraud_accounts(workspace),
        )
    )
    return (
        Reachability.search(edges, sources, targets, max_hops)
        .summary()
        .select(
            _value("source").alias("uid"),
            F.col("target_cnt").alias("fraud_cnt"),
            "hops",
            _value("nearest").alias("nearest_uid"),
        )
    )


def _search_accounts(links: DataFrame, max_hops: int) -> Reachability:
    edges = _shared_value_edges(links)
    accounts = edges.select("dst").distinct()
    return Reachability.search(edges, accounts, accounts, max_hops)


def _find_nearby_accounts(links: DataFrame, max_hops: int) -> DataFrame:
    return (
        _search_accounts(links, max_hops)
        .lists(MIN_INDIRECT_HOPS)
        .select(
            _value("source").alias("uid"),
            F.array_join(F.transform("targets", _value), ",").alias("nlist"),
            F.size("targets").cast("bigint").alias("neighbour_cnt"),
        )
    )


def _shared_value_edges(links: DataFrame) -> DataFrame:
    """Build edges for values with multiple links. Most values have only one and cannot connect two accounts."""
    edges = build_named_edges(links).drop("link_type")
    return materialize(
        join_dimension(
            edges, edges.groupBy("src").count().filter("count > 1"), "src", "left_semi"
        )
    )


def _vertices_of_type(edges: DataFrame, vertex_type: str) -> DataFrame:
    if vertex_type not in (ACCOUNT_TYPE, *LINK_TYPES):
        raise ValueError(
            f"Expected one of {', '.join([ACCOUNT_TYPE, *LINK_TYPES])} as a vertex type, got {vertex_type!r}"
        )
    value_vertices = edges.filter(F.col("link_type") == vertex_type).select("src")
    return materialize(
        (
            edges.select("dst") if vertex_type == ACCOUNT_TYPE else value_vertices
        ).distinct()
    )


def _account_name() -> Column:
    return F.concat(F.lit(f"{ACCOUNT_TYPE}:"), "uid")


def _vertex_type(name: str) -> Column:
    return F.substring_index(name, ":", 1)


def _value(name: Column | str) -> Column:
    return F.substr(name, F.instr(name, ":") + 1)
