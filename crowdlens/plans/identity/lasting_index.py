"""A persistent vertex index across snapshots, for consumers that need stable vertex ids."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.ordering import with_global_row_number
from crowdlens.plans.identity.links import (
    VERTEX_KEYS,
    link_endpoints,
    filter_valid_links,
)
from crowdlens.sources import files
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

TABLE = "lasting_vertex_index"
SCHEMA = "vertex_type string, vertex_value string, vertex_id bigint, first_dt string, last_dt string"


def merge_snapshots(workspace: Workspace, last_day: str | None = None) -> DataFrame:
    """Upsert unmerged snapshots up to ``last_day``, including late-arriving ones, and return the index.

    New vertices get the next available ids, ordered by first-seen day, type and value. This matches the order of
    daily incremental merges, so any backlog is merged in one pass. Only vertices in these snapshots are written.
    """
    table = workspace.merged_table(TABLE, SCHEMA, "vertex_type", _merge_vertex_records)
    table.recover()
    links = workspace.source("identity_link")
    if last_day is not None:
        links = links.filter(F.col("dt") <= format_iso_day(last_day))
    available_days = [row.dt for row in links.select("dt").distinct().collect()]
    marker_paths = {
        day: f"{table.path}/_merged/day-{quote(day, safe='')}" for day in available_days
    }
    if pending_days := [
        day
        for day, path in marker_paths.items()
        if not files.exists(workspace.spark, path)
    ]:
        table.upsert(
            uuid4().hex,
            _assign_vertex_ids(
                filter_valid_links(links.filter(F.col("dt").isin(pending_days))),
                table.read(),
            ),
        )
    for day in pending_days:
        files.write_text(workspace.spark, marker_paths[day])
    return table.read()


def _assign_vertex_ids(links: DataFrame, index: DataFrame) -> DataFrame:
    incoming = _merge_vertex_records(
        link_endpoints(links, "NULL AS vertex_id", "dt AS first_dt", "dt AS last_dt")
    ).drop("vertex_id")
    vertices = materialize(
        incoming.join(index.select(*VERTEX_KEYS, "vertex_id"), VERTEX_KEYS, "left")
    )
    is_new = F.col("vertex_id").isNull()
    new_vertices = with_global_row_number(
        vertices.filter(is_new),
        ["first_dt", *VERTEX_KEYS],
        "vertex_id",
        start=index.count(),
    )
    return vertices.filter(~is_new).unionByName(new_vertices)


def _merge_vertex_records(sightings: DataFrame) -> DataFrame:
    date_bounds = F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt")
    return sightings.groupBy(VERTEX_KEYS).agg(
        F.max("vertex_id").alias("vertex_id"), *date_bounds
    )
