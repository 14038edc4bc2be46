"""Maintain the table of all observed identity links, with their first-seen and last-seen dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.plans.identity.links import filter_valid_links
from crowdlens.sources.workspace import Workspace
from crowdlens.streaming.arrivals import FileStreamSource

LINK_KEYS = ["uid", "link_type", "link_value"]
SNAPSHOT_SCHEMA = (
    "uid string, link_type string, link_value string, cnt bigint, dt string"
)
KNOWN_LINK_SCHEMA = "uid string, link_type string, link_value string, first_dt string, last_dt string, cnt bigint"


def maintain_known_links(workspace: Workspace, arrivals: FileStreamSource) -> DataFrame:
    """Upsert incoming snapshots into the link table; a late snapshot never overwrites a newer ``cnt``."""
    table = workspace.merged_table(
        "known_link", KNOWN_LINK_SCHEMA, "link_type", _merge_link_records
    )

    def merge_batch(links_df: DataFrame, step_id: str) -> None:
        table.upsert(
            step_id,
            filter_valid_links(links_df).selectExpr(
                *LINK_KEYS, "dt AS first_dt", "dt AS last_dt", "cnt"
            ),
        )

    return arrivals.merge_into(table, SNAPSHOT_SCHEMA, merge_batch)


def _merge_link_records(sightings: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_dt", "cnt")).alias("latest")
    merged_df = sightings.groupBy(LINK_KEYS).agg(
        F.min("first_dt").alias("first_dt"), latest
    )
    return merged_df.select(*LINK_KEYS, "first_dt", "latest.*")
