"""Maintain the table of clicks per device, push and day that feeds the recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_date
from crowdlens.functions.values import is_finite
from crowdlens.sources.workspace import Workspace
from crowdlens.streaming.arrivals import FileStreamSource

CLICK_SCHEMA = (
    "hdid string, doc_id string, score float, click_time timestamp_ntz, dt string"
)
CLICK_DAY_SCHEMA = (
    "hdid string, doc_id string, click_day string, score float, last_arrival_dt string"
)


def maintain_click_days(workspace: Workspace, arrivals: FileStreamSource) -> DataFrame:
    """Upsert incoming clicks into their event-date partitions, no matter how late they arrive."""
    table = workspace.merged_table(
        "click_day", CLICK_DAY_SCHEMA, "click_day", _merge_daily_clicks
    )

    def merge_batch(clicks_df: DataFrame, step_id: str) -> None:
        updates_df = clicks_df.dropna(subset=["hdid", "doc_id"]).select(
            "hdid",
            "doc_id",
            F.coalesce(format_iso_date(F.col("click_time")), "dt").alias("click_day"),
            F.when(is_finite("score"), F.col("score")).alias("score"),
            F.col("dt").alias("last_arrival_dt"),
        )
        table.upsert(step_id, updates_df)

    return arrivals.merge_into(table, CLICK_SCHEMA, merge_batch)


def _merge_daily_clicks(rows: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in ("score", "last_arrival_dt")]
    return rows.groupBy("hdid", "doc_id", "click_day").agg(*max_exprs)
