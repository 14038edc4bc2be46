"""The ``push_feature`` table: each row is an offer, a device-push pair with the features of both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_days
from crowdlens.functions.values import is_binary
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.rows import filter_complete_rows
from crowdlens.sources.tables import (
    DEVICE_CATEGORIES,
    require_columns,
    rolling_column_names,
)
from crowdlens.sources.workspace import Workspace

SOURCE = "push_feature"
CATEGORIES = (*DEVICE_CATEGORIES, "tag_type")
NUMERICS = (
    *rolling_column_names(
        ["start_cnt", "active_days", "total_watch_dr", "avg_watch_dr", "consume_cnt"]
    ),
    *rolling_column_names(
        ["exposure_cnt", "click_cnt", "push_click_cnt", "push_click_day"]
    ),
    "title_length",
    "content_length",
    *(
        f"{counter}_{days}"
        for counter in ("show", "click")
        for days in (1, 3, 7, 14, 30, 90)
    ),
    *(f"wilson_ctr_{days}" for days in (1, 3, 7, 14, 30)),
)
FEATURES = FeatureSpec(CATEGORIES, NUMERICS)


def read_offers(
    workspace: Workspace, day: str, offsets: Sequence[int] = (0,), source: str = SOURCE
) -> DataFrame:
    """Read all offers for the dates at the given ``offsets`` from ``day``."""
    offers = workspace.source(source)
    require_columns(offers, ["hdid", "doc_id", "dt", *FEATURES.columns])
    return offers.filter(F.col("dt").isin(format_iso_days(day, offsets)))


def filter_scorable(offers: DataFrame) -> DataFrame:
    """Keep offers with no missing numeric features; categorical features may be missing."""
    return filter_complete_rows(offers, NUMERICS)


def filter_labelled(offers: DataFrame, label_col: str) -> DataFrame:
    """Keep scorable offers with a valid binary label in ``label_col``."""
    return filter_scorable(offers.filter(is_binary(label_col)))
