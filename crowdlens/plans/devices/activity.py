"""Device activity and interest features derived from daily snapshots and list reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import (
    format_compact_date,
    date_literal,
    format_iso_day,
    parse_strict_date,
)
from crowdlens.functions.text import split_tokens
from crowdlens.operators.categories import Formula, dummy_encode, multi_hot_encode
from crowdlens.operators.rows import repartition_if_small
from crowdlens.operators.tfidf import (
    HashedList,
    fit_idf,
    compute_tfidf,
    tfidf_vector,
    with_bucket_counts,
)
from crowdlens.sources.workspace import Workspace

LAPSED_AFTER_DAYS = 3
EARLIEST_PLAUSIBLE_DAY = "1900-01-01"
SNAPSHOT_DEFAULTS = {"age": "other", "applist": ""}
INSTALLED_APPS = 3
EVENT_LISTS = (
    HashedList("event_act_list_d4_d7", "|", 10),
    HashedList("event_act_list_d8_d14", "|", 12),
    HashedList("event_act_list_d15_d30", "|", 14),
)


def days_inactive(workspace: Workspace, as_of_day: str) -> DataFrame:
    """Return each device's latest valid activity date, its days of inactivity, and whether it has lapsed."""
    as_of = date_literal(as_of_day)
    activity = workspace.source("device_day").select(
        "hdid", parse_strict_date("last_active_dt").alias("day")
    )
    valid_activity = activity.dropna().filter(
        F.col("day").between(date_literal(EARLIEST_PLAUSIBLE_DAY), as_of)
    )
    inactive_days = F.datediff(as_of, F.max("day"))
    return valid_activity.groupBy("hdid").agg(
        format_compact_date(F.max("day")).alias("last_active_day"),
        inactive_days.alias("lost_days"),
        (inactive_days >= LAPSED_AFTER_DAYS).alias("lapsed"),
    )


def read_installed_apps(workspace: Workspace, scan_day: str) -> DataFrame:
    """Return one ``applist`` per scanned device, taking the lexicographic maximum when reports conflict."""
    reports = workspace.period("device_list", scan_day).filter(
        F.col("list_type") == INSTALLED_APPS
    )
    return (
        reports.dropna(subset="hdid")
        .groupBy("hdid")
        .agg(F.max("applist").alias("applist"))
    )


def weigh_apps(workspace: Workspace, scan_day: str) -> DataFrame:
    """Compute TF-IDF for each device's installed apps, giving rare apps a higher weight."""
    weights = compute_tfidf(
        read_installed_apps(workspace, scan_day),
        "hdid",
        split_tokens(F.lower("applist"), "|"),
    )
    return weights.selectExpr("hdid", "token AS app", "tf", "df", "tfidf")


def weigh_events(workspace: Workspace, first_day: str, last_day: str) -> DataFrame:
    """Convert each report's three event lists to hashed TF-IDF vectors, one row per list."""
    reports = repartition_if_small(workspace.period("device_list", first_day, last_day))
    idf = fit_idf(reports, EVENT_LISTS)
    vectors = [
        F.struct(
            F.lit(spec.column).alias("list_name"),
            F.aggregate(
                spec.counts, F.lit(0), lambda acc, tf: acc + tf.cast("int")
            ).alias("token_cnt"),
            F.col(spec.counts).alias("tf"),
            tfidf_vector(spec, idf[spec.column]).alias("tfidf"),
        )
        for spec in EVENT_LISTS
    ]
    return with_bucket_counts(reports, EVENT_LISTS).select(
        "hdid", "dt", F.inline(F.array(*vectors))
    )


def encode_channels(workspace: Workspace, vocabulary_day: str) -> DataFrame:
    """Multi-hot encode each snapshot's most watched channels, using the vocabulary from ``vocabulary_day``."""
    channels = split_tokens("biz_watch_top5_d30", ",").alias("channels")
    snapshots = workspace.source("device_day").select("hdid", "dt", channels)
    encoded = multi_hot_encode(
        snapshots,
        "channels",
        snapshots.filter(F.col("dt") == format_iso_day(vocabulary_day)),
    )
    return encoded.select("hdid", "dt", "width", "positions")


def design_matrix(
    workspace: Workspace, formula: str, first_day: str, last_day: str, day: str
) -> DataFrame:
    """Dummy-encode the snapshots for ``day`` according to ``formula``, with category levels from the given period."""
    parsed = Formula.parse(formula)
    train_df = workspace.period("device_day", first_day, last_day).fillna(
        SNAPSHOT_DEFAULTS
    )
    snapshots = workspace.period("device_day", day).fillna(SNAPSHOT_DEFAULTS)
    return dummy_encode(snapshots, parsed.terms, train_df).select(
        "hdid", parsed.label, "width", "positions"
    )
