"""Rolling push click counts per device, used as features by the click models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import (
    date_literal,
    iso_day_range,
    format_iso_day,
    format_iso_date,
    parse_strict_date,
)
from crowdlens.sources.scratch import ScratchTable
from crowdlens.sources.workspace import Workspace

WINDOWS = (1, 3, 7, 14, 30)
# Skew threshold: the maximum rows shuffled to a task for one device, which is under 10 MB of shuffle data.
MAX_DEVICE_ROWS = 500_000


def publish_click_counters(
    workspace: Workspace,
    first_day: str,
    last_day: str,
    source: str = "push_click",
    target: str = "click_counter",
) -> DataFrame:
    """Publish each device's click and click-day counts over trailing windows for every day in a date range.

    Clicks for the whole range are deduplicated by device, push and day, then repartitioned by device. Rows per
    device are bounded by the number of distinct (push, day) pairs, so the extra shuffle to pre-aggregate by day
    runs only when that estimate exceeds ``MAX_DEVICE_ROWS``. Only the ``target`` partitions in the range are
    overwritten, and the full table is returned.
    """
    run_days = iso_day_range(first_day, last_day)
    lookback_days = max(WINDOWS) - 1
    clicks = workspace.period(
        source, format_iso_day(first_day, -lookback_days), last_day
    )
    distinct_clicks = (
        clicks.select("hdid", "doc_id", parse_strict_date("dt").alias("day"))
        .dropna()
        .distinct()
    )
    push_day_count = clicks.agg(
        F.approx_count_distinct(F.struct("doc_id", "dt"))
    ).first()[0]
    if push_day_count > MAX_DEVICE_ROWS:
        device_clicks = (
            distinct_clicks.groupBy("hdid", "day")
            .agg(F.count("*").alias("clicks"))
            .repartition("hdid")
        )
    else:
        device_clicks = (
            distinct_clicks.select("hdid", "day")
            .repartition("hdid")
            .withColumn("clicks", F.lit(1))
        )
    start_date = F.greatest("day", date_literal(first_day))
    end_date = F.least(F.date_add("day", lookback_days), date_literal(last_day))
    exploded = device_clicks.withColumn(
        "run_day", F.explode(F.sequence(start_date, end_date))
    )
    age_days = F.datediff("run_day", "day")
    # Counting distinct days would expand each row once per window. Use a bitmask instead, where bit n marks a
    # click n days before the run day. This supports windows of up to 62 days.
    day_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), age_days)
    )
    window_counts = exploded.groupBy("hdid", F.col("run_day").alias("dt")).agg(
        *[
            F.sum(F.when(age_days < days, F.col("clicks")).otherwise(0)).alias(
                f"push_click_cnt_d{days}"
            )
            for days in WINDOWS
        ],
        *[
            F.bit_count(day_bitmask % 2**days)
            .cast("long")
            .alias(f"push_click_day_d{days}")
            for days in WINDOWS
        ],
    )
    counters = window_counts.withColumn("dt", format_iso_date(F.col("dt")))
    staging_table = ScratchTable(counters, days=F.collect_set("dt"))
    target_table = workspace.table(target)
    target_table.load(staging_table.rows, most_partitions=len(run_days))
    for day in sorted(set(run_days) - set(staging_table.measures["days"])):
        target_table.replace(staging_table.rows.limit(0), day)
    staging_table.discard()
    return target_table.read().select(counters.columns)
