"""Churn model: predict whether a device will churn from its daily snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import (
    format_compact_day,
    format_compact_date,
    format_iso_day,
    format_iso_days,
    format_iso_date,
    parse_strict_date,
)
from crowdlens.functions.values import typed_literal, is_binary
from crowdlens.operators.classifier import BoostedTrees, TrainingConfig
from crowdlens.operators.drift import population_stability
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.projection import with_principal_components
from crowdlens.operators.rows import filter_complete_rows, repartition_if_small
from crowdlens.operators.sampling import (
    DEFAULT_SEED,
    ROW_KEY,
    bernoulli_mask,
    with_unique_row_key,
    negative_rate,
    downsample_mask,
)
from crowdlens.plans.training import Model, TrainingRun, report_downsampling
from crowdlens.sources.scratch import materialize
from crowdlens.sources.tables import (
    DEVICE_CATEGORIES,
    rolling_column_names,
    create_small_dataframe,
)
from crowdlens.sources.workspace import Workspace

LABEL = "churn_label"
NUMERICS = (
    *rolling_column_names(
        [
            "start_cnt",
            "active_days",
            "total_watch_dr",
            "avg_watch_dr",
            "search_cnt",
            "consume_cnt",
        ]
    ),
    *rolling_column_names(
        [
            "channel_msg_cnt",
            "consume_money",
            "cancel_cnt",
            "subscribe_cnt",
            "exposure_cnt",
        ]
    ),
    *rolling_column_names(["click_cnt", "push_click_cnt", "push_click_day"]),
    "live_cnt",
)
CHURN_MODEL = Model(
    "churn",
    TrainingConfig(
        LABEL, FeatureSpec(DEVICE_CATEGORIES, NUMERICS), BoostedTrees(20, 5), 50
    ),
)

# Offsets in days from the run day. Labels take weeks to mature, so scoring uses a much earlier model.
TRAINING_OFFSETS = (0, -2, -6, -8)
HOLDOUT_OFFSET = 30
MODEL_OFFSET = -46
NEGATIVES_PER_POSITIVE = 0.8


def read_training_snapshots(workspace: Workspace, run_day: str) -> DataFrame:
    """Read the device snapshots used to train the model for ``run_day``."""
    return workspace.source("device_day").filter(
        F.col("dt").isin(format_iso_days(run_day, TRAINING_OFFSETS))
    )


def snapshot_calendar(workspace: Workspace) -> DataFrame:
    """List the required snapshot dates and their row counts for each candidate run day."""
    dependencies = [
        *((offset, "train") for offset in TRAINING_OFFSETS),
        (HOLDOUT_OFFSET, "holdout"),
        (MODEL_OFFSET, "model"),
    ]
    daily_counts = workspace.source("device_day").groupBy("dt")
    daily_counts = daily_counts.agg(
        F.count("*").alias("row_cnt"),
        F.count_if(is_binary(LABEL)).alias("labelled_cnt"),
    )
    entries = [
        {"offset_days": offset, "needed_for": purpose}
        for offset, purpose in dependencies
    ]
    required_days = (
        daily_counts.select(parse_strict_date("dt").alias("run"))
        .filter(F.year("run").between(1900, 2999))
        .select(
            "run",
            F.inline(
                typed_literal(
                    entries, "array<struct<offset_days int, needed_for string>>"
                )
            ),
        )
        .withColumns(
            {
                "run_day": format_compact_date(F.col("run")),
                "dt": format_iso_date(F.date_add("run", "offset_days")),
            }
        )
    )
    calendar_df = required_days.join(daily_counts, "dt", "left").fillna(
        0, ["row_cnt", "labelled_cnt"]
    )
    return calendar_df.select(
        "run_day", "offset_days", "needed_for", "dt", "row_cnt", "labelled_cnt"
    )


def project_counters(
    workspace: Workspace, run_day: str, components: int = 50
) -> DataFrame:
    """Project the numeric features of the training snapshots onto their top principal ``components``."""
    snapshots = repartition_if_small(
        filter_complete_rows(read_training_snapshots(workspace, run_day), NUMERICS)
    )
    counters = snapshots.select(
        "hdid", "dt", F.array(*NUMERICS).cast("array<double>").alias("counters")
    )
    return with_principal_components(
        materialize(counters), "counters", components, "components"
    ).drop("counters")


def sample_snapshots(
    workspace: Workspace, run_day: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the labelled snapshots selected at each sampling stage and report the counts."""
    labelled_df = (
        read_training_snapshots(workspace, run_day)
        .filter(is_binary(LABEL))
        .select("hdid", "dt", LABEL)
    )
    flagged_df, rate = _mark_sampling_stages(
        materialize(with_unique_row_key(labelled_df)), seed
    )
    report_downsampling(workspace, "churn_sample", run_day, flagged_df, LABEL, rate)
    return flagged_df


def fit_churn_model(workspace: Workspace, run_day: str) -> TrainingRun:
    """Fit the churn model and save it under the run day."""
    snapshots = filter_complete_rows(
        read_training_snapshots(workspace, run_day).filter(is_binary(LABEL)), NUMERICS
    )
    training_df = snapshots.select(LABEL, *CHURN_MODEL.recipe.features.columns)
    flagged_df, _ = _mark_sampling_stages(
        materialize(with_unique_row_key(training_df)), DEFAULT_SEED
    )
    return CHURN_MODEL.fit(workspace, run_day, flagged_df.filter("kept"))


def train_churn_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit, save and evaluate the churn model, and publish its scores for the holdout snapshot 30 days later."""
    run = fit_churn_model(workspace, run_day)
    holdout_day = format_iso_day(run_day, HOLDOUT_OFFSET)
    holdout = _read_scorable_snapshots(workspace, holdout_day).filter(is_binary(LABEL))
    scores = run.classifier.score(holdout, ["hdid", F.col(LABEL).alias("label")])
    scores = scores.select("hdid", "prediction", "label", "probability")
    published_scores = workspace.table("churn_holdout_score").replace(
        scores, holdout_day
    )
    run.report_quality(holdout=published_scores.withColumnRenamed("label", LABEL))
    run.report_importances()
    return published_scores


def score_churn(workspace: Workspace, run_day: str) -> DataFrame:
    """Score a day's devices with the model that was saved 46 days earlier, and publish the scores."""
    model_day = format_iso_day(run_day, MODEL_OFFSET)
    scores = CHURN_MODEL.load(workspace, model_day).score(
        _read_scorable_snapshots(workspace, run_day), ["hdid"]
    )
    return workspace.table("churn_score").replace(
        scores.withColumn("model_dt", F.lit(model_day)), format_iso_day(run_day)
    )


def measure_churn_drift(workspace: Workspace, run_day: str) -> DataFrame:
    """Report feature drift (population stability index) between the model's training snapshots and the run day."""
    baseline = read_training_snapshots(workspace, format_iso_day(run_day, MODEL_OFFSET))
    drift = population_stability(
        baseline, workspace.period("device_day", run_day), NUMERICS, DEVICE_CATEGORIES
    )
    return workspace.report("churn_drift", format_iso_day(run_day), drift).drop("dt")


def backfill_churn_scores(
    workspace: Workspace, first_day: str, last_day: str, model_day: str
) -> DataFrame:
    """Backfill scores for a date range with one saved model, skipping completed partitions.

    Each daily partition is written separately, so an interrupted run loses at most the day in progress. Each
    model has its own table, so partitions scored by another model are never mistaken for completed ones.
    """
    classifier = CHURN_MODEL.load(workspace, model_day)
    table = workspace.table(f"churn_backfill_score_{format_compact_day(model_day)}")
    snapshots = workspace.period("device_day", first_day, last_day)
    days = sorted(
        row.dt
        for row in snapshots.select("dt")
        .distinct()
        .filter(parse_strict_date("dt").isNotNull())
        .collect()
    )
    if not days:
        return create_small_dataframe(
            workspace.spark,
            [],
            "hdid string, prediction double, probability double, dt string",
        )
    scores = classifier.score(
        repartition_if_small(filter_complete_rows(snapshots, NUMERICS)), ["hdid", "dt"]
    )
    for day in days:
        if not table.is_complete(day):
            table.replace(scores.filter(F.col("dt") == day), day)
    return table.read().filter(F.col("dt").between(days[0], days[-1]))


def _read_scorable_snapshots(workspace: Workspace, day: str) -> DataFrame:
    return repartition_if_small(
        filter_complete_rows(workspace.period("device_day", day), NUMERICS)
    )


def _mark_sampling_stages(keyed_df: DataFrame, seed: int) -> tuple[DataFrame, float]:
    """Flag a 50% random sample as ``in_half``, and its rows that remain after downsampling as ``kept``.

    Returns the flagged DataFrame and the negative sampling rate.
    """
    flagged_df = keyed_df.withColumn("in_half", bernoulli_mask(0.5, "half", seed))
    rate = negative_rate(flagged_df.filter("in_half"), LABEL, NEGATIVES_PER_POSITIVE)
    is_sampled = F.col("in_half") & downsample_mask(LABEL, rate, seed)
    return flagged_df.withColumn("kept", is_sampled).drop(ROW_KEY), rate
