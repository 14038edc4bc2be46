"""Reactivation model: predict whether a lapsed device returns and estimate the uplift from reward exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day, format_iso_days, parse_strict_date
from crowdlens.functions.values import is_binary
from crowdlens.operators.classifier import BoostedTrees, TrainingConfig
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.ordering import with_global_row_number
from crowdlens.operators.rows import (
    filter_complete_rows,
    top_n_per_key,
    repartition_if_small,
)
from crowdlens.operators.sampling import (
    DEFAULT_SEED,
    ROW_KEY,
    stratified_sample_mask,
    with_content_key,
    with_unique_row_key,
)
from crowdlens.operators.tfidf import HashedList
from crowdlens.plans.devices.activity import (
    EVENT_LISTS,
    LAPSED_AFTER_DAYS,
    SNAPSHOT_DEFAULTS,
)
from crowdlens.plans.training import Model, TrainingRun
from crowdlens.sources.scratch import materialize
from crowdlens.sources.tables import rolling_column_names
from crowdlens.sources.workspace import Workspace

LABEL = "return_label"
CATEGORIES = (
    "sex",
    "age",
    "city_level",
    "sjp",
    "sys",
    "bd_consum",
    "bd_marriage",
    "bd_subconsum",
    "bd_age",
)
NUMERICS = rolling_column_names(
    ["start_cnt", "active_days", "total_watch_dr", "consume_cnt", "push_click_cnt"],
    (7, 14, 30),
)
FEATURES = FeatureSpec(CATEGORIES, NUMERICS, (HashedList("applist", "|", 10),))
REACTIVATION_MODEL = Model(
    "reactivation",
    TrainingConfig(
        LABEL,
        FEATURES,
        BoostedTrees(20, 3),
        components=20,
        passthrough=("is_exposure",),
    ),
)

# Offsets in days of the cohort's start and end from the run day. The run day is used as the holdout.
COHORT_OFFSETS = (-21, -2)

# Few devices are exposed to the reward, so unexposed devices are downsampled much more heavily.
STRATA = ("is_exposure", LABEL)
SAMPLING_RATES = {(1, 1): 1.0, (0, 1): 0.0339, (1, 0): 0.3, (0, 0): 0.00415}


def build_lapsed_cohort(
    workspace: Workspace, first_day: str, last_day: str, extra_columns: list[str]
) -> DataFrame:
    """Select one snapshot per lapsed device: the earliest with reward exposure, otherwise the earliest."""
    snapshots = workspace.period("device_day", first_day, last_day).fillna(
        SNAPSHOT_DEFAULTS
    )
    has_lapsed = (
        F.datediff(parse_strict_date("dt"), parse_strict_date("last_active_dt"))
        >= LAPSED_AFTER_DAYS
    )
    output_columns = dict.fromkeys(
        ["hdid", "dt", *STRATA, "age", "applist", *extra_columns]
    )
    lapsed_df = (
        snapshots.dropna(subset="hdid").filter(has_lapsed).select(*output_columns)
    )
    order_by = [
        F.desc("is_exposure"),
        F.asc("dt"),
        *map(F.desc, [LABEL, "age", "applist", ROW_KEY]),
    ]
    return top_n_per_key(with_content_key(lapsed_df), ["hdid"], order_by, 1).drop(
        "place", ROW_KEY
    )


def cohort_with_events(
    workspace: Workspace, first_day: str, last_day: str
) -> DataFrame:
    """Left join the lapsed cohort to its event lists by device and snapshot date."""
    event_columns = [spec.column for spec in EVENT_LISTS]
    grouped_events = workspace.period("device_list", first_day, last_day).groupBy(
        "hdid", "dt"
    )
    events = grouped_events.agg(*[F.max(name).alias(name) for name in event_columns])
    return (
        build_lapsed_cohort(workspace, first_day, last_day, [])
        .join(events, ["hdid", "dt"], "left")
        .fillna("", event_columns)
    )


def sample_by_exposure(
    workspace: Workspace, first_day: str, last_day: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag snapshots in the stratified sample as ``kept`` and report the counts per stratum."""
    labelled_df = _filter_known_outcomes(
        workspace.period("device_day", first_day, last_day)
    ).select("hdid", "dt", *STRATA)
    flagged_df = with_unique_row_key(labelled_df).withColumn(
        "kept", stratified_sample_mask(STRATA, SAMPLING_RATES, seed)
    )
    flagged_df = materialize(flagged_df.drop(ROW_KEY))
    stratum_counts = flagged_df.groupBy(*STRATA).agg(
        F.count("*").alias("row_cnt"), F.count_if("kept").alias("kept_cnt")
    )
    workspace.report("exposure_sample", format_iso_day(last_day), stratum_counts)
    return flagged_df


def fit_reactivation_model(workspace: Workspace, run_day: str) -> TrainingRun:
    """Fit the reactivation model on a stratified sample of the cohort and save it under the run day."""
    cohort = build_lapsed_cohort(
        workspace, *format_iso_days(run_day, COHORT_OFFSETS), FEATURES.columns
    )
    complete_df = with_content_key(filter_complete_rows(cohort, FEATURES.columns))
    sample = materialize(
        complete_df.filter(stratified_sample_mask(STRATA, SAMPLING_RATES))
    )
    return REACTIVATION_MODEL.fit(workspace, run_day, sample)


def train_reactivation_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit, save and evaluate the reactivation model; return its scores for the run day's devices."""
    run = fit_reactivation_model(workspace, run_day)
    run.report(
        "sample",
        run.training_scores.groupBy(*STRATA).agg(F.sum("weight").alias("row_cnt")),
    )
    holdout = _filter_known_outcomes(_read_scorable_snapshots(workspace, run_day))
    scores = materialize(run.classifier.score(holdout, ["hdid", *STRATA]))
    run.report_quality(holdout=scores)
    return scores


def score_scenarios(workspace: Workspace, run_day: str, model_day: str) -> DataFrame:
    """Score a day's devices with (``dtype`` 1) and without (``dtype`` 0) reward exposure, and publish both."""
    classifier = REACTIVATION_MODEL.load(workspace, model_day)
    devices = _read_scorable_snapshots(workspace, run_day)
    table = workspace.table("reactivation_score", ("dt", "dtype"))

    def publish_scenario(exposure: int) -> DataFrame:
        scores = classifier.score(
            devices.withColumn("is_exposure", F.lit(exposure)), ["hdid"]
        )
        return table.replace(scores, format_iso_day(run_day), str(exposure))

    return publish_scenario(1).union(publish_scenario(0))


def rank_by_uplift(workspace: Workspace, run_day: str, model_day: str) -> DataFrame:
    """Rank a day's devices by uplift: the increase in predicted reactivation probability from the reward."""
    scores = score_scenarios(workspace, run_day, model_day).dropna(subset="hdid")
    is_exposed = F.col("dtype") == "1"
    devices = scores.groupBy("hdid").agg(
        F.count_if(is_exposed).alias("row_cnt"),
        F.avg(F.when(is_exposed, F.col("probability"))).alias("p_exposed"),
        F.avg(F.when(~is_exposed, F.col("probability"))).alias("p_unexposed"),
    )
    devices = devices.withColumn("uplift", F.col("p_exposed") - F.col("p_unexposed"))
    return with_global_row_number(devices, [F.desc("uplift"), "hdid"], "place", start=1)


def _read_scorable_snapshots(workspace: Workspace, day: str) -> DataFrame:
    snapshots = workspace.period("device_day", day).fillna(SNAPSHOT_DEFAULTS)
    return repartition_if_small(filter_complete_rows(snapshots, FEATURES.columns))


def _filter_known_outcomes(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(is_binary("is_exposure") & is_binary(LABEL))
