"""Churn, reactivation and activity queries over the May to July 2021 snapshots.

Scoring queries first train the model they depend on, then load the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.dates import format_iso_day, format_iso_days
from crowdlens.operators.evaluation import class_counts
from crowdlens.plans.devices import activity, churn, formulas, reactivation
from crowdlens.sources.workspace import Workspace

CHURN_RUN_DAY = "20210529"
REACTIVATION_RUN_DAY = "20210603"
APP_SCAN_DAY = "20210616"
SCORING_DAY = "20210714"
COHORT_PERIOD = tuple(
    format_iso_days(REACTIVATION_RUN_DAY, reactivation.COHORT_OFFSETS)
)
RETURN_FORMULA = "return_label ~ sex + age + city_level + sjp + sys + bd_consum + bd_marriage + bd_subconsum + bd_age"
CHURN_FORMULA = "churn_label ~ sex+age+city_level+sys+bd_consum+active_days_d30+consume_cnt_d30+live_cnt"


def device_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's days of inactivity as of the scoring day."""
    return activity.days_inactive(Workspace.temporary(spark, data_dir), SCORING_DAY)


def app_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each device's installed apps."""
    return activity.weigh_apps(Workspace.temporary(spark, data_dir), APP_SCAN_DAY)


def event_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cohort period's event lists as fixed-width TF-IDF vectors."""
    return activity.weigh_events(Workspace.temporary(spark, data_dir), *COHORT_PERIOD)


def channel_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each snapshot's most watched channels as a multi-hot vector."""
    return activity.encode_channels(Workspace.temporary(spark, data_dir), CHURN_RUN_DAY)


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for ``RETURN_FORMULA`` on the reactivation holdout day."""
    workspace = Workspace.temporary(spark, data_dir)
    return activity.design_matrix(
        workspace, RETURN_FORMULA, *COHORT_PERIOD, REACTIVATION_RUN_DAY
    )


def run_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshot availability for each candidate churn run day."""
    return churn.snapshot_calendar(Workspace.temporary(spark, data_dir))


def layered_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn training snapshots with a flag for each sampling stage."""
    return churn.sample_snapshots(Workspace.temporary(spark, data_dir), CHURN_RUN_DAY)


def churn_pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the numeric churn features onto their top 50 principal components."""
    return churn.project_counters(
        Workspace.temporary(spark, data_dir), CHURN_RUN_DAY, components=50
    )


def churn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model and return its published scores for the holdout snapshot 30 days later."""
    return churn.train_churn_model(Workspace.temporary(spark, data_dir), CHURN_RUN_DAY)


def churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return churn scores for the scoring day."""
    workspace = Workspace.temporary(spark, data_dir)
    churn.fit_churn_model(workspace, CHURN_RUN_DAY)
    return churn.score_churn(workspace, SCORING_DAY)


def churn_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill churn scores for all days after the training day, running up to 1 June and then resuming."""
    workspace = Workspace.temporary(spark, data_dir)
    first_day = format_iso_day(CHURN_RUN_DAY, 1)
    churn.fit_churn_model(workspace, CHURN_RUN_DAY)
    churn.backfill_churn_scores(workspace, first_day, "20210601", CHURN_RUN_DAY)
    return churn.backfill_churn_scores(workspace, first_day, "99991231", CHURN_RUN_DAY)


def churn_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn feature's population stability index between the training snapshots and the scoring day."""
    return churn.measure_churn_drift(Workspace.temporary(spark, data_dir), SCORING_DAY)


def formula_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic formula model and return the log-odds of churn for each term and level."""
    return formulas.train_formula_model(
        Workspace.temporary(spark, data_dir), CHURN_RUN_DAY, CHURN_FORMULA
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning and non-returning devices by day and reward exposure, for choosing sampling rates."""
    snapshots = Workspace.temporary(spark, data_dir).source("device_day")
    return class_counts(snapshots, reactivation.LABEL, ["dt", "is_exposure"])


def exposure_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort period's snapshots, flagging those in the stratified sample."""
    return reactivation.sample_by_exposure(
        Workspace.temporary(spark, data_dir), *COHORT_PERIOD
    )


def reactivation_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one observation per lapsed device, with its event lists."""
    return reactivation.cohort_with_events(
        Workspace.temporary(spark, data_dir), *COHORT_PERIOD
    )


def reactivation_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the reactivation model and return its holdout scores."""
    return reactivation.train_reactivation_model(
        Workspace.temporary(spark, data_dir), REACTIVATION_RUN_DAY
    )


def reactivation_scenario_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the scoring day's reactivation probabilities with and without the reward."""
    workspace = Workspace.temporary(spark, data_dir)
    reactivation.fit_reactivation_model(workspace, REACTIVATION_RUN_DAY)
    return reactivation.score_scenarios(workspace, SCORING_DAY, REACTIVATION_RUN_DAY)


def reactivation_uplift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scoring day's devices by predicted uplift from the reward, highest first."""
    workspace = Workspace.temporary(spark, data_dir)
    reactivation.fit_reactivation_model(workspace, REACTIVATION_RUN_DAY)
    return reactivation.rank_by_uplift(workspace, SCORING_DAY, REACTIVATION_RUN_DAY)
