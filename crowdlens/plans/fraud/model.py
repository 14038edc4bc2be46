"""Fraud model training and daily payer scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.classifier import BoostedTrees, TrainingConfig
from crowdlens.operators.evaluation import confusion_at_thresholds
from crowdlens.operators.sampling import (
    with_content_key,
    downsample_negatives,
    assign_split,
)
from crowdlens.plans.fraud.profiles import (
    FEATURES,
    read_payer_profiles,
    filter_scorable,
    read_training_profiles,
)
from crowdlens.plans.training import Model, TrainingRun
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

FRAUD_MODEL = Model(
    "fraud", TrainingConfig("label", FEATURES, BoostedTrees(trees=20, depth=5))
)
TRAIN_SHARE = 0.7
NEGATIVES_PER_POSITIVE = 200

# Candidate probability thresholds, in percent, for blocking an account.
ACTION_THRESHOLDS = (70, 80, 90)


def fit_fraud_model(
    workspace: Workspace, run_day: str
) -> tuple[TrainingRun, DataFrame]:
    """Fit the fraud model and save it under the run day; return the run and all profiles with their ``split``."""
    keyed_df = with_content_key(
        filter_scorable(read_training_profiles(workspace, run_day))
    )
    profiles = materialize(keyed_df.withColumn("split", assign_split(TRAIN_SHARE)))
    sample = downsample_negatives(
        profiles.filter(F.col("split") == "train"), "label", NEGATIVES_PER_POSITIVE
    )
    return FRAUD_MODEL.fit(workspace, run_day, sample), profiles


def train_fraud_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit, save and evaluate the fraud model, and publish the train and test scores to the run day's partition."""
    run, profiles = fit_fraud_model(workspace, run_day)
    scores = run.classifier.score(
        profiles, ["uid", F.col("dt").alias("profile_dt"), "label", "split"]
    )
    published_scores = workspace.table("fraud_training_score").replace(scores, run.day)
    train_scores, test_scores = (
        published_scores.filter(F.col("split") == split) for split in ("train", "test")
    )
    run.report_quality(train=train_scores, test=test_scores)
    run.report(
        "thresholds",
        confusion_at_thresholds(test_scores, "label", "probability", ACTION_THRESHOLDS),
    )
    run.report_importances()
    return published_scores.drop("dt").withColumnRenamed("profile_dt", "dt")


def score_payers(workspace: Workspace, run_day: str, model_day: str) -> DataFrame:
    """Score the accounts that paid on ``run_day`` with a saved fraud model, and publish the scores."""
    classifier = FRAUD_MODEL.load(workspace, model_day)
    scores = classifier.score(
        filter_scorable(read_payer_profiles(workspace, run_day)), ["uid"]
    )
    return workspace.table("fraud_payer_score").replace(scores, format_iso_day(run_day))
