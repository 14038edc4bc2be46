"""Fraud training, scoring and analysis queries for the end of November 2021."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.values import is_binary, is_finite
from crowdlens.operators.evaluation import confusion_metrics, confusion_at_thresholds
from crowdlens.operators.sampling import ROW_KEY, with_unique_row_key, assign_split
from crowdlens.plans.fraud import model, profiles
from crowdlens.sources.workspace import Workspace

TRAINING_DAY = "20211129"
SCORING_DAY = "20211130"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion matrix metrics for the fraud rule ``fail_rate > 0.5``."""
    return confusion_metrics(
        _read_profiles_with_fail_rate(spark, data_dir),
        "label",
        F.col("fail_rate") > 0.5,
        by=["dt"],
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each action threshold, using the payment failure rate as the score."""
    return confusion_at_thresholds(
        _read_profiles_with_fail_rate(spark, data_dir),
        "label",
        "fail_rate",
        model.ACTION_THRESHOLDS,
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all labelled profiles to a deterministic 70:30 train/test split, independent of partitioning."""
    labelled_df = _read_labelled_profiles(spark, data_dir).select("uid", "dt", "label")
    return (
        with_unique_row_key(labelled_df)
        .withColumn("split", assign_split(model.TRAIN_SHARE, seed=11))
        .drop(ROW_KEY)
    )


def fraud_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud model's training profiles with their derived features."""
    training_profiles = profiles.read_training_profiles(
        Workspace.temporary(spark, data_dir), TRAINING_DAY
    )
    return training_profiles.select("uid", "dt", "label", *profiles.DERIVED_COLUMNS)


def fraud_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived features for the scoring day's payers."""
    payer_profiles = profiles.read_payer_profiles(
        Workspace.temporary(spark, data_dir), SCORING_DAY
    )
    return payer_profiles.select("uid", *profiles.DERIVED_COLUMNS)


def fraud_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model and return its scores for the train and test splits."""
    return model.train_fraud_model(Workspace.temporary(spark, data_dir), TRAINING_DAY)


def fraud_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud model's feature importances, highest first."""
    run, _ = model.fit_fraud_model(Workspace.temporary(spark, data_dir), TRAINING_DAY)
    return run.classifier.importances(spark)


def fraud_score_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return fraud scores for the scoring day's payers, using the previous day's model."""
    workspace = Workspace.temporary(spark, data_dir)
    model.fit_fraud_model(workspace, TRAINING_DAY)
    return model.score_payers(workspace, SCORING_DAY, TRAINING_DAY)


def _read_labelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Workspace.temporary(spark, data_dir)
        .source("risk_feature")
        .filter(is_binary("label"))
    )


def _read_profiles_with_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_profiles(spark, data_dir).filter(is_finite("fail_rate"))
