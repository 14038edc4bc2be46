"""Entry points for the preference and ad creative jobs, covering devices acquired in May and June 2021."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans.audience import preferences
from crowdlens.sources.workspace import Workspace

PREFERENCE_RUN_DAY = "20210622"
CREATIVE_RUN_DAY = "20210601"
PERIOD = ("20210516", "20210616")
SNAPSHOT_DAY = "20210628"
PROVEN_CREATIVES = ["700001", "700002", "700003", "700004", "700005"]


def profile_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete vendor profiles as category code vectors with talk and singing labels."""
    return preferences.code_profiles(Workspace.temporary(spark, data_dir))


def profile_chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each vendor tag for association with talk and singing preference."""
    return preferences.screen_tags(Workspace.temporary(spark, data_dir))


def talk_preference_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the talk-show model and score the training and test profiles."""
    return preferences.train_talk_model(
        Workspace.temporary(spark, data_dir), PREFERENCE_RUN_DAY
    )


def talk_preference_balanced_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the talk-show model on rebalanced classes and return its scores."""
    return preferences.train_balanced_talk_model(
        Workspace.temporary(spark, data_dir), PREFERENCE_RUN_DAY
    )


def sing_preference_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the singing-show model and score the devices in its training set."""
    return preferences.train_sing_model(
        Workspace.temporary(spark, data_dir), PREFERENCE_RUN_DAY
    )
