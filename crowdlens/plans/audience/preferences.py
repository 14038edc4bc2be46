"""Predict heavy viewing of talk and singing shows from third-party vendor tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal, binarize
from crowdlens.operators.classifier import BoostedTrees, Logistic, TrainingConfig
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.independence import chi_square_screen
from crowdlens.operators.sampling import (
    with_unique_row_key,
    negative_rate,
    downsample_mask,
    assign_split,
)
from crowdlens.plans.training import Model
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

# Maps each tag to (codes for known values, default code for any other value).
TAG_CODES = {
    "bd_sex": ({"F": 0}, 1),
    "bd_age": (
        {
            "18以下": 6,
            "18-24": 3,
            "25-34": 7,
            "35-44": 1,
            "45-54": 4,
            "55-64": 8,
            "65以上": 5,
        },
        0,
    ),
    "bd_consume": ({"低": 0, "中": 1}, 2),
    "bd_marriage": ({"已婚": 0}, 1),
    **{
        f"bd_{flag}": ({"Y": 0}, 1)
        for flag in (
            "high_value",
            "low_value",
            "sing",
            "dance",
            "talk",
            "outdoor",
            "game",
            "sport",
        )
    },
}
TAGS = tuple(TAG_CODES)

# First-week watch time, in seconds, above which a device is labelled a heavy viewer.
HEAVY_VIEWER_THRESHOLDS = {"talk": 137, "sing": 300}
TRAIN_SHARE = 0.7
NEGATIVES_PER_POSITIVE = 3

TALK_MODEL = Model(
    "talk_preference", TrainingConfig("label", FeatureSpec(TAGS), BoostedTrees(20, 5))
)
BALANCED_TALK_MODEL = Model(
    "talk_preference_balanced",
    TrainingConfig("label", FeatureSpec(TAGS), BoostedTrees(100, 3, step_size=1.0)),
)
SING_MODEL = Model(
    "sing_preference", TrainingConfig("label", FeatureSpec(TAGS), Logistic())
)


def code_profiles(workspace: Workspace) -> DataFrame:
    """Return each fully tagged device with its two labels and its tags encoded as numeric ``codes``."""
    labels = [
        _is_heavy_viewer(genre).alias(f"{genre}_label")
        for genre in HEAVY_VIEWER_THRESHOLDS
    ]
    return _read_tagged_profiles(workspace).select(
        "hdid", *labels, F.array(*map(_encode_tag, TAGS)).alias("codes")
    )


def screen_tags(workspace: Workspace) -> DataFrame:
    """Run a chi-square test of each tag against heavy viewing, and flag the most significant tag per genre."""
    targets = {genre: _is_heavy_viewer(genre) for genre in HEAVY_VIEWER_THRESHOLDS}
    return chi_square_screen(
        _read_tagged_profiles(workspace),
        {tag: _encode_tag(tag) for tag in TAGS},
        targets,
    )


def train_talk_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit boosted trees for heavy talk-show viewing on 70% of the profiles, then score all profiles."""
    return _train_on_split(
        workspace, run_day, TALK_MODEL, _split_talk_profiles(workspace)
    )


def train_balanced_talk_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit shallow boosted trees for talk-show viewing, downsampling negatives and marking excluded rows ``unused``."""
    profiles = _split_talk_profiles(workspace)
    is_train = F.col("split") == "train"
    rate = negative_rate(profiles.filter(is_train), "label", NEGATIVES_PER_POSITIVE)
    split = F.when(is_train & ~downsample_mask("label", rate), "unused").otherwise(
        F.col("split")
    )
    return _train_on_split(
        workspace, run_day, BALANCED_TALK_MODEL, profiles.withColumn("split", split)
    )


def train_sing_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit a logistic regression for heavy viewing on devices with any singing-show watch time, then score them."""
    viewers = (
        _read_tagged_profiles(workspace)
        .filter(F.col("sing_dr") > 0)
        .withColumn("label", _is_heavy_viewer("sing"))
    )
    run = SING_MODEL.fit(workspace, run_day, viewers)
    run.report_quality()
    return run.classifier.score(viewers, ["hdid", "label"])


def _read_tagged_profiles(workspace: Workspace) -> DataFrame:
    return workspace.source("device_profile").dropna(subset=TAGS)


def _is_heavy_viewer(genre: str) -> Column:
    return binarize(f"{genre}_dr", HEAVY_VIEWER_THRESHOLDS[genre])


def _encode_tag(tag: str) -> Column:
    codes, default = TAG_CODES[tag]
    return F.coalesce(
        F.try_element_at(typed_literal(codes, "map<string,double>"), tag),
        F.lit(float(default)),
    )


def _split_talk_profiles(workspace: Workspace) -> DataFrame:
    profiles = _read_tagged_profiles(workspace).select(
        "hdid", _is_heavy_viewer("talk").alias("label"), *TAGS
    )
    return materialize(
        with_unique_row_key(profiles).withColumn("split", assign_split(TRAIN_SHARE))
    )


def _train_on_split(
    workspace: Workspace, run_day: str, model: Model, profiles: DataFrame
) -> DataFrame:
    run = model.fit(workspace, run_day, profiles.filter(F.col("split") == "train"))
    scores = materialize(run.classifier.score(profiles, ["hdid", "label", "split"]))
    run.report_quality(test=scores.filter(F.col("split") == "test"))
    run.report_importances()
    return scores
