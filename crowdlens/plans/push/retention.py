"""Predict device retention after a push, as a guardrail against optimizing for clicks alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crowdlens.operators.classifier import BoostedTrees, TrainingConfig
from crowdlens.operators.rows import repartition_if_small
from crowdlens.operators.sampling import bernoulli_mask, with_unique_row_key
from crowdlens.plans.push.offers import FEATURES, filter_labelled, read_offers
from crowdlens.plans.training import Model
from crowdlens.sources.scratch import materialize
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

# Training snapshots, as day offsets from the run day. The run day itself is the holdout set.
TRAINING_OFFSETS = (-5, -12, -19, -24)
RETENTION_MODEL = Model(
    "push_retention",
    TrainingConfig("r_label", FEATURES, BoostedTrees(20, 5), components=70),
)


def train_retention_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Train on a 50% sample of four earlier snapshots, save and evaluate the model, and return holdout scores."""
    offers_df = filter_labelled(
        read_offers(workspace, run_day, TRAINING_OFFSETS), "r_label"
    ).select("r_label", *FEATURES.columns)
    run = RETENTION_MODEL.fit(
        workspace,
        run_day,
        materialize(with_unique_row_key(offers_df).filter(bernoulli_mask(0.5, "half"))),
    )
    holdout_df = repartition_if_small(
        filter_labelled(read_offers(workspace, run_day), "r_label")
    )
    scores_df = materialize(
        run.classifier.score(holdout_df, ["hdid", "doc_id", "r_label"])
    )
    run.report_quality(holdout=scores_df)
    return scores_df
