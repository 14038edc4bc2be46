"""Models defined by R-style formulas over device snapshots, for analysing each term's contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import is_binary
from crowdlens.operators.categories import Formula
from crowdlens.operators.classifier import (
    BoostedTrees,
    Classifier,
    Logistic,
    TrainingConfig,
)
from crowdlens.operators.rows import filter_complete_rows
from crowdlens.plans.devices.churn import read_training_snapshots
from crowdlens.plans.training import Model, load_classifier
from crowdlens.sources import files
from crowdlens.sources.workspace import Workspace

LEARNERS = {"logistic": Logistic(), "trees": BoostedTrees()}
DEFAULT_NAME = "formula"


def train_formula_model(
    workspace: Workspace,
    run_day: str,
    formula: str,
    learner: str = "logistic",
    model_name: str = DEFAULT_NAME,
) -> DataFrame:
    """Fit, save and evaluate a formula model on the run day's training snapshots.

    Returns log-odds per term and level for ``logistic``, or feature importances for ``trees``. Rows with missing
    features are dropped. Unless both classes are present, the result is empty and any existing model is preserved.
    """
    if learner not in LEARNERS:
        raise ValueError(
            f"Expected one of {', '.join(LEARNERS)} as the learner, got {learner!r}"
        )
    snapshots = read_training_snapshots(workspace, run_day)
    config = TrainingConfig.of(Formula.parse(formula), snapshots, LEARNERS[learner])
    training_df = filter_complete_rows(
        snapshots.filter(is_binary(config.label)), config.features.columns
    )
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col(config.label) == 1)
    ).first()
    run = Model(model_name, config).fit(
        workspace,
        run_day,
        training_df if 0 < positive_count < row_count else training_df.limit(0),
    )
    if isinstance(run.classifier, Classifier):
        files.write_text(
            workspace.spark,
            f"{workspace.model_path(model_name, run.day)}/formula.txt",
            formula,
        )
    run.report_quality()
    if learner == "trees":
        return run.report_importances().drop("dt")
    return run.report(
        "effects", run.classifier.effects(workspace.spark, row_count)
    ).drop("dt")


def score_formula_model(
    workspace: Workspace,
    run_day: str,
    model_day: str,
    unseen: str = "skip",
    model_name: str = DEFAULT_NAME,
) -> DataFrame:
    """Score a day's devices with a saved formula model, dropping rows with missing features."""
    classifier = load_classifier(workspace, model_name, model_day)
    devices = workspace.period("device_day", run_day)
    if isinstance(classifier, Classifier):
        devices = filter_complete_rows(devices, classifier.encoding.features.columns)
    return classifier.score(devices, ["hdid"], unseen)
