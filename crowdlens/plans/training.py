"""Steps shared by all training jobs: fit a model, save it by run day, and write reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.operators.classifier import (
    Classifier,
    MissingClassifier,
    TrainingConfig,
    InsufficientDataError,
)
from crowdlens.operators.evaluation import class_counts, evaluate_classifier
from crowdlens.sources import files
from crowdlens.sources.workspace import Workspace

_UNTRAINED_MARKER_SUFFIX = ".untrained"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A training config and the name under which its classifiers and reports are saved."""

    name: str
    recipe: TrainingConfig

    def fit(
        self, workspace: Workspace, run_day: str, training_df: DataFrame
    ) -> TrainingRun:
        """Fit on ``training_df`` and save the classifier under ``run_day``, overwriting any existing one.

        If there is insufficient training data, log a warning and write a marker file with the reason instead
        of a model. The returned run then fails as soon as it scores a row.
        """
        path = workspace.model_path(self.name, format_iso_day(run_day))
        try:
            classifier, scores_df = self.recipe.fit(training_df)
        except InsufficientDataError as exc:
            log.warning("%s; no %s model is saved for %s", exc, self.name, run_day)
            files.write_text(workspace.spark, path + _UNTRAINED_MARKER_SUFFIX, str(exc))
            classifier, passthrough_cols = MissingClassifier(exc), [
                self.recipe.label,
                *self.recipe.passthrough,
            ]
            scores_df = classifier.score(
                training_df.limit(0), [*passthrough_cols, F.lit(1).alias("weight")]
            )
        else:
            classifier.save(workspace.spark, path)
        return TrainingRun(
            workspace, self, format_iso_day(run_day), classifier, scores_df
        )

    def load(
        self, workspace: Workspace, model_day: str
    ) -> Classifier | MissingClassifier:
        """Load the classifier that was saved under ``model_day``."""
        return load_classifier(workspace, self.name, model_day)


@dataclass(frozen=True)
class TrainingRun:
    """A newly fitted classifier and its scores on the training set."""

    workspace: Workspace
    model: Model
    day: str
    classifier: Classifier | MissingClassifier
    training_scores: DataFrame

    def report(self, report_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as report ``<model>_<report_name>``; if no model was trained, leave existing reports intact."""
        if isinstance(self.classifier, MissingClassifier):
            return df
        return self.workspace.report(f"{self.model.name}_{report_name}", self.day, df)

    def report_quality(self, **scored_splits: DataFrame) -> DataFrame:
        """Report counts, accuracy, precision, recall and AUC for each named split.

        The ``train`` split defaults to the training scores unless passed explicitly.
        """
        label_col = self.model.recipe.label
        weighted_splits = {
            split: df.withColumn("weight", F.lit(1))
            for split, df in scored_splits.items()
        }
        split_dfs = [
            df.select(label_col, "probability", "weight", F.lit(split).alias("split"))
            for split, df in {"train": self.training_scores, **weighted_splits}.items()
        ]
        return self.report(
            "quality",
            evaluate_classifier(reduce(DataFrame.union, split_dfs), label_col),
        )

    def report_importances(self) -> DataFrame:
        """Report the tree model's feature importances."""
        return self.report(
            "importances", self.classifier.importances(self.workspace.spark)
        )


def load_classifier(
    workspace: Workspace, name: str, model_day: str
) -> Classifier | MissingClassifier:
    """Load a saved classifier, raising if it is missing. If marked untrained, defer the error until a row is scored."""
    path = workspace.model_path(name, format_iso_day(model_day))
    try:
        return Classifier.load(workspace.spark, path)
    except FileNotFoundError as exc:
        if files.exists(workspace.spark, path + _UNTRAINED_MARKER_SUFFIX):
            return MissingClassifier(exc)
        raise


def report_downsampling(
    workspace: Workspace,
    name: str,
    day: str,
    flagged_df: DataFrame,
    label_col: str,
    rate: float,
) -> None:
    """Report the class counts of the rows flagged ``kept`` and the negative sampling rate."""
    counts_df = class_counts(flagged_df.filter("kept"), label_col).withColumn(
        "negative_rate", F.lit(rate)
    )
    workspace.report(name, format_iso_day(day), counts_df)
