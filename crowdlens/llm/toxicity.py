"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are the density of abusive words, their proximity to second-person pronouns, and the rates of capitals,
punctuation and obfuscated spellings. Abusive words come from a short built-in list and from a lexicon of words
and stems learned from the labels, so the model generalizes to any language with labelled data.

A lexicon overfits the texts it was learned from. To avoid target leakage, the examples are split into folds, and
each fold's features use a lexicon learned from the other folds. The trees are trained on all folds but one, which
is held out for calibration. Scoring is a single pass over whole texts, without a shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.kernels import tone
from crowdlens.llm.kernels.tone import FEATURES, Lexicon
from crowdlens.llm.saved import load_parameters, require_empty_folder, save_parameters
from crowdlens.llm.texts import (
    sample_by_key_hash,
    apply_kernel,
    broadcast_value,
    temp_column_name,
    sanitize_utf8,
)
from crowdlens.operators.joins import join_dimension
from crowdlens.operators.rows import top_n_per_key
from crowdlens.session import get_core_count, task_count
from crowdlens.sources.scratch import ScratchTable, checkpoint, materialize
from crowdlens.sources.tables import create_small_dataframe

_NUM_FOLDS = 4
_TERMS_PER_EXAMPLE = 3
_STRONG_SUPPORT_THRESHOLD = 4
_MIN_PRECISION = 0.8
_MAX_TERM_LENGTH = 40
# Single-example leaves would overfit to the punctuation of the few toxic texts that no lexicon covers.
_MIN_LEAF_EXAMPLES = 3
# With fewer holdout examples of a class, individual texts would dominate calibration, so cross-validation is used.
_CALIBRATION_EXAMPLES = 50

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, plus the tree and calibration models if the labels contained both classes."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the probability that the text is toxic, scoring each row independently.

        Null text is scored as an empty string, and no rows are dropped. Without trees, the score is a heuristic
        rather than a probability: ``n / (n + 2)`` for ``n`` insults from the built-in list, so two insults score 0.5.
        """
        features = _extract_features(
            docs.sparkSession, sanitize_utf8(text_col), self.lexicon
        )
        if self.trees is None:
            return docs.withColumn(
                output_col, 1 - 2 / (features[FEATURES.index("insults")] + 2)
            )
        vector_col, raw_col, calibrated_col = (
            temp_column_name(purpose) for purpose in ("features", "raw", "calibrated")
        )
        raw_scores = _with_raw_score(
            docs.withColumn(vector_col, array_to_vector(features)),
            self.trees,
            vector_col,
            raw_col,
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(raw_scores, params)
        return scored.withColumn(output_col, F.col(calibrated_col)).drop(
            vector_col, raw_col, calibrated_col
        )

    def remove_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        score_col = temp_column_name("score")
        return (
            self.score(docs, text_col, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later corpora can be scored consistently without their own labels."""
        require_empty_folder(spark, folder)
        has_trees = self.trees is not None
        if has_trees:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
        terms, weights = self.lexicon
        save_parameters(
            spark, folder, terms=terms.to_pylist(), weights=weights, has_trees=has_trees
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a saved model, raising an error if it is missing or incomplete."""
        params = load_parameters(spark, folder)
        lexicon = Lexicon(
            pa.array(params["terms"], pa.string()), np.array(params["weights"])
        )
        if not params["has_trees"]:
            return cls(lexicon)
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(
            lexicon, trees, IsotonicRegressionModel.load(f"{folder}/calibration")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    tree_count: int = 30,
    max_depth: int = 2,
) -> ToxicityModel:
    """Train a model on the texts of at most ``max_examples`` labelled keys, sampled by key hash.

    Labels other than 0 and 1, and those with a null key or no matching document, are ignored. Examples are
    deduplicated by key and by text, and are toxic if any of their labels is. If either class is missing, a warning
    is logged and the model falls back to the built-in list of insults.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    labels_df = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("double").alias("label")
    )
    examples = _build_training_examples(texts_df, labels_df, max_examples)
    *fold_lexicons, lexicon = _learn_lexicons(examples)
    counts_by_label = examples.groupBy("label").agg(
        F.count_if(F.col("fold") == 0), F.count_if(F.col("fold") > 0)
    )
    class_counts = [counts for _, *counts in counts_by_label.collect()]
    if len(class_counts) < 2:
        log.warning(
            "The labels do not hold both classes; texts will be scored by the built-in insults alone"
        )
        return ToxicityModel(lexicon)

    feature_dfs = [
        examples.filter(F.col("fold") == fold)
        .withColumn("features", _extract_features(spark, F.col("text"), fold_lexicon))
        .drop("text")
        for fold, fold_lexicon in enumerate(fold_lexicons)
    ]
    # Add one synthetic example per fold so the model learns that an all-zero feature vector is non-toxic.
    synthetic_rows = [
        (fold, fold, 0.0, [0.0] * len(FEATURES)) for fold in range(_NUM_FOLDS)
    ]
    feature_dfs.append(
        create_small_dataframe(
            spark,
            synthetic_rows,
            "example bigint, fold bigint, label double, features array<double>",
        )
    )
    feature_table = ScratchTable(
        reduce(DataFrame.unionByName, feature_dfs), count=F.count("*")
    )
    num_partitions = task_count(spark, feature_table.measures["count"], 20_000, 500_000)
    sorted_df = feature_table.rows.orderBy("example").coalesce(num_partitions)
    df = checkpoint(sorted_df.withColumn("features", array_to_vector("features")))
    can_hold_out = all(map(all, class_counts))
    train_df, calibration_df = (
        (df.filter("fold > 0"), df.filter("fold = 0")) if can_hold_out else (df, df)
    )
    # Sample a third of the features per split so that none of the overlapping lexicons dominates.
    booster = GBTClassifier(
        maxIter=tree_count,
        maxDepth=max_depth,
        stepSize=0.3,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    booster.setMinInstancesPerNode(
        min(_MIN_LEAF_EXAMPLES, *map(sum, class_counts))
    ).setMaxBins(64)
    trees = booster.fit(train_df)
    raw_scores = _with_raw_score(calibration_df, trees, "features", "raw")
    if (
        can_hold_out
        and min(holdout_count for holdout_count, _ in class_counts)
        < _CALIBRATION_EXAMPLES
    ):
        for fold in range(1, _NUM_FOLDS):
            fold_model = booster.fit(df.filter(F.col("fold") != fold))
            raw_scores = raw_scores.union(
                _with_raw_score(
                    df.filter(F.col("fold") == fold), fold_model, "features", "raw"
                )
            )
        trees = booster.fit(df)
    return ToxicityModel(
        lexicon, trees, IsotonicRegression(featuresCol="raw").fit(raw_scores)
    )


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize at most ``max_examples`` distinct texts, each with an ``example`` ID, a ``fold`` and a ``label``."""
    valid_labels = (
        labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    label_table = ScratchTable(valid_labels, count=F.count("*"))
    sampled_labels = F.broadcast(
        sample_by_key_hash(
            label_table.rows, "key", label_table.measures["count"], max_examples
        )
    )
    by_key = (
        texts.join(sampled_labels, "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )
    deduplicated = by_key.groupBy(F.xxhash64("text").alias("example")).agg(
        *[F.max(c).alias(c) for c in ("text", "label")]
    )
    repartitioned = deduplicated.repartition(get_core_count(texts.sparkSession))
    return materialize(repartitioned.withColumn("fold", F.pmod("example", _NUM_FOLDS)))


def _learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds.

    A term is a candidate if it occurs in several toxic examples and few non-toxic ones. It is always kept if it
    occurs in at least ``_STRONG_SUPPORT_THRESHOLD`` toxic examples. Harmless words often reach lower support by
    chance, so any other candidate is kept only if it is among the highest-support terms of some example.
    """
    terms = apply_kernel(tone.terms, [F.col("text")], "terms array<string>")["terms"]
    occurrences = examples.select(
        "example", "fold", "label", F.explode(terms).alias("term")
    )
    count_exprs = [
        F.struct(
            F.lit(holdout_fold).alias("left_out"),
            F.sum(F.when(F.col("fold") != holdout_fold, F.col("label"))).alias("toxic"),
            F.count_if(F.col("fold") != holdout_fold).alias("all"),
        )
        for holdout_fold in range(_NUM_FOLDS + 1)
    ]
    term_counts = (
        occurrences.groupBy("term")
        .agg(F.array(*count_exprs).alias("counts"))
        .select("term", F.inline("counts"))
    )
    is_candidate = (F.col("toxic") >= 2) & (
        F.col("toxic") >= _MIN_PRECISION * F.col("all")
    )
    candidates = term_counts.filter(
        is_candidate & F.length("term").between(2, _MAX_TERM_LENGTH)
    )
    term_support = materialize(
        candidates.groupBy("term").agg(
            F.collect_list(F.struct("left_out", "toxic")).alias("support")
        )
    )
    example_terms = join_dimension(
        occurrences.filter("label = 1"), term_support, "term"
    ).select("example", "fold", "term", F.inline("support"))
    top_terms = top_n_per_key(
        example_terms.filter("fold != left_out"),
        ["example", "left_out"],
        [F.desc("toxic"), F.col("term")],
        _TERMS_PER_EXAMPLE,
    )
    strong_terms = term_support.select("term", F.inline("support")).filter(
        F.col("toxic") >= _STRONG_SUPPORT_THRESHOLD
    )
    selected_terms = strong_terms.unionByName(top_terms.select(*strong_terms.columns))
    entries = (
        selected_terms.select("left_out", "term", F.log("toxic").alias("weight"))
        .distinct()
        .toArrow()
    )
    fold_tables = [
        entries.filter(np.asarray(entries["left_out"]) == holdout_fold)
        for holdout_fold in range(_NUM_FOLDS + 1)
    ]
    return [
        Lexicon(table["term"].combine_chunks(), np.asarray(table["weight"]))
        for table in fold_tables
    ]


def _extract_features(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    return apply_kernel(
        tone.features,
        [text],
        "features array<double>",
        [broadcast_value(spark, lexicon)],
    )["features"]


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    disabled_outputs = {trees.rawPredictionCol: "", trees.predictionCol: ""}
    scored = trees.transform(
        df,
        {
            trees.featuresCol: features_col,
            trees.probabilityCol: output_col,
            **disabled_outputs,
        },
    )
    return scored.withColumn(output_col, vector_to_array(output_col)[1])
