"""Test evaluation metrics against hand-computed counts, pairwise AUC and MLlib."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from crowdlens.operators import evaluation
from crowdlens.operators.independence import chi_square_screen
from tests.support import assert_rows_equal, compute_pairwise_auc

SCORES_SCHEMA = "day string, label int, score double"


def test_confusion_metrics_return_null_for_undefined_rates(table):
    df = table(
        [("a", 1, 0.9), ("a", 1, 0.2), ("a", 0, 0.8), ("a", 0, 0.6), ("b", 0, 0.1)],
        SCORES_SCHEMA,
    )
    assert_rows_equal(
        evaluation.confusion_metrics(df, "label", F.col("score") > 0.5, ["day"]),
        [
            ("a", 4, 2, 3, 0.25, 1 / 3, 0.5, 1, 2, 0, 1),
            ("b", 1, 0, 0, 1.0, None, None, 0, 0, 1, 0),
        ],
    )


def test_score_equal_to_threshold_is_positive(table):
    metrics_df = evaluation.confusion_at_thresholds(
        table([("a", 1, 0.7)], SCORES_SCHEMA), "label", "score", [70, 80]
    )
    assert_rows_equal(
        metrics_df.select("threshold_pct", "tp", "fn"), [(70, 1, 0), (80, 0, 1)]
    )


def test_empty_input_returns_all_thresholds(table):
    metrics_df = evaluation.confusion_at_thresholds(
        table([], SCORES_SCHEMA), "label", "score", [70, 80]
    )
    assert_rows_equal(
        metrics_df.select("threshold_pct", "predict_cnt", "accuracy"),
        [(70, 0, None), (80, 0, None)],
    )


def test_auc_is_exact_across_partitions_and_ties(table, as_if_large):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=3_000)
    scores = np.where(
        rng.random(3_000) < 1 / 3, 0.0, np.round(rng.normal(labels * 0.5), 2)
    )
    rows = [("a", *pair) for pair in zip(labels.tolist(), scores.tolist())]
    rows += [("b", 1, 0.3), ("c", 1, -0.0), ("c", 0, 0.0)]
    expected = [
        ("a", labels.sum(), 3_000 - labels.sum(), compute_pairwise_auc(labels, scores)),
        ("b", 1, 0, None),
        ("c", 1, 1, 0.5),
    ]
    assert_rows_equal(
        evaluation.roc_auc(table(rows, SCORES_SCHEMA), "label", "score", ["day"]),
        expected,
    )


def test_approximate_auc_is_within_tolerance_when_all_values_share_one_bin(table):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=2_000)
    signed = rng.normal(-labels)
    single_bin = 1e9 + rng.normal(labels)
    rows = [
        (*row, None)
        for row in zip(labels.tolist(), signed.tolist(), single_bin.tolist())
    ]
    rows = table(
        [*rows, (1, math.nan, math.inf, None)],
        "label int, signed double, crowded double, absent bigint",
    )
    result_df = evaluation.feature_aucs(
        rows, "label", rows.columns[1:], tolerance=0.005
    )
    actual = {row.feature: (row.positive_cnt, row.auc) for row in result_df.collect()}
    assert actual == {
        "signed": (
            labels.sum(),
            pytest.approx(compute_pairwise_auc(labels, signed), abs=0.005),
        ),
        "crowded": (
            labels.sum(),
            pytest.approx(compute_pairwise_auc(labels, single_bin), abs=0.005),
        ),
        "absent": (0, None),
    }


def test_chi_square_matches_mllib(spark):
    df = spark.range(600).selectExpr(
        "int(id % 5 = 0) AS label",
        "double(id % 10 DIV 3) AS linked",
        "double(hash(id) & 3) AS noise",
        "1d AS fixed",
    )
    feature_names = ["linked", "noise", "fixed"]
    result_df = chi_square_screen(
        df, {name: F.col(name) for name in feature_names}, {"t": F.col("label")}
    )
    vectors_df = df.select(
        "label", array_to_vector(F.array(*feature_names)).alias("features")
    )
    expected = [
        ("t", feature_names[index], statistic, dof, p_value, index == 0)
        for index, p_value, dof, statistic in ChiSquareTest.test(
            vectors_df, "features", "label", flatten=True
        ).collect()
    ]
    assert_rows_equal(result_df, expected)
