"""Tests for formula models, covering fit against a Newton's method reference and unseen categorical levels."""

import numpy as np
import pytest

from crowdlens.plans.devices import formulas, queries
from tests.support import assert_rows_equal, read_source_as_pandas

DAY, NEXT_DAY = "2021-05-29", "2021-05-30"
SCHEMA = "hdid string, gone int, city string, visits int, dt string"


def log_loss(design, weights, labels):
    return np.mean(np.logaddexp(0, design @ weights) - labels * (design @ weights))


def test_coefficients_minimize_log_loss(spark, generated):
    workspace = generated("sf0.01")
    effects = queries.formula_model_train(spark, workspace.data_dir).collect()
    training_filter = "dt IN ('2021-05-21', '2021-05-23', '2021-05-27', '2021-05-29') AND churn_label IN (0, 1)"
    pdf = read_source_as_pandas(workspace, "device_day", training_filter).assign(
        **{"(intercept)": 1.0}
    )
    pdf = pdf.dropna(subset=list({effect.term for effect in effects}))
    columns = [
        pdf[term] == level if pdf[term].dtype == object else pdf[term]
        for term, level, *_ in effects
    ]
    assert [effect.row_cnt for effect in effects] == [
        col.sum() if col.dtype == bool else len(pdf) for col in columns
    ]
    for term in ("sex", "age", "city_level", "sys", "bd_consum"):
        levels = sorted(
            (-count, level) for level, count in pdf[term].value_counts().items()
        )
        term_effects = [effect for effect in effects if effect.term == term]
        assert len(term_effects) == len(levels)
        assert [
            (effect.level, effect.coefficient)
            for effect in term_effects
            if effect.is_baseline
        ] == [(levels[-1][1], 0)]

    design = np.array(columns, dtype=float).T
    labels = pdf.churn_label.to_numpy(float)
    expected_weights = np.zeros(len(effects))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ expected_weights))
        expected_weights += np.linalg.lstsq(
            design.T * probs * (1 - probs) @ design, design.T @ (labels - probs)
        )[0]
    actual_weights = np.array([effect.coefficient for effect in effects])
    assert (
        log_loss(design, actual_weights, labels)
        < log_loss(design, expected_weights, labels) + 0.0005
    )


def test_saved_tree_model_survives_single_class_rerun_and_handles_unseen_levels(
    table, workspace_of
):
    training_rows = [(f"d{n}", n % 2, "ab"[n % 2], n % 3, DAY) for n in range(30)]
    scoring_rows = [
        ("x", None, "b", 1, NEXT_DAY),
        ("y", None, "new", 1, NEXT_DAY),
        ("z", None, "a", None, NEXT_DAY),
    ]
    workspace = workspace_of(device_day=table(training_rows + scoring_rows, SCHEMA))
    importances = formulas.train_formula_model(
        workspace, DAY, "gone ~ city + visits", "trees"
    )
    assert importances.orderBy("place").first().feature == "city"

    workspace = workspace_of(
        device_day=table(training_rows[::2] + scoring_rows, SCHEMA)
    )
    assert formulas.train_formula_model(
        workspace, DAY, "gone ~ city + visits"
    ).isEmpty()
    assert_rows_equal(
        formulas.score_formula_model(workspace, NEXT_DAY, DAY).select(
            "hdid", "prediction"
        ),
        [("x", 1.0)],
    )
    with pytest.raises(ValueError, match="city = new"):
        formulas.score_formula_model(workspace, NEXT_DAY, DAY, unseen="error")
