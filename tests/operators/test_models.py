"""Tests that classifiers, matrix factorization and embeddings recover known patterns in synthetic data."""

import random

import numpy as np
import pytest
from crowdlens.operators import factorization
from crowdlens.operators.classifier import (
    BoostedTrees,
    Classifier,
    Logistic,
    TrainingConfig,
)
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.factorization import ImplicitFactorization
from crowdlens.operators.tfidf import HashedList
from crowdlens.plans.training import Model
from tests.support import assert_rows_equal, compute_pairwise_auc

FEATURES = FeatureSpec(("city",), ("signal", "fixed"), (HashedList("apps", "|", 3),))
SMALL_BOOSTED_TREES = BoostedTrees(trees=3, depth=2)


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(1_000).selectExpr(
        "id",
        "int(id % 100 + hash(id) % 20 > 60) AS label",
        "element_at(array('', 'north', null), int(id % 3) + 1) AS city",
        "id % 100 AS signal",
        "7 AS fixed",
        "if(id % 7 = 0, null, 'chat|maps') AS apps",
    )


@pytest.mark.parametrize(
    "recipe",
    [
        TrainingConfig("label", FEATURES, SMALL_BOOSTED_TREES, components=50),
        TrainingConfig("label", FEATURES, Logistic()),
    ],
    ids=["trees", "logistic"],
)
def test_classifier_generalizes_and_scores_identically_after_reload(
    spark, examples, tmp_path, recipe
):
    classifier, _ = recipe.fit(examples.filter("id < 700"))
    holdout_df = examples.filter("id >= 700").replace("north", "unseen city")
    scores = classifier.score(holdout_df, ["id", "label"]).collect()
    assert len(scores) == 300
    assert (
        compute_pairwise_auc(
            [row.label for row in scores], [row.probability for row in scores]
        )
        > 0.9
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scores)
    for _ in range(2):
        classifier.save(spark, str(tmp_path / "model"))
    assert_rows_equal(
        Classifier.load(spark, str(tmp_path / "model")).score(
            holdout_df, ["id", "label"]
        ),
        scores,
    )


def test_feature_importances_use_input_column_names(spark, examples):
    classifier, _ = TrainingConfig("label", FEATURES, SMALL_BOOSTED_TREES).fit(examples)
    ranked = classifier.importances(spark).orderBy("place").collect()
    importances = {row.feature: row.importance for row in ranked}
    assert set(importances) == set(FEATURES.columns)
    assert (ranked[0].feature, importances["fixed"]) == ("signal", 0)
    assert sum(importances.values()) == pytest.approx(1)


def test_passthrough_columns_bypass_projection(spark, examples):
    df = examples.selectExpr(
        "signal", "fixed", "hash(id) & 1 AS shown", "hash(id) & 1 AS label"
    )
    config = TrainingConfig(
        "label",
        FeatureSpec(numerics=("signal", "fixed")),
        SMALL_BOOSTED_TREES,
        1,
        passthrough=("shown",),
    )
    classifier, _ = config.fit(df)
    assert classifier.score(df, ["label"]).filter("prediction != label").count() == 0
    ranked = classifier.importances(spark).orderBy("place").collect()
    assert [row.feature for row in ranked] == ["shown", "component_01"]


def test_boosted_trees_fit_on_identical_rows(spark):
    df = spark.range(50).selectExpr("'north' AS city", "0 AS label")
    classifier, _ = TrainingConfig(
        "label", FeatureSpec(("city",)), SMALL_BOOSTED_TREES
    ).fit(df)
    assert classifier.score(df, []).filter("probability < 0.5").count() == 50


@pytest.mark.parametrize("usable", [0, 1])
def test_insufficient_training_data_saves_no_model_and_scores_no_rows(
    examples, workspace_of, caplog, usable
):
    workspace = workspace_of()
    model = Model(
        "sparse", TrainingConfig("label", FEATURES, SMALL_BOOSTED_TREES, components=2)
    )
    run = model.fit(workspace, "20210501", examples.filter(f"id < {usable}"))
    assert f"from {usable} usable rows" in caplog.text
    assert run.report_quality().isEmpty() and run.report_importances().isEmpty()
    with pytest.raises(ValueError, match="usable rows"):
        run.classifier.score(examples, [])
    with pytest.raises(FileNotFoundError, match="No trained model"):
        model.load(workspace, "20210501").score(examples, [])
    empty_scores = model.load(workspace, "20210501").score(
        examples.filter("id < 0"), ["id"]
    )
    assert empty_scores.isEmpty()
    assert empty_scores.dtypes == [
        ("id", "bigint"),
        ("prediction", "double"),
        ("probability", "double"),
    ]


def test_rerun_without_labels_preserves_existing_model(examples, workspace_of):
    workspace = workspace_of()
    model = Model(
        "kept",
        TrainingConfig("label", FeatureSpec(numerics=("signal",)), SMALL_BOOSTED_TREES),
    )
    expected = (
        model.fit(workspace, "20210501", examples)
        .classifier.score(examples, ["id"])
        .collect()
    )
    model.fit(workspace, "20210501", examples.filter("id < 0"))
    assert_rows_equal(
        model.load(workspace, "20210501").score(examples, ["id"]), expected
    )


def test_invalid_input_raises_descriptive_errors(spark, examples, tmp_path):
    with pytest.raises(ValueError, match="0 usable rows"):
        TrainingConfig("label", FEATURES).fit(examples.filter("id < 0"))
    with pytest.raises(ValueError, match="signal, apps"):
        TrainingConfig("label", FEATURES).fit(examples.drop("signal", "apps"))
    with pytest.raises(FileNotFoundError, match="No trained model"):
        Classifier.load(spark, str(tmp_path))


@pytest.fixture(scope="module")
def feedback(spark):
    """Return implicit feedback between users and items of the same ID parity; some scores are zero or negative."""
    return (
        spark.range(60 * 12)
        .selectExpr(
            "id DIV 12 AS u",
            "id % 12 AS i",
            "float(if(id % 23 < 2, -(id % 23), 1 + id % 3)) AS score",
        )
        .filter("u % 2 = i % 2 AND hash(u, i) % 4 != 0")
        .selectExpr("concat('u', u) AS `user`", "concat('i', i) AS item", "score")
    )


def collect_factors(factors):
    return [
        {row.entity_id: np.array(row.factors) for row in df.collect()}
        for df in (factors.users, factors.items)
    ]


def test_broadcast_and_join_plans_match_weighted_least_squares(feedback, table):
    feedback = feedback.union(
        table([("indifferent", "i0", 0.0)], "`user` string, item string, score float")
    )
    users, items = collect_factors(
        ImplicitFactorization(rank=2, iterations=3).fit(feedback)
    )
    join_result = collect_factors(
        ImplicitFactorization(rank=2, iterations=3, broadcast_items=0).fit(feedback)
    )
    for broadcast_factors, join_factors in zip((users, items), join_result):
        assert broadcast_factors.keys() == join_factors.keys()
        assert all(
            broadcast_factors[key] == pytest.approx(join_factors[key], abs=1e-5)
            for key in broadcast_factors
        )
    ratings = {(user, item): score for user, item, score in feedback.collect()}
    item_matrix = np.stack(list(items.values()))
    for user, actual in users.items():
        scores = np.array([ratings.get((user, item), 0.0) for item in items])
        weighted = item_matrix.T * (1 + 0.1 * abs(scores))
        expected = np.linalg.solve(
            weighted @ item_matrix + 0.01 * sum(scores > 0) * np.eye(2),
            weighted @ (scores > 0),
        )
        assert actual == pytest.approx(expected, abs=1e-4)
    labeled_scores = [
        (ratings.get((user, item), 0) > 0, users[user] @ items[item])
        for user in users
        for item in items
    ]
    assert compute_pairwise_auc(*zip(*labeled_scores)) > 0.85


def test_multi_task_aggregation_matches_single_task_factors(feedback, monkeypatch):
    _, expected = collect_factors(
        ImplicitFactorization(rank=2, iterations=2).fit(feedback)
    )
    monkeypatch.setattr(factorization, "task_count", lambda *_, **__: 5)
    monkeypatch.setattr(factorization, "_COLLECTED_SUMS", 0)
    _, actual = collect_factors(
        ImplicitFactorization(rank=2, iterations=2).fit(feedback)
    )
    assert all(
        actual[item] == pytest.approx(expected[item], abs=1e-6) for item in expected
    )


def test_recommendations_match_user_preferences_and_prediction_grid(feedback):
    feedback = feedback.filter("score > 0")
    factors = ImplicitFactorization(rank=2, iterations=5).fit(feedback)
    users, items = collect_factors(factors)
    scores = {(user, item): score for user, item, score in feedback.collect()}
    grid = {
        (user, item): float(np.dot(users[user], items[item]))
        for user in users
        for item in items
    }
    assert_rows_equal(
        factors.predict_grid(feedback),
        [(*pair, scores.get(pair), value) for pair, value in grid.items()],
    )

    top_items = {
        user: sorted(items, key=lambda item: (-grid[user, item], item))[:6]
        for user in users
    }
    expected = [
        (user, i + 1, item, grid[user, item])
        for user in users
        for i, item in enumerate(top_items[user])
    ]
    assert_rows_equal(factors.recommend(6), expected)
    assert all(int(user[1:]) % 2 == int(item[1:]) % 2 for user, _, item, _ in expected)


def test_empty_feedback_produces_no_factors(feedback):
    factors = ImplicitFactorization().fit(feedback.filter("score > 99"))
    assert (
        factors.users.count()
        == factors.items.count()
        == factors.recommend(3).count()
        == 0
    )


@pytest.fixture(scope="module")
def two_topics(table):
    """Return sequences each drawn from one of two vocabularies, with very long, empty and single-token edge cases."""
    rng = random.Random(8)
    sequences = [
        [f"{'ab'[n % 2]}{rng.randrange(10)}" for _ in range(2_500 if n == 0 else 8)]
        for n in range(600)
    ]
    return table(
        enumerate([*sequences, [], ["lonely"]]), "id int, tokens array<string>"
    )


@pytest.fixture
def short_words(spark):
    """Return 400,000 tokens of up to three digits, in sequences of 100."""
    tokens_expr = "transform(sequence(1, 100), place -> string(pmod(hash(id, place), 1000))) AS tokens"
    return spark.range(4_000).selectExpr("id", tokens_expr)
