"""Tests for categorical encoding, TF-IDF, feature vectors and projections."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import RFormula
from pyspark.sql import functions as F

from crowdlens.operators import categories, projection, tfidf
from crowdlens.operators.encoding import FeatureEncoder, FeatureSpec
from tests.support import assert_rows_equal


def test_unseen_categories_share_next_index(table):
    train_df = table([("😀",), ("Ｚ",), ("",), ("",), (None,)], "brand string")
    holdout_df = table([("Ｚ",), ("new",), ("newer",), (None,)], "brand string")
    assert_rows_equal(
        categories.build_frequency_index(train_df, holdout_df, ["brand"]).drop(
            "feature"
        ),
        [
            ("", 0, 2, 0),
            ("Ｚ", 1, 1, 1),
            ("😀", 2, 1, 0),
            ("new", 3, 0, 1),
            ("newer", 3, 0, 1),
        ],
    )


def test_multi_hot_ignores_order_duplicates_and_unknown_tokens(table):
    df = table(
        [(1, ["c", "a"]), (2, ["c", "zz", "c"]), (3, [])],
        "id int, tokens array<string>",
    )
    encoded_df = categories.multi_hot_encode(df, "tokens", df.filter("id = 1"))
    assert_rows_equal(
        encoded_df.select("id", "width", "positions"),
        [(1, 2, [0, 1]), (2, 2, [1]), (3, 2, [])],
    )


def test_dummy_encoding_matches_mllib(spark):
    df = spark.range(90).selectExpr(
        "id", "concat('a', int(sqrt(id))) AS a", "concat('b', nullif(id % 4, 3)) AS b"
    )
    train_df = df.filter("id < 60")
    formula = "id ~ b + a"
    mllib_rows = (
        RFormula(formula=formula, handleInvalid="skip")
        .fit(train_df.dropna())
        .transform(df)
        .collect()
    )
    expected = [
        (row.id, row.features.size, np.flatnonzero(row.features.toArray()).tolist())
        for row in mllib_rows
    ]
    encoded_df = categories.dummy_encode(
        df, categories.Formula.parse(formula).terms, train_df.dropna()
    )
    assert_rows_equal(encoded_df.select("id", "width", "positions"), expected)


@pytest.mark.parametrize("text", ["y", "y ~", "y ~ a:b", "y ~ a - 1", "~ a"])
def test_only_additive_formulas_are_accepted(text):
    with pytest.raises(ValueError, match="formula"):
        categories.Formula.parse(text)


def test_idf_includes_empty_documents(table):
    docs = table(
        [(1, ["a", "a", "b"]), (2, ["b"]), (3, [])], "id int, tokens array<string>"
    )
    assert_rows_equal(
        tfidf.compute_tfidf(docs, "id", F.col("tokens")).select(
            "id", "token", "tf", "df", "tfidf"
        ),
        [
            (1, "a", 2, 1, 2 * math.log(2)),
            (1, "b", 1, 2, math.log(4 / 3)),
            (2, "b", 1, 2, math.log(4 / 3)),
        ],
    )


def test_hashed_weights_ignore_case_and_order(table):
    apps = tfidf.HashedList("apps", "|", 4)
    texts = [
        "Chat|maps||chat",
        "MAPS|chat|chat",
        "|".join(f"app{n}" for n in range(700)),
        "",
        None,
    ]
    df = table(enumerate(texts), "id int, apps string")
    weights = tfidf.tfidf_vector(apps, tfidf.fit_idf(df, [apps])["apps"]).alias(
        "weights"
    )
    result = (
        tfidf.with_bucket_counts(df, [apps])
        .orderBy("id")
        .select(apps.counts, weights)
        .collect()
    )
    counts = np.array([row[0] for row in result])
    assert counts.sum(axis=1).tolist() == [3, 3, 700, 0, 0]
    assert counts[0].tolist() == counts[1].tolist()
    assert counts[2].min() > 120
    assert np.allclose(
        [row.weights for row in result],
        counts * np.log(6 / ((counts > 0).sum(axis=0) + 1)),
    )


@pytest.mark.parametrize(
    ("drop_rarest", "expected"),
    [
        (False, [[1, 0, 0, 1], [0, 0, 1, 2], [0, 0, 0, 3], [0, 0, 0, 4]]),
        (True, [[1, 0, 1], [0, 0, 2], [0, 0, 3], [0, 0, 4]]),
    ],
)
@pytest.mark.parametrize("inline_levels", [128, 2], ids=["inline", "joined"])
def test_vectors_combine_one_hot_and_numeric_features(
    spark, table, tmp_path, drop_rarest, expected, inline_levels
):
    schema = "city string, never string, n bigint"
    train_df = table([(city, None, 0) for city in ("", "", "a", "b", None)], schema)
    encoder = FeatureSpec(("city", "never"), ("n",), drop_rarest=drop_rarest).fit(
        train_df, inline_levels
    )
    df = table(
        [("", "x", 1), ("b", None, 2), ("new", None, 3), (None, None, 4)], schema
    )
    encoder.save(spark, str(tmp_path))
    vectors_df = (
        FeatureEncoder.load(spark, str(tmp_path))
        .with_array(df, "vector")
        .select("vector")
    )
    assert_rows_equal(vectors_df, [(vector,) for vector in expected])
    assert sum(encoder.widths.values()) == len(expected[0])
    assert_rows_equal(encoder.with_vector(df, "vector", unseen="skip"), [])
    with pytest.raises(ValueError, match="never = x"):
        encoder.with_vector(df.filter("n = 1"), "vector", unseen="error")


def test_encodes_high_cardinality_column(spark):
    df = spark.range(70_000).selectExpr("id", "lpad(string(id), 5, '0') AS city")
    rows = (
        FeatureSpec(("city",))
        .fit(df)
        .with_vector(df.filter("id % 9999 = 0"), "vector")
        .collect()
    )
    assert {(row.vector.size, *row.vector.indices) for row in rows} == {
        (70_000, n) for n in range(0, 70_000, 9_999)
    }


def test_principal_components_are_uncorrelated_and_capture_maximum_variance(table):
    points = (
        np.random.default_rng(5).normal(size=(300, 5))
        @ np.random.default_rng(6).normal(size=(5, 5))
        + 100
    )
    df = table([(point,) for point in points.tolist()], "point array<double>")
    projected = [
        row.axes
        for row in projection.with_principal_components(
            df, "point", 3, "axes"
        ).collect()
    ]
    assert np.allclose(
        np.cov(np.array(projected).T),
        np.diag(np.linalg.eigvalsh(np.cov(points.T))[:1:-1]),
    )


@pytest.mark.parametrize("count", [0, 1])
def test_principal_components_with_too_few_rows(table, count):
    df = table([([1.0, 2.0, 3.0],)] * count, "point array<double>")
    assert [
        len(row.axes)
        for row in projection.with_principal_components(
            df, "point", 2, "axes"
        ).collect()
    ] == [2] * count


def test_means_are_scaled_over_all_groups(table):
    df = table(
        [("a", [0.0, 7.0]), ("a", [2.0, 7.0]), (None, [10.0, 7.0])],
        "name string, vector array<double>",
    )
    assert_rows_equal(
        projection.compute_scaled_means(df, "name", "vector"),
        [("a", 0, 2, 0.1), ("a", 1, 2, 0.5), (None, 0, 1, 1.0), (None, 1, 1, 0.5)],
    )
