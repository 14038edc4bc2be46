"""Tests that raking satisfies all target marginals and that sampling follows the fitted probabilities."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdlens.llm import queries, stages
from crowdlens.llm.mixing import (
    TargetDistribution,
    count_words,
    fit_mixture,
    classify_topic,
)
from tests.llm.support import collect_by_id
from tests.support import get_executed_plan, is_plausible_draw

SCHEMA = "doc_id bigint, source string, lang string, topic int, tokens bigint"
WEIGHTS = {
    "source": {"a": 1, "b": 1, "c": 2},
    "lang": {"de": 2, "en": 3},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def docs(table):
    rng, rows = random.Random(0), []
    for doc_id in range(6_000):
        source = rng.choice("aaaabc")
        lang = "en" if rng.random() < {"a": 0.8, "b": 0.6, "c": 0.4}[source] else "de"
        rows.append(
            (
                doc_id,
                source,
                lang,
                int(rng.random() < 0.3 + 0.2 * (lang == "de")),
                rng.randint(1, 50),
            )
        )
    return table(rows, SCHEMA)


def targets(weights_by_column=WEIGHTS):
    return [
        TargetDistribution(F.col(name), weights)
        for name, weights in weights_by_column.items()
    ]


def as_cube(mixture, column):
    return np.array([row[column] for row in sorted(mixture.cells.collect())]).reshape(
        3, 2, 2
    )


def marginals(cube):
    return [
        cube.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True) for axis in range(3)
    ]


@pytest.mark.parametrize("cells_in_one_task", [100, 0])
def test_probabilities_match_numpy_raking(docs, cells_in_one_task):
    mixture = fit_mixture(
        docs,
        targets(),
        F.col("tokens"),
        budget=20_000,
        cells_in_one_task=cells_in_one_task,
    )
    cube = as_cube(mixture, "tokens")
    for _ in range(100):
        for axis, weights in enumerate(WEIGHTS.values()):
            marginal = marginals(cube)[axis]
            cube = (
                cube
                * 20_000
                * np.reshape(list(weights.values()), marginal.shape)
                / sum(weights.values())
                / marginal
            )
    assert as_cube(mixture, "probability") == pytest.approx(
        cube / as_cube(mixture, "tokens"), rel=1e-3
    )


def test_redistributes_saturated_cell_shortfall_and_samples_by_probability(docs):
    mixture = fit_mixture(docs, targets(), F.col("tokens"), fill=0.85)
    probabilities = as_cube(mixture, "probability")
    assert probabilities.max() == 1 and mixture.misfit < 1e-3
    shares = (
        np.concatenate(marginals(probabilities * as_cube(mixture, "tokens")), axis=None)
        / mixture.budget
    )
    assert shares == pytest.approx([0.25, 0.25, 0.5, 0.4, 0.6, 0.5, 0.5], abs=1e-3)

    sampled_df = mixture.sample(docs, ["doc_id"])
    counts = [
        [row["count"] for row in sorted(df.groupBy(*WEIGHTS).count().collect())]
        for df in (sampled_df, docs)
    ]
    assert all(map(is_plausible_draw, *counts, probabilities.ravel()))
    assert sorted(sampled_df.collect()) == sorted(
        mixture.sample(docs.repartition(5), ["doc_id"]).collect()
    )


@pytest.mark.parametrize(
    "stray",
    [
        ("word", "new", "en"),
        ("word", None, "en"),
        ("word", "a", None),
        ("x=1", "a", "en"),
    ],
)
def test_sample_is_robust_to_single_outlier_row(spark, table, stray):
    rows = [(doc_id, "word " * 20, "aaab"[doc_id % 4], "en") for doc_id in range(2_000)]
    schema = "doc_id bigint, text string, source string, lang string"
    baseline_ids, ids_with_outlier = (
        set(
            collect_by_id(stages.mix_sources(spark, table(records, schema), ""), "text")
        )
        for records in (rows, [*rows, (-1, *stray)])
    )
    assert -1 in ids_with_outlier and len(baseline_ids ^ ids_with_outlier) < 0.01 * len(
        baseline_ids
    )


@pytest.mark.parametrize("cells_in_one_task", [100, 0])
def test_fully_samples_rare_values_and_redistributes_shortfall(
    table, caplog, cells_in_one_task
):
    sizes = {"a": 10, "b": 280, "c": 710, "d": 1_000}
    df = table(
        [
            (0, source, lang, 0, size)
            for source, size in sizes.items()
            for lang in ("de", "en")
        ],
        SCHEMA,
    )
    uniform_english_targets = [
        TargetDistribution(F.col("lang"), {"en": 1}),
        TargetDistribution(F.col("source"), exponent=0),
    ]
    mixture = fit_mixture(
        df,
        uniform_english_targets,
        F.col("tokens"),
        budget=1_000,
        cells_in_one_task=cells_in_one_task,
    )
    expected_tokens = [
        row.tokens * row.probability for row in sorted(mixture.cells.collect())
    ]
    assert expected_tokens == pytest.approx([0, 0, 0, 0, 10, 280, 355, 355], rel=1e-3)
    assert mixture.misfit < 1e-3 and "taken whole" in caplog.text


def test_conflicting_targets_are_logged(table, caplog):
    df = table([(0, "a", "en", 0, 100), (1, "b", "de", 0, 100)], SCHEMA)
    mixture = fit_mixture(
        df,
        targets({"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}),
        F.col("tokens"),
    )
    assert mixture.misfit > 0.5 and "misses its targets" in caplog.text


def test_handles_nulls_and_values_without_target_weights(table):
    df = table(
        [
            (0, None, "en", 0, 5),
            (1, "", "en", 0, 5),
            (2, "a", "en", 0, 5),
            (3, "b", "en", 0, None),
        ],
        SCHEMA,
    )
    for target, expected_ids in [
        (TargetDistribution(F.col("source")), {0, 1, 2}),
        (TargetDistribution(F.col("source"), {"a": 1, "gone": 5}), {2}),
    ]:
        mixture = fit_mixture(df, [target], F.col("tokens"), fill=1.0)
        assert (
            set(collect_by_id(mixture.sample(df, ["doc_id"]), "source")) == expected_ids
        )


def test_counts_words_and_classifies_topics(corpus):
    docs_df = corpus([None, " a\tb\n c ", "MIT License, x = 1", "a | b"])
    result_df = docs_df.withColumns(
        {"words": count_words("text"), "topic": classify_topic("text")}
    )
    expected = [(0, "general"), (3, "tabular"), (5, "legal"), (3, "tabular")]
    assert collect_by_id(result_df, "words", "topic") == dict(enumerate(expected))


def test_query_rebalances_languages_without_python_udfs(spark, data_dir, stored):
    languages = stored(value="lang")
    sampled_df = queries.source_mixture(spark, data_dir)
    assert "Python" not in get_executed_plan(sampled_df)
    sampled_pdf = sampled_df.toPandas()
    assert sampled_pdf.doc_id.is_unique and len(languages) / 4 < len(sampled_pdf) < len(
        languages
    )
    assert sampled_pdf.groupby("lang").probability.mean().idxmin() == "en"
