"""End-to-end tests for push jobs, from training to published scores."""

from itertools import pairwise

import numpy as np
import pytest

from crowdlens.plans.push import clicks, factors, histories, offers, queries, retention
from crowdlens.sources.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    collect_validated_scores,
    is_plausible_draw,
    compute_pairwise_auc,
    to_records,
    read_auc_by_split,
    read_source_as_pandas,
)

DAY = "20210528"
TRAINING_DAYS_FILTER = (
    "dt IN ('2021-05-01', '2021-05-08', '2021-05-15', '2021-05-22', '2021-05-28')"
)


def read_valid_offers(workspace, condition):
    return read_source_as_pandas(workspace, "push_feature", condition, offers.NUMERICS)


@pytest.fixture(scope="module")
def trained(generated):
    workspace = generated("sf0.1")
    return workspace, clicks.train_click_model(workspace, DAY)


@pytest.fixture(scope="module")
def factored(generated):
    workspace = generated("sf0.1")
    return workspace, factors.train_factors(workspace, DAY).toPandas()


def test_click_model_scores_holdout_and_reports_auc(trained):
    workspace, holdout_df = trained
    expected = read_valid_offers(workspace, "dt = '2021-05-18' AND label IN (0, 1)")
    assert_rows_equal(
        holdout_df.select("hdid", "doc_id", "label"),
        to_records(expected, "hdid", "doc_id", "label"),
    )
    scores_pdf = collect_validated_scores(holdout_df)
    auc_by_split = read_auc_by_split(workspace, "push_ctr")
    assert auc_by_split["holdout"] == pytest.approx(
        compute_pairwise_auc(scores_pdf.label, scores_pdf.probability)
    )
    assert auc_by_split["train"] > auc_by_split["holdout"] > 0.65


def test_click_scoring_is_idempotent(trained):
    workspace, _ = trained
    for _ in range(2):
        collect_validated_scores(clicks.score_clicks(workspace, DAY, target="scores"))
    expected = to_records(
        read_valid_offers(workspace, "dt = '2021-05-28'"), "hdid", "doc_id", "dt"
    )
    assert_rows_equal(
        workspace.table("scores").read().select("hdid", "docid", "dt"), expected
    )


def test_scoring_requires_model_and_features_but_not_labels(
    spark, trained, workspace_of
):
    offers_df = trained[0].source("push_feature").where("dt = '2021-05-28'").limit(50)
    data_dir = workspace_of(
        unlabelled=offers_df.drop("label", "r_label"), partial=offers_df.drop("show_7")
    ).data_dir
    workspace = Workspace(spark, data_dir, trained[0].output_dir)
    assert clicks.score_clicks(workspace, DAY, source="unlabelled").count() > 0
    with pytest.raises(ValueError, match="show_7"):
        clicks.score_clicks(workspace, DAY, source="partial")
    with pytest.raises(FileNotFoundError, match="2021-05-22"):
        clicks.score_clicks(workspace, "20210522", source="unlabelled")
    with pytest.raises(FileNotFoundError, match="factor"):
        clicks.train_vector_model(workspace, DAY)


def test_best_push_is_first_candidate_with_highest_probability(trained):
    unsent_pdf = read_valid_offers(
        trained[0], "dt = '2021-05-28' AND label IS NULL"
    ).dropna(subset=["hdid", "doc_id"])
    best_pushes = clicks.choose_best_pushes(trained[0], DAY).collect()
    assert {row.hdid: row.candidates for row in best_pushes} == {
        hdid: sorted(set(pushes)) for hdid, pushes in unsent_pdf.groupby("hdid").doc_id
    }
    assert all(
        row.best_doc_id == row.candidates[np.argmax(row.probabilities)]
        for row in best_pushes
    )


def test_retention_model_is_evaluated_on_retention_label(generated):
    workspace = generated()
    scores_pdf = collect_validated_scores(
        retention.train_retention_model(workspace, "20210520")
    )
    assert len(scores_pdf) == len(
        read_valid_offers(workspace, "dt = '2021-05-20' AND r_label IN (0, 1)")
    )
    auc = compute_pairwise_auc(scores_pdf.r_label, scores_pdf.probability)
    assert read_auc_by_split(workspace, "push_retention")["holdout"] == pytest.approx(
        auc
    )
    assert auc > 0.6


def test_factors_rank_clicked_pairs_first(factored):
    workspace, entities_pdf = factored
    entity_counts = entities_pdf.groupby("side").size()
    assert all(
        sorted(indices) == list(range(entity_counts[side]))
        for side, indices in entities_pdf.groupby("side").entity_index
    )
    grid_pdf = (
        factors.score_grid(workspace, DAY)
        .select("score", "prediction")
        .toArrow()
        .to_pandas()
    )
    assert len(grid_pdf) == entity_counts.device * entity_counts.push
    report = workspace.reports("push_factors_quality").read().first()
    assert grid_pdf.score.count() == entities_pdf.pair_cnt.sum() / 2 == report.row_cnt
    assert compute_pairwise_auc(grid_pdf.score > 0, grid_pdf.prediction) > 0.85


def test_recommendations_outperform_popularity_baseline(factored):
    workspace, entities_pdf = factored
    feedback_df = factors.read_daily_feedback(workspace, DAY).toDF(
        "hdid", "doc_id", "score"
    )
    hit_count = (
        factors.recommend_pushes(workspace, DAY)
        .join(feedback_df, ["hdid", "doc_id"])
        .count()
    )
    assert (
        hit_count
        > entities_pdf[entities_pdf.side == "push"].pair_cnt.nlargest(10).sum()
    )


def test_vector_model_uses_zeros_for_pushes_without_factors(factored):
    workspace, entities_pdf = factored
    known_push_ids = entities_pdf[entities_pdf.side == "push"].entity_id
    holdout_pdf = collect_validated_scores(clicks.train_vector_model(workspace, DAY))
    scores_pdf = collect_validated_scores(
        clicks.score_clicks_with_vectors(workspace, DAY)
    )
    assert compute_pairwise_auc(holdout_pdf.label, holdout_pdf.probability) > 0.65
    assert (scores_pdf.has_vector == scores_pdf.docid.isin(known_push_ids)).all()
    assert (
        0
        < scores_pdf.has_vector.sum()
        < len(scores_pdf)
        == len(read_valid_offers(workspace, "dt = '2021-05-28'"))
    )


def test_consecutively_clicked_pushes_have_similar_embeddings(generated):
    workspace = generated("sf0.1")
    embeddings_pdf = (
        histories.train_push_embeddings(workspace).orderBy("doc_id").toPandas()
    )
    unit_vectors = np.stack(
        [
            vector / np.linalg.norm(vector)
            for vector in map(np.array, embeddings_pdf.vector)
        ]
    )
    similarities = unit_vectors @ unit_vectors.T
    index_by_id = {doc_id: index for index, doc_id in enumerate(embeddings_pdf.doc_id)}
    np.fill_diagonal(similarities, np.nan)
    sequences = histories.click_histories(workspace).collect()
    consecutive_similarities = [
        similarities[index_by_id[a], index_by_id[b]]
        for row in sequences
        for a, b in pairwise(row.docs)
    ]
    assert np.nanmean(consecutive_similarities) > np.nanmean(similarities) + 0.1

    nearest = {
        doc_id: np.argsort(-similarities[index])[:2]
        for doc_id, index in index_by_id.items()
    }
    expected = [
        (
            doc_id,
            embeddings_pdf.doc_id[indices].tolist(),
            similarities[index_by_id[doc_id], indices].tolist(),
        )
        for doc_id, indices in nearest.items()
    ]
    assert_rows_equal(histories.nearest_pushes(workspace).drop("vector"), expected)


def test_feature_vectors_match_reference_one_hot_encoding(spark, odd_tables):
    workspace = Workspace.temporary(spark, str(odd_tables))
    training_pdf = read_source_as_pandas(
        workspace, "push_feature", TRAINING_DAYS_FILTER
    )
    holdout_pdf = read_valid_offers(workspace, "dt = '2021-05-18'")
    one_hot_columns = [
        holdout_pdf[name] == category
        for name in training_pdf.columns[5:16]
        for category, _ in sorted(
            training_pdf[name].value_counts().items(),
            key=lambda item: (-item[1], item[0]),
        )
    ]
    holdout_pdf["features"] = (
        np.column_stack([*one_hot_columns, holdout_pdf[training_pdf.columns[16:]]])
        .astype(float)
        .tolist()
    )
    assert_rows_equal(
        queries.one_hot_assemble(spark, str(odd_tables)),
        to_records(holdout_pdf, "hdid", "doc_id", "features"),
    )


def test_approximate_auc_is_within_tolerance_for_all_numeric_features(spark, generated):
    labelled_pdf = read_source_as_pandas(generated(), "push_feature", "label IN (0, 1)")
    non_null_by_feature = {
        name: labelled_pdf[["label", name]].dropna()
        for name in labelled_pdf.columns[16:]
    }
    expected = {
        name: compute_pairwise_auc(pdf.label, pdf[name])
        for name, pdf in non_null_by_feature.items()
    }
    actual = queries.feature_auc_approximate(spark, generated().data_dir).collect()
    assert {row.feature: row.auc for row in actual} == pytest.approx(
        expected, abs=0.005
    )


def test_downsamples_to_twenty_negatives_per_click(generated):
    workspace = generated("sf0.1")
    offers_pdf = clicks.sample_offers(workspace, DAY).toPandas()
    positives_pdf = offers_pdf[offers_pdf.label == 1]
    negatives_pdf = offers_pdf[offers_pdf.label == 0]
    report = workspace.reports("push_ctr_sample").read().first()
    assert positives_pdf.kept.all()
    assert (report.negative_rate, report.negative_cnt) == (
        20 * len(positives_pdf) / len(negatives_pdf),
        negatives_pdf.kept.sum(),
    )
    assert is_plausible_draw(
        negatives_pdf.kept.sum(), len(negatives_pdf), report.negative_rate
    )


def test_duplicate_offers_are_sampled_at_expected_rate(spark, workspace_of):
    constants = [
        f"1 AS {name}" for name in ("hdid", "doc_id", *offers.FEATURES.columns)
    ]
    offers_df = spark.range(10_100).selectExpr(
        "int(id < 100) AS label", "'2021-05-28' AS dt", *constants
    )
    sample_df = clicks.build_training_sample(workspace_of(push_feature=offers_df), DAY)
    assert is_plausible_draw(sample_df.where("label = 0").count(), 10_000, 0.2)


def test_recommendations_outperform_popularity_baseline_in_backtest(spark, generated):
    workspace = generated("sf0.1")
    valid_pdf = read_source_as_pandas(
        workspace, "push_click", "hdid IS NOT NULL AND doc_id IS NOT NULL", ["score"]
    )
    training_pdf = valid_pdf[
        valid_pdf.dt.between("2021-05-15", "2021-05-27")
    ].drop_duplicates(["hdid", "doc_id"])
    ground_truth = (
        valid_pdf[(valid_pdf.dt == "2021-05-28") & (valid_pdf.score > 0)]
        .groupby("hdid")
        .doc_id.agg(set)
    )
    popular = [
        push
        for _, push in sorted(
            (-count, push) for push, count in training_pdf.doc_id.value_counts().items()
        )[:10]
    ]

    def compute_ranking_metrics(pushes, relevant):
        gains = [1 / np.log2(rank + 2) for rank in range(10)]
        hit_gains = [
            gain for gain, push in zip(gains, pushes, strict=True) if push in relevant
        ]
        return len(hit_gains), sum(hit_gains) / sum(gains[: len(relevant)])

    results = queries.push_recommendation_backtest(spark, workspace.data_dir).collect()
    assert sorted(row.hdid for row in results) == sorted(
        set(ground_truth.index) & set(training_pdf.hdid)
    )
    for hdid, relevant_count, pushes, *metrics in results:
        relevant = ground_truth[hdid]
        assert [relevant_count, *metrics] == pytest.approx(
            [
                len(relevant),
                *compute_ranking_metrics(pushes, relevant),
                *compute_ranking_metrics(popular, relevant),
            ]
        )
    assert np.mean([row.ndcg - row.popular_ndcg for row in results]) > 0
