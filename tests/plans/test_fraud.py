"""End-to-end tests for the fraud jobs, from training to daily batch and streaming scores."""

import pytest
from pyspark.sql import functions as F

from crowdlens.plans.fraud import model, profiles, queries
from crowdlens.streaming.arrivals import FileStreamSource
from crowdlens.streaming.payers import score_arriving_payers
from tests.support import (
    assert_rows_equal,
    collect_validated_scores,
    is_plausible_draw,
    compute_pairwise_auc,
    to_records,
    read_auc_by_split,
    read_source_as_pandas,
)

TRAINING_DAY = "20211129"
SCORING_DAY = "20211130"


def read_valid_profiles(workspace, condition):
    valid_uid_filter = (
        "regexp_full_match(uid, '[0-9]+') AND try_cast(uid AS BIGINT) > 0"
    )
    required_columns = ["regtime", *profiles.FLAG_COLUMNS, *profiles.NUMERICS]
    return read_source_as_pandas(
        workspace,
        "risk_feature",
        f"({condition}) AND {valid_uid_filter}",
        required_columns,
    )


@pytest.fixture(scope="module")
def trained(generated):
    workspace = generated("sf0.1")
    return workspace, model.train_fraud_model(workspace, TRAINING_DAY)


def test_numeric_features_match_source_schema(generated):
    assert list(profiles.NUMERICS) == generated().source("risk_feature").columns[8:]


def test_training_scores_every_distinct_profile_and_reports_test_metrics(trained):
    workspace, published = trained
    expected = read_valid_profiles(
        workspace,
        "dt = '2021-11-29' AND label IN (0, 1) OR dt = '2021-08-31' AND label = 1",
    )
    assert_rows_equal(
        published.select("uid", "dt", "label"),
        to_records(expected.drop_duplicates(), "uid", "dt", "label"),
    )
    test_scores = collect_validated_scores(published).query("split == 'test'")
    assert (
        0.8
        < read_auc_by_split(workspace, "fraud")["test"]
        == pytest.approx(
            compute_pairwise_auc(test_scores.label, test_scores.probability)
        )
    )
    flagged_counts = [
        (threshold_pct, (test_scores.probability >= threshold_pct / 100).sum())
        for threshold_pct in (70, 80, 90)
    ]
    assert_rows_equal(
        workspace.reports("fraud_thresholds")
        .read()
        .select("threshold_pct", "predict_real_cnt"),
        flagged_counts,
    )


def test_top_feature_alone_discriminates_fraud(trained):
    importances = (
        trained[0].reports("fraud_importances").read().orderBy("place").toPandas()
    )
    assert (len(importances), importances.importance.sum()) == (49, pytest.approx(1))
    training_pdf = profiles.filter_scorable(
        profiles.read_training_profiles(trained[0], TRAINING_DAY)
    ).toPandas()
    assert (
        abs(
            compute_pairwise_auc(
                training_pdf.label, training_pdf[importances.feature[0]]
            )
            - 0.5
        )
        > 0.2
    )


def test_daily_scoring_includes_only_same_day_payers(trained):
    workspace, _ = trained
    published = model.score_payers(workspace, SCORING_DAY, TRAINING_DAY)
    has_paid = "uid IN (SELECT userid FROM pay_order WHERE dt = '20211130')"
    expected = read_valid_profiles(workspace, f"dt = '2021-11-30' AND {has_paid}")
    assert_rows_equal(published.select("uid", "dt"), to_records(expected, "uid", "dt"))
    labeled_profiles = read_valid_profiles(
        workspace, "dt = '2021-11-29' AND label IN (0, 1)"
    )
    labeled_scores = collect_validated_scores(published).merge(
        labeled_profiles, on="uid"
    )
    assert compute_pairwise_auc(labeled_scores.label, labeled_scores.probability) > 0.8


def test_streaming_scores_match_batch_scores_despite_redelivery(trained, tmp_path):
    workspace = trained[0]
    input_dir = str(tmp_path / "inbox")
    orders = workspace.source("pay_order")
    for order_batch in (orders.where("order_id % 2 = 0"), orders):
        order_batch.write.parquet(input_dir, mode="append")
        streaming_scores = score_arriving_payers(
            workspace, FileStreamSource(input_dir), TRAINING_DAY
        )
    first_day_scores, second_day_scores = (
        model.score_payers(workspace, day, TRAINING_DAY)
        for day in (TRAINING_DAY, SCORING_DAY)
    )
    batch_scores = first_day_scores.union(second_day_scores)
    max_scores = batch_scores.groupBy(F.replace("dt", F.lit("-")), "uid").agg(
        F.max("prediction"), F.max("probability")
    )
    assert_rows_equal(streaming_scores, max_scores.collect())


def test_train_test_split_preserves_all_labeled_profiles(spark, generated):
    workspace = generated()
    split_df = queries.train_test_split(spark, workspace.data_dir)
    expected = read_source_as_pandas(workspace, "risk_feature", "label IN (0, 1)")
    assert_rows_equal(
        split_df.drop("split"), to_records(expected, "uid", "dt", "label")
    )
    assert is_plausible_draw(
        split_df.where("split = 'train'").count(), len(expected), 0.7
    )
