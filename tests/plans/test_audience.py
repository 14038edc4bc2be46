"""Tests for preference models and creative comparisons against pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from crowdlens.plans.audience import preferences
from crowdlens.sources.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    collect_validated_scores,
    is_plausible_draw,
    compute_pairwise_auc,
    read_auc_by_split,
    read_source_as_pandas,
)

DAY = "20210622"


def read_tagged_profiles(workspace, condition="true"):
    return read_source_as_pandas(workspace, "device_profile", condition).dropna(
        subset=list(preferences.TAGS)
    )


def test_talk_model_meets_auc_threshold_on_test_split(generated):
    workspace = generated("sf0.1")
    scores = collect_validated_scores(preferences.train_talk_model(workspace, DAY))
    test_scores = scores[scores.split == "test"]
    assert len(scores) == len(read_tagged_profiles(workspace)) and is_plausible_draw(
        len(test_scores), len(scores), 0.3
    )
    reported_auc = read_auc_by_split(workspace, "talk_preference")
    assert (
        0.65
        < reported_auc["test"]
        == pytest.approx(
            compute_pairwise_auc(test_scores.label, test_scores.probability)
        )
    )
    assert (
        workspace.reports("talk_preference_importances")
        .read()
        .orderBy("place")
        .first()
        .feature
        == "bd_talk"
    )


def test_balanced_talk_model_downsamples_only_negatives(generated):
    scores = collect_validated_scores(
        preferences.train_balanced_talk_model(generated("sf0.1"), DAY)
    )
    counts = scores.groupby(["split", "label"]).size()
    test_scores = scores[scores.split == "test"]
    negative_count = counts["train", 0] + counts["unused", 0]
    assert ("unused", 1) not in counts
    assert is_plausible_draw(
        counts["train", 0], negative_count, 3 * counts["train", 1] / negative_count
    )
    assert compute_pairwise_auc(test_scores.label, test_scores.probability) > 0.6


def test_sing_model_minimizes_log_loss(generated):
    def log_loss(labels, probabilities):
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    workspace = generated()
    viewers = read_tagged_profiles(workspace, "sing_dr > 0")
    design = pd.get_dummies(viewers[list(preferences.TAGS)]).to_numpy(float)
    labels = (viewers.sing_dr > 300).to_numpy(float)
    logits = np.zeros(len(labels))
    for _ in range(20):
        expected_probs = 1 / (1 + np.exp(-logits))
        logits += (
            design
            @ np.linalg.lstsq(
                design.T * expected_probs * (1 - expected_probs) @ design,
                design.T @ (labels - expected_probs),
            )[0]
        )
    scores = collect_validated_scores(preferences.train_sing_model(workspace, DAY))
    assert log_loss(scores.label, scores.probability) == pytest.approx(
        log_loss(labels, expected_probs), abs=0.001
    )


def test_feature_screening_selects_matching_tag_for_each_show(generated):
    results = preferences.screen_tags(generated())
    assert results.count() == 24
    assert_rows_equal(
        results.where("selected").select("target", "feature"),
        [("talk", "bd_talk"), ("sing", "bd_sing")],
    )


@pytest.fixture(scope="module")
def odd(spark, odd_tables):
    return Workspace.temporary(spark, str(odd_tables))


@pytest.fixture(scope="module")
def profiles(odd):
    """Return device profiles in the date range and their min-max scaled feature vectors, excluding app buckets."""
    devices = read_source_as_pandas(
        odd,
        "device_profile",
        "dt BETWEEN '2021-05-16' AND '2021-06-16' AND mate_id IS NOT NULL",
    )
    top_brands = read_source_as_pandas(
        odd, "lookup_entry", "dict_name = 'brand' AND entry_rank <= 30"
    ).entry_key.str.lower()
    devices["sjp"] = devices.sjp.str.lower().where(lambda brand: brand.isin(top_brands))
    columns = [devices.filter(regex="_d[137]$").fillna(0)]
    for name in (
        "sex",
        "age",
        "ip_city_level",
        "bd_consume",
        "bd_marriage",
        "bd_subconsum",
        "sjp",
    ):
        indicators = pd.get_dummies(devices[name].fillna("other"))
        columns.append(
            indicators.drop(
                columns=max(
                    indicators, key=lambda value: (-indicators[value].sum(), value)
                )
            )
        )
    vectors = pd.DataFrame(np.hstack(columns).astype(float))
    return devices, (
        (vectors - vectors.min()) / (vectors.max() - vectors.min())
    ).fillna(0.5)
