"""End-to-end tests for the churn and reactivation jobs, from training to published scores."""

from pathlib import Path

import numpy as np
import pytest

from crowdlens.plans.devices import activity, churn, reactivation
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

CHURN_DAY = "20210529"
REACTIVATION_DAY = "20210603"
SCORING_DAY = "20210714"


def read_valid_snapshots(workspace, condition):
    return read_source_as_pandas(workspace, "device_day", condition, churn.NUMERICS)


@pytest.fixture(scope="module")
def churn_run(generated):
    workspace = generated("sf0.1")
    return workspace, churn.train_churn_model(workspace, CHURN_DAY)


@pytest.fixture(scope="module")
def reactivation_run(generated):
    workspace = generated("sf0.1")
    return workspace, reactivation.train_reactivation_model(workspace, REACTIVATION_DAY)


def test_churn_model_meets_auc_threshold_on_next_month_holdout(churn_run):
    workspace, published = churn_run
    expected = read_valid_snapshots(
        workspace, "dt = '2021-06-28' AND churn_label IN (0, 1)"
    )
    assert_rows_equal(
        published.select("hdid", "label", "dt"),
        to_records(expected, "hdid", "churn_label", "dt"),
    )
    scores = collect_validated_scores(published)
    reported_auc = read_auc_by_split(workspace, "churn")
    assert (
        0.6
        < reported_auc["holdout"]
        == pytest.approx(compute_pairwise_auc(scores.label, scores.probability))
    )
    assert workspace.reports("churn_importances").read().count() == 50


def test_churn_scoring_uses_model_trained_46_days_earlier(churn_run):
    workspace, _ = churn_run
    scores = collect_validated_scores(churn.score_churn(workspace, SCORING_DAY))
    snapshots = read_valid_snapshots(workspace, "dt = '2021-07-14'")
    assert (len(scores), set(scores.model_dt)) == (len(snapshots), {"2021-05-29"})
    joined = scores.dropna().merge(snapshots, on="hdid")
    assert joined.probability.corr(joined.active_days_d30) < 0
    with pytest.raises(FileNotFoundError, match="2021-05-13"):
        churn.score_churn(workspace, "20210628")


def test_backfill_skips_complete_partitions_and_rewrites_incomplete_ones(churn_run):
    workspace, _ = churn_run
    first_run = churn.backfill_churn_scores(
        workspace, "20210530", "20210531", CHURN_DAY
    ).collect()
    table_dir = Path(
        workspace.table(f"churn_backfill_score_{CHURN_DAY}").path.removeprefix("file:")
    )
    committed_files, uncommitted_files = (
        set((table_dir / f"dt=2021-05-{day}").glob("*.parquet")) for day in (30, 31)
    )
    (table_dir / "dt=2021-05-31" / "_SUCCESS").unlink()

    result = churn.backfill_churn_scores(workspace, "20210530", "20210603", CHURN_DAY)
    assert all(file.exists() for file in committed_files) and not any(
        file.exists() for file in uncommitted_files
    )
    assert_rows_equal(result.where("dt <= '2021-05-31'"), first_run)
    expected = read_valid_snapshots(
        workspace, "dt BETWEEN '2021-05-30' AND '2021-06-03'"
    )
    assert_rows_equal(result.select("hdid", "dt"), to_records(expected, "hdid", "dt"))


def test_two_stage_sampling_downsamples_negatives_within_half_sample(generated):
    snapshots = churn.sample_snapshots(generated("sf0.1"), CHURN_DAY).toPandas()
    half_sample = snapshots[snapshots.in_half]
    positives = half_sample[half_sample.churn_label == 1]
    negatives = half_sample[half_sample.churn_label == 0]
    assert is_plausible_draw(len(half_sample), len(snapshots), 0.5)
    assert positives.kept.all() and half_sample.kept.sum() == snapshots.kept.sum()
    assert is_plausible_draw(
        negatives.kept.sum(), len(negatives), 0.8 * len(positives) / len(negatives)
    )


def test_counter_pca_retains_top_50_components(generated):
    workspace = generated()
    training_filter = "dt IN ('2021-05-21', '2021-05-23', '2021-05-27', '2021-05-29')"
    counters = read_valid_snapshots(workspace, training_filter).iloc[:, 20:]
    variances = np.linalg.eigvalsh(counters.cov())[::-1][:50]
    components = np.array(
        [
            row.components
            for row in churn.project_counters(workspace, CHURN_DAY).collect()
        ]
    )
    assert np.allclose(
        np.cov(components.T), np.diag(variances), atol=1e-9 * variances[0]
    )


def test_reactivation_model_meets_auc_threshold_on_holdout(reactivation_run):
    workspace, holdout = reactivation_run
    scores = collect_validated_scores(holdout)
    assert compute_pairwise_auc(scores.return_label, scores.probability) > 0.65
    assert set(read_auc_by_split(workspace, "reactivation")) == {"train", "holdout"}
    assert workspace.reports("reactivation_sample").read().count() == 4


def test_uplift_equals_difference_between_published_scenarios(reactivation_run):
    workspace, _ = reactivation_run
    ranking = (
        reactivation.rank_by_uplift(workspace, SCORING_DAY, REACTIVATION_DAY)
        .toPandas()
        .set_index("hdid")
    )
    scenarios = collect_validated_scores(
        workspace.table("reactivation_score", ("dt", "dtype")).read()
    )
    mean_probs = scenarios.pivot_table("probability", "hdid", "dtype")
    assert np.allclose(ranking.uplift.sort_index(), mean_probs["1"] - mean_probs["0"])
    sorted_ranking = ranking.sort_values(["uplift", "hdid"], ascending=[False, True])
    assert sorted_ranking.place.tolist() == [*range(1, len(mean_probs) + 1)]
    joined = scenarios.dropna().merge(
        read_source_as_pandas(workspace, "device_day", "dt = '2021-07-14'"), on="hdid"
    )
    assert joined.probability.corr(joined.push_click_cnt_d30) > 0


def test_exposure_strata_are_sampled_at_configured_rates(generated):
    snapshots = reactivation.sample_by_exposure(
        generated("sf0.1"), "20210513", "20210601"
    ).toPandas()
    for stratum, sample_mask in snapshots.groupby(["is_exposure", "return_label"]).kept:
        assert is_plausible_draw(
            sample_mask.sum(), len(sample_mask), reactivation.SAMPLING_RATES[stratum]
        )


def test_event_vectors_count_every_token(spark, odd_tables):
    workspace = Workspace.temporary(spark, str(odd_tables))
    device_lists = read_source_as_pandas(
        workspace, "device_list", "dt BETWEEN '2021-05-13' AND '2021-06-01'"
    )
    vectors = activity.weigh_events(workspace, "20210513", "20210601").toPandas()
    for spec in activity.EVENT_LISTS:
        list_vectors = vectors[vectors.list_name == spec.column]
        counts = np.stack(list_vectors.tf)
        assert (
            counts.shape == (len(device_lists), spec.buckets)
            and (counts.sum(axis=1) == list_vectors.token_cnt).all()
        )
        assert sorted(list_vectors.token_cnt) == sorted(
            device_lists[spec.column].fillna("").str.count("[^|]+")
        )
        assert np.allclose(
            np.stack(list_vectors.tfidf),
            counts * np.log((len(list_vectors) + 1) / ((counts > 0).sum(axis=0) + 1)),
        )
