"""Tests that samples have the expected size and are independent of input order and partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crowdlens.operators import sampling
from tests.support import assert_rows_equal, is_plausible_draw

ROW_COUNT = 9_000


@pytest.fixture
def rows(spark):
    """Return rows where one third are duplicates with a null name and 5% of the rest have a positive label."""
    return spark.range(ROW_COUNT).selectExpr(
        "if(id < 3000, null, id) AS name", "int(id >= 3000 AND id % 20 = 0) AS label"
    )


def test_unique_row_key_preserves_duplicates_with_distinct_keys(rows):
    keyed_df = sampling.with_unique_row_key(rows, copies_per_task=700)
    assert_rows_equal(keyed_df.drop(sampling.ROW_KEY), rows.collect())
    assert keyed_df.select(sampling.ROW_KEY).distinct().count() == ROW_COUNT


def test_split_depends_on_seed_but_not_order_or_partitioning(rows):
    def with_split(df, seed, **options):
        return sampling.with_unique_row_key(df, **options).withColumn(
            "split", sampling.assign_split(0.7, seed)
        )

    baseline = with_split(rows, 11).collect()
    assert_rows_equal(
        with_split(rows.orderBy(F.rand(1)).repartition(3), 11, copies_per_task=100),
        baseline,
    )
    assert Counter(with_split(rows, 12).collect()) != Counter(baseline)
    assert is_plausible_draw(
        sum(row.split == "train" for row in baseline), ROW_COUNT, 0.7
    )


def test_content_key_assigns_duplicates_to_same_split(rows):
    duplicates_df = sampling.with_content_key(rows).filter("name IS NULL")
    assert duplicates_df.select(sampling.assign_split(0.5)).distinct().count() == 1


def test_bernoulli_masks_with_different_salts_are_independent(rows):
    overlap_df = sampling.with_unique_row_key(rows).filter(
        sampling.bernoulli_mask(0.5, "a") & sampling.bernoulli_mask(0.5, "b")
    )
    assert is_plausible_draw(overlap_df.count(), ROW_COUNT, 0.25)


@pytest.mark.parametrize(
    ("per_positive", "rate"), [(3, 900 / 8_700), (200, 1.0), (0, 0.0)]
)
def test_downsampling_keeps_all_positives(rows, per_positive, rate):
    sample_df = sampling.downsample_negatives(
        sampling.with_unique_row_key(rows), "label", per_positive
    )
    label_counts = Counter(row.label for row in sample_df.collect())
    assert label_counts[1] == 300
    assert is_plausible_draw(label_counts[0], 8_700, rate)


def test_negative_rate_handles_single_class(rows):
    assert sampling.negative_rate(rows.filter("label = 1"), "label", 20) == 1.0
    assert sampling.negative_rate(rows.filter("label = 0"), "label", 20) == 0.0


def test_stratified_sample_applies_per_stratum_rates(spark):
    keyed_df = sampling.with_unique_row_key(
        spark.range(8_000).selectExpr("id % 2 AS a", "nullif(id % 4 DIV 2, 1) AS b")
    )
    sample_df = keyed_df.filter(
        sampling.stratified_sample_mask(["a", "b"], {(1, 0): 1.0, (0, 0): 0.1})
    )
    stratum_counts = Counter((row.a, row.b) for row in sample_df.collect())
    assert set(stratum_counts) == {(1, 0), (0, 0)}
    assert stratum_counts[1, 0] == 2_000
    assert is_plausible_draw(stratum_counts[0, 0], 2_000, 0.1)
