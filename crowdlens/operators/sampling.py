"""Deterministic sampling and train/test splits that depend only on row content and a seed.

``DataFrame.sample`` depends on row position, so its result changes with the file layout and can change when a
task is retried. Here each row gets a ``row_key`` from its content, and every sampling decision hashes that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.session import get_shuffle_partition_count

ROW_KEY = "row_key"
DEFAULT_SEED = 11


def with_content_key(df: DataFrame) -> DataFrame:
    """Add a content hash as ``row_key``, so duplicate rows are sampled together. Requires no shuffle."""
    return df.withColumn(ROW_KEY, F.xxhash64("*"))


def with_unique_row_key(df: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Add a ``row_key`` that differs even between duplicate rows, so each is sampled independently.

    Duplicates are counted and then exploded again with a copy number. Heavily duplicated rows are
    exploded in batches across multiple tasks to avoid skew.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    is_hot = F.col("copies") > copies_per_task
    batch_starts = F.sequence(F.lit(1), F.col("copies"), F.lit(copies_per_task))
    hot_batches = row_counts.filter(is_hot).withColumn(
        "run_start", F.explode(batch_starts)
    )
    batches = (
        row_counts.filter(~is_hot)
        .withColumn("run_start", F.lit(1))
        .unionByName(
            hot_batches.repartition(get_shuffle_partition_count(df.sparkSession))
        )
    )
    copy_numbers = F.sequence(
        "run_start", F.least("copies", F.col("run_start") + (copies_per_task - 1))
    )
    return with_content_key(
        batches.withColumn("copy", F.explode(copy_numbers)).drop("copies", "run_start")
    ).drop("copy")


def bernoulli_mask(rate: float | Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a mask that samples by ``row_key`` with probability ``rate``, independently for each ``salt``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), ROW_KEY), 11) / 2.0**53
        < rate
    )


def assign_split(train_fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row by ``row_key`` to ``train`` with probability ``train_fraction``, otherwise to ``test``."""
    return F.when(bernoulli_mask(train_fraction, "split", seed), "train").otherwise(
        "test"
    )


def negative_rate(
    df: DataFrame, label_col: str, negatives_per_positive: float
) -> float:
    """Return the negative sampling rate that yields the ratio ``negatives_per_positive``, capped at 1."""
    positives, negatives = df.agg(
        F.count_if(F.col(label_col) == 1), F.count_if(F.col(label_col) == 0)
    ).first()
    return (
        min(1.0, negatives_per_positive * positives / negatives) if negatives else 1.0
    )


def downsample_mask(label_col: str, rate: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a mask that keeps all positives and samples negatives by ``row_key`` with probability ``rate``."""
    return (F.col(label_col) == 1) | bernoulli_mask(rate, "negatives", seed)


def downsample_negatives(
    df: DataFrame,
    label_col: str,
    negatives_per_positive: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all positives and about ``negatives_per_positive`` negatives for each. Requires ``row_key``."""
    return df.filter(
        downsample_mask(
            label_col, negative_rate(df, label_col, negatives_per_positive), seed
        )
    )


def stratified_sample_mask(
    strata_cols: Sequence[str], rates: Mapping[tuple, float], seed: int = DEFAULT_SEED
) -> Column:
    """Return a mask that samples by ``row_key`` at each stratum's rate, excluding strata not in ``rates``."""
    rate = F.lit(0.0)
    for stratum, stratum_rate in rates.items():
        in_stratum = reduce(
            and_,
            [
                F.col(name) == value
                for name, value in zip(strata_cols, stratum, strict=True)
            ],
        )
        rate = F.when(in_stratum, stratum_rate).otherwise(rate)
    return bernoulli_mask(rate, "strata", seed)
