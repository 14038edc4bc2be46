"""Per-column distribution drift between two datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import is_finite
from crowdlens.operators.joins import with_group_aggregates
from crowdlens.operators.ordering import with_prefix_sum
from crowdlens.sources.scratch import materialize
from crowdlens.sources.tables import create_small_dataframe

_DATASETS = ("base", "current")


def population_stability(
    base_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_quantiles: int = 10,
) -> DataFrame:
    """Return each ``feature``'s missing counts per dataset, ``bin_cnt`` and population stability index ``psi``.

    Numeric columns are binned at the exact quantiles of ``base_df``, and categorical columns by value. Null and
    non-finite values share a separate bin. Add-one smoothing applies to both counts of every bin in either dataset.
    """
    columns = [*numeric_cols, *categorical_cols]
    combined = base_df.select(*columns, F.lit(True).alias("in_base")).union(
        current_df.select(*columns, F.lit(False))
    )
    bin_dfs = _bin_numerics(combined, numeric_cols, num_quantiles), _bin_categories(
        combined, categorical_cols, len(numeric_cols)
    )
    bins = materialize(bin_dfs[0].unionByName(bin_dfs[1]))
    bins_with_totals = with_group_aggregates(
        bins,
        "slot",
        *[(F.sum(name) + F.count("*")).alias(f"{name}_total") for name in _DATASETS],
    )
    base_fraction, current_fraction = (
        (F.col(name) + 1) / F.col(f"{name}_total") for name in _DATASETS
    )
    metrics = bins_with_totals.groupBy("slot").agg(
        *[
            F.sum(F.when(F.col("is_missing"), F.col(name))).alias(f"{name}_missing_cnt")
            for name in _DATASETS
        ],
        F.count("*").alias("bin_cnt"),
        F.sum(
            (current_fraction - base_fraction) * F.log(current_fraction / base_fraction)
        ).alias("psi"),
    )
    feature_names = create_small_dataframe(
        base_df.sparkSession, enumerate(columns), "slot int, feature string"
    )
    return feature_names.join(metrics, "slot", "left").drop("slot").fillna(0)


def _bin_numerics(
    df: DataFrame, numeric_cols: Sequence[str], num_quantiles: int
) -> DataFrame:
    """Bin each value by the count of smaller base values, which avoids computing quantile boundaries."""
    values = _unpivot_values(df, numeric_cols, "double").withColumn(
        "value", F.when(is_finite("value"), F.col("value"))
    )
    counts = materialize(values.groupBy("slot", "value").agg(*_dataset_counts()))
    ranked = with_prefix_sum(
        counts.filter("value IS NOT NULL"), "slot", "value", "base"
    )
    quantile = F.least(
        F.expr(f"{num_quantiles} * total_before DIV greatest(group_total, 1)"),
        F.lit(num_quantiles - 1),
    )
    binned = ranked.groupBy("slot", quantile).agg(
        *[F.sum(name).alias(name) for name in _DATASETS]
    )
    missing = counts.filter("value IS NULL").select(
        "slot", *_DATASETS, F.lit(True).alias("is_missing")
    )
    return missing.union(binned.select("slot", *_DATASETS, F.lit(False)))


def _bin_categories(
    df: DataFrame, categorical_cols: Sequence[str], slot_offset: int
) -> DataFrame:
    counts = (
        _unpivot_values(df, categorical_cols, "string")
        .groupBy("slot", "value")
        .agg(*_dataset_counts())
    )
    return counts.select(
        (F.col("slot") + slot_offset).alias("slot"),
        *_DATASETS,
        F.isnull("value").alias("is_missing"),
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    value_array = F.array(*[F.col(name).cast(data_type) for name in columns]).cast(
        f"array<{data_type}>"
    )
    return df.select("in_base", F.posexplode(value_array).alias("slot", "value"))


def _dataset_counts() -> list[Column]:
    return [
        F.count_if("in_base").alias("base"),
        F.count_if(~F.col("in_base")).alias("current"),
    ]
