"""Pearson's chi-square test of many categorical features against many targets, in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.statistics import chi_square_p_value


def chi_square_screen(
    df: DataFrame, features: Mapping[str, Column], targets: Mapping[str, Column]
) -> DataFrame:
    """Return ``statistic``, ``dof`` and ``p_value`` for each ``target`` and ``feature``.

    Features and targets must be non-null, low-cardinality category codes. The most significant feature
    for each target is flagged as ``selected``.
    """
    outcomes = F.array(
        *[
            _name_value_struct(name, "target", value, "outcome")
            for name, value in targets.items()
        ]
    )
    codes = F.array(
        *[
            _name_value_struct(name, "feature", value, "code")
            for name, value in features.items()
        ]
    )
    contingency = (
        df.select(outcomes.alias("outcomes"), F.inline(codes))
        .select("feature", "code", F.inline("outcomes"))
        .groupBy("target", "feature", "code", "outcome")
        .agg(F.count("*").cast("double").alias("observed"))
    )

    def marginal_total(*keys: str) -> Column:
        return F.sum("observed").over(Window.partitionBy("target", "feature", *keys))

    contingency = contingency.withColumn("total", marginal_total())
    contingency = contingency.withColumn(
        "expected", marginal_total("code") * marginal_total("outcome") / F.col("total")
    )
    observed = F.col("observed")
    expected = F.col("expected")
    # Equivalent to summing (observed - expected)^2 / expected over all cells, including empty ones.
    statistic = F.greatest(
        F.sum(observed * (observed - expected) / expected), F.lit(0.0)
    )
    dof = (F.size(F.collect_set("code")) - 1) * (F.size(F.collect_set("outcome")) - 1)
    # Round off floating-point error so that features with identical contingency tables tie.
    results = contingency.groupBy("target", "feature").agg(
        F.round(statistic, 10).alias("statistic"), dof.alias("dof")
    )
    results = results.withColumn(
        "p_value", chi_square_p_value(F.col("statistic"), F.col("dof"))
    )
    rank_window = Window.partitionBy("target").orderBy(
        "p_value", F.desc("statistic"), "feature"
    )
    return results.withColumn("selected", F.row_number().over(rank_window) == 1)


def _name_value_struct(
    name: str, name_field: str, value: Column, value_field: str
) -> Column:
    return F.struct(F.lit(name).alias(name_field), value.alias(value_field))
