"""Scaling and dimensionality reduction for feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import PCA, MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.joins import with_group_aggregates
from crowdlens.sources.scratch import materialize


def with_principal_components(
    df: DataFrame, input_col: str, count: int, output_col: str
) -> DataFrame:
    """Project the uncentred ``input_col`` onto the top ``count`` principal components, as the array ``output_col``."""
    vectorized = df.withColumn("pca_input", array_to_vector(input_col))
    train_df = vectorized.select("pca_input")
    sample_size = len(train_df.take(2))
    if sample_size == 0:
        return df.withColumn(output_col, F.lit(None).cast("array<double>"))
    if sample_size == 1:
        # Sample covariance is undefined for one row. Duplicating it gives zero covariance, so any axes are valid.
        train_df = train_df.union(train_df)
    projected = (
        PCA(k=count, inputCol="pca_input", outputCol=output_col)
        .fit(train_df)
        .transform(vectorized)
    )
    return projected.withColumn(output_col, vector_to_array(output_col)).drop(
        "pca_input"
    )


def min_max_scale(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the MLlib vector ``output_col`` with each feature scaled to [0, 1]. Constant features become 0.5."""
    if df.isEmpty():
        return df.withColumn(output_col, F.col(input_col))
    return MinMaxScaler(inputCol=input_col, outputCol=output_col).fit(df).transform(df)


def compute_scaled_means(df: DataFrame, group_col: str, input_col: str) -> DataFrame:
    """Return ``row_cnt`` and ``mean_scaled`` for each group and vector ``position``.

    Each feature is min-max scaled over all rows, and constant features become 0.5. Scaling is linear, so
    one pass computes each group's mean, min and max, and only the aggregates are scaled.
    """
    # posexplode_outer avoids Spark's inferred non-empty filter, which would evaluate the vector twice.
    exploded = df.select(
        group_col, F.posexplode_outer(input_col).alias("position", "value")
    )
    group_stats = materialize(
        exploded.groupBy(group_col, "position").agg(
            F.count("*").alias("row_cnt"),
            F.avg("value").alias("mean"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    with_bounds = with_group_aggregates(
        group_stats,
        "position",
        F.min("least").alias("low"),
        F.max("most").alias("high"),
    )
    scaled_expr = "if(high > low, greatest(0, least(1, (mean - low) / (high - low))), 0.5d) AS mean_scaled"
    return with_bounds.selectExpr(group_col, "position", "row_cnt", scaled_expr)
