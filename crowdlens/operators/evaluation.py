"""Evaluation metrics for binary labels. Each is an aggregation, so it scales to any number of rows and groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal, is_finite
from crowdlens.sources.scratch import materialize
from crowdlens.sources.tables import create_small_dataframe

DECISION_THRESHOLD = 0.5

_BINS_PER_LOG_UNIT = 512


def class_counts(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count positive, negative and unlabelled rows, and compute the positive-to-negative ``ratio``."""
    positives, negatives = _label_counts(label_col)
    counts = df.groupBy(*by).agg(positives, negatives, F.count("*").alias("row_cnt"))
    return counts.selectExpr(
        *by,
        "positive_cnt",
        "negative_cnt",
        "row_cnt - positive_cnt - negative_cnt AS unlabelled_cnt",
        "try_divide(positive_cnt, negative_cnt) AS ratio",
    )


def confusion_metrics(
    df: DataFrame, label_col: str, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion matrix counts, accuracy, precision and recall for the boolean column ``predicted``."""
    return _with_rates(
        df.groupBy(*by).agg(*_confusion_counts(label_col, predicted)), by
    )


def confusion_at_thresholds(
    df: DataFrame, label_col: str, score_col: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return ``confusion_metrics`` at each inclusive score threshold ``threshold_pct``, in a single pass."""
    threshold_counts = [
        F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            *_confusion_counts(label_col, F.col(score_col) >= threshold_pct / 100),
        )
        for threshold_pct in threshold_pcts
    ]
    return _with_rates(
        df.agg(F.array(*threshold_counts).alias("cuts")).select(F.inline("cuts")),
        ["threshold_pct"],
    )


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact area under the ROC curve, counting ties as 0.5, or null if either class is missing."""
    return _auc_from_histogram(
        df.groupBy(*by, F.col(score_col).alias("score")).agg(*_label_counts(label_col)),
        by,
    )


def feature_aucs(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the univariate AUC of each numeric ``feature``, accurate to within ``tolerance``.

    A single pass counts the finite values in narrow logarithmic bins, which keeps the shuffle small. Only pairs
    within the same bin can be misordered, so the bin counts give an error bound. Features whose bound exceeds
    ``tolerance`` are recomputed exactly.
    """
    casts_sql = ", ".join(f"double(`{name}`)" for name in feature_cols)
    values = df.selectExpr(
        label_col, f"posexplode(array({casts_sql})) AS (slot, score)"
    )
    values = values.filter(is_finite("score"))
    magnitude = F.floor(F.log(F.abs("score")) * _BINS_PER_LOG_UNIT)
    bins = materialize(
        values.groupBy(
            "slot", (F.col("score") > 0).alias("sign"), magnitude.alias("magnitude")
        )
        .agg(
            *_label_counts(label_col),
            F.min("score").alias("score"),
            F.max("score").alias("highest"),
        )
        .drop("sign", "magnitude")
    )
    max_error = F.expr(
        "try_divide(sum(if(score < highest, double(positive_cnt) * negative_cnt, 0)) / 2,"
        " double(sum(positive_cnt)) * sum(negative_cnt))"
    )
    error_bounds = bins.groupBy("slot").agg(max_error.alias("error"))
    histogram = bins.drop("highest")
    if slots_to_recompute := [
        row.slot for row in error_bounds.filter(F.col("error") > tolerance).collect()
    ]:
        exact_histogram = (
            values.filter(F.col("slot").isin(slots_to_recompute))
            .groupBy("slot", "score")
            .agg(*_label_counts(label_col))
        )
        histogram = histogram.filter(
            ~F.col("slot").isin(slots_to_recompute)
        ).unionByName(exact_histogram)
    aucs = _auc_from_histogram(histogram, ["slot"])
    aucs = aucs.withColumn(
        "feature", typed_literal(list(feature_cols), "array<string>")[F.col("slot")]
    ).drop("slot")
    feature_names = create_small_dataframe(
        df.sparkSession, [(name,) for name in feature_cols], "feature string"
    )
    return feature_names.join(aucs, "feature", "left").fillna(
        0, ["positive_cnt", "negative_cnt"]
    )


def rmse(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_cnt`` and the root mean squared error."""
    error = F.col(prediction_col).cast("double") - F.col(label_col)
    return df.groupBy(*by).agg(
        F.count("*").alias("row_cnt"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def ranking_metrics(
    ranked_items: Column, relevant_items: Column, k: int
) -> tuple[Column, Column]:
    """Return the hit count and NDCG@k of ``ranked_items`` against ``relevant_items``, which must be non-empty."""

    def compute_dcg(ranks: Column) -> Column:
        return F.aggregate(
            ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )

    hit_ranks = F.array_compact(
        F.transform(
            ranked_items,
            lambda item, index: F.when(
                F.array_contains(relevant_items, item), index + 1
            ),
        )
    )
    return F.size(hit_ranks).cast("bigint"), compute_dcg(hit_ranks) / compute_dcg(
        F.sequence(F.lit(1), F.least(F.size(relevant_items), F.lit(k)))
    )


def evaluate_classifier(scored: DataFrame, label_col: str) -> DataFrame:
    """Return class counts, confusion metrics and AUC for each ``split``, in a single pass.

    Each input row must have a ``probability`` and is counted ``weight`` times.
    """
    histogram = scored.groupBy("split", F.col("probability").alias("score")).agg(
        F.expr(f"sum(if({label_col} = 1, weight, 0)) AS positive_cnt"),
        F.expr(f"sum(if({label_col} = 0, weight, 0)) AS negative_cnt"),
    )
    confusion_df = (
        histogram.withColumn("flagged", F.col("score") > DECISION_THRESHOLD)
        .groupBy("split")
        .agg(
            F.expr("sum(if(flagged, positive_cnt, 0)) AS tp"),
            F.expr("sum(if(flagged, negative_cnt, 0)) AS fp"),
            F.expr("sum(if(flagged, 0, negative_cnt)) AS tn"),
            F.expr("sum(if(flagged, 0, positive_cnt)) AS fn"),
        )
    )
    return _with_rates(confusion_df, ["split"]).join(
        _auc_from_histogram(histogram, ["split"]), "split", "full"
    )


def _label_counts(label_col: str) -> list[Column]:
    return [
        F.count_if(F.col(label_col) == 1).alias("positive_cnt"),
        F.count_if(F.col(label_col) == 0).alias("negative_cnt"),
    ]


def _confusion_counts(label_col: str, predicted: Column) -> list[Column]:
    is_positive = F.col(label_col) == 1
    is_negative = F.col(label_col) == 0
    return [
        F.count_if(is_positive & predicted).alias("tp"),
        F.count_if(is_negative & predicted).alias("fp"),
        F.count_if(is_negative & ~predicted).alias("tn"),
        F.count_if(is_positive & ~predicted).alias("fn"),
    ]


def _with_rates(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return confusion_df.selectExpr(
        *by,
        "tp + fp + tn + fn AS predict_cnt",
        "tp + fn AS real_cnt",
        "tp + fp AS predict_real_cnt",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "tp",
        "fp",
        "tn",
        "fn",
    )


def _auc_from_histogram(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC by counting the negatives below each positive, first within range partitions, then across them.

    A task therefore processes one partition of a group's scores, or one row per partition, but never the whole group.
    """
    positives = F.col("positive_cnt").cast("double")
    negatives = F.col("negative_cnt")
    totals = [
        F.sum(name).alias(name) for name in ("positive_cnt", "negative_cnt", "wins")
    ]

    def count_negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
        cumulative_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(negatives).over(cumulative_window) - negatives

    partition_totals = (
        histogram.repartitionByRange(*by, "score")
        .withColumn("slice", F.spark_partition_id())
        .withColumn(
            "wins",
            positives
            * (count_negatives_below([*by, "slice"], "score") + negatives / 2),
        )
        .groupBy(*by, "slice")
        .agg(*totals)
    )
    return (
        partition_totals.withColumn(
            "wins", F.col("wins") + positives * count_negatives_below(by, "slice")
        )
        .groupBy(*by)
        .agg(*totals)
        .select(
            *by,
            "positive_cnt",
            "negative_cnt",
            F.try_divide("wins", positives * negatives).alias("auc"),
        )
    )
