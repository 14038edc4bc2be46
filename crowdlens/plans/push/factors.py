"""Device and push latent factors from implicit-feedback matrix factorization of one day's clicks."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.functions.values import typed_literal, is_finite
from crowdlens.operators.evaluation import ranking_metrics, rmse
from crowdlens.operators.factorization import Factors, ImplicitFactorization
from crowdlens.sources import files
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

SETTINGS = ImplicitFactorization(rank=10, alpha=0.1, regularisation=0.01, iterations=20)
MODEL = "push_factors"
SIDES = ("device", "push")

_ID_COLUMNS = {"user": "hdid", "item": "doc_id"}

# Written last as a commit marker, so an interrupted rerun never leaves factors that appear complete
# alongside another run's indexes.
_SETTINGS_FILE = "_settings.json"


def read_daily_feedback(
    workspace: Workspace, day: str, last_day: str | None = None
) -> DataFrame:
    """Return the maximum finite ``score`` per device (``user``) and push (``item``) for a day or date range."""
    clicks = workspace.period("push_click", day, last_day).filter(is_finite("score"))
    interactions = clicks.selectExpr(
        "hdid AS `user`", "doc_id AS item", "score"
    ).dropna()
    return interactions.groupBy("user", "item").agg(F.max("score").alias("score"))


def fit_factors(workspace: Workspace, run_day: str) -> Factors:
    """Fit the day's factors and save them with the device and push id indexes under the run day."""
    day = format_iso_day(run_day)
    factors = SETTINGS.fit(materialize(read_daily_feedback(workspace, day)))
    path = workspace.model_path(MODEL, day)
    _union_factors(factors).select("side", "entity_index", "factors").write.parquet(
        path, mode="overwrite"
    )
    for side, entities in zip(SIDES, (factors.users, factors.items), strict=True):
        workspace.table(f"factor_{side}_index").replace(entities.drop("factors"), day)
    files.write_text(
        workspace.spark, f"{path}/{_SETTINGS_FILE}", json.dumps(asdict(SETTINGS))
    )
    return factors


def load_factors(workspace: Workspace, run_day: str) -> Factors:
    """Load a day's saved factors; raise an error if the model or an index is missing."""
    day = format_iso_day(run_day)
    path = workspace.model_path(MODEL, day)
    if not files.exists(workspace.spark, f"{path}/{_SETTINGS_FILE}"):
        raise FileNotFoundError(
            f"No factor model at {path}; run the factor training for that day first"
        )
    settings = json.loads(files.read_text(workspace.spark, f"{path}/{_SETTINGS_FILE}"))
    saved_factors = workspace.spark.read.parquet(path)

    def load_entity_factors(side: str) -> DataFrame:
        index = workspace.table(f"factor_{side}_index").partition(day)
        return index.join(
            saved_factors.filter(F.col("side") == side), "entity_index"
        ).drop("dt", "side")

    return Factors(*map(load_entity_factors, SIDES), settings["rank"])


def train_factors(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit and save a day's device and push factors, and report the training RMSE."""
    factors = fit_factors(workspace, run_day)
    training_rmse = rmse(
        factors.predict(read_daily_feedback(workspace, run_day)), "score", "prediction"
    )
    workspace.report(f"{MODEL}_quality", format_iso_day(run_day), training_rmse)
    return _union_factors(factors)


def score_grid(workspace: Workspace, run_day: str) -> DataFrame:
    """Predict preferences for all of a day's device-push pairs, including the observed score where available."""
    predictions = load_factors(workspace, run_day).predict_grid(
        read_daily_feedback(workspace, run_day)
    )
    return predictions.withColumnsRenamed(_ID_COLUMNS)


def recommend_pushes(workspace: Workspace, run_day: str, count: int = 10) -> DataFrame:
    """Return each device's top ``count`` pushes by predicted preference, including those already clicked."""
    return (
        load_factors(workspace, run_day)
        .recommend(count)
        .withColumnsRenamed(_ID_COLUMNS)
    )


def backtest_recommendations(
    workspace: Workspace, first_day: str, last_day: str, run_day: str, count: int = 10
) -> DataFrame:
    """Train on a date range and evaluate recommendations on the run day's clicks against a popularity baseline.

    Returns one row per known device with positive feedback on the run day, and reports mean precision, recall
    and NDCG for both the model and the baseline.
    """
    factors = SETTINGS.fit(
        materialize(read_daily_feedback(workspace, first_day, last_day))
    )
    positives = read_daily_feedback(workspace, run_day).filter("score > 0")
    ground_truth = materialize(
        positives.groupBy("user").agg(F.collect_list("item").alias("truth"))
    )
    eval_users = factors.users.join(
        ground_truth, F.col("entity_id") == F.col("user"), "left_semi"
    )
    ranked_items = F.sort_array(F.collect_list(F.struct("place", "item")))["item"]
    recommendations = (
        replace(factors, users=eval_users)
        .recommend(count)
        .groupBy("user")
        .agg(ranked_items.alias("docs"))
    )
    popular_items = [
        row.entity_id
        for row in factors.items.orderBy(F.desc("pair_cnt"), "entity_id").take(count)
    ]
    model_metrics = ranking_metrics(F.col("docs"), F.col("truth"), count)
    baseline_metrics = ranking_metrics(
        typed_literal(popular_items, "array<string>"), F.col("truth"), count
    )
    device_metrics = recommendations.join(ground_truth, "user").select(
        "user",
        F.size("truth").cast("bigint"),
        "docs",
        *model_metrics,
        *baseline_metrics,
    )
    device_metrics = materialize(
        device_metrics.toDF(
            "hdid",
            "truth_cnt",
            "docs",
            "hit_cnt",
            "ndcg",
            "popular_hit_cnt",
            "popular_ndcg",
        )
    )
    unpivot_expr = "stack(2, 'factors', hit_cnt, ndcg, 'popular', popular_hit_cnt, popular_ndcg) AS (list, hits, ndcg)"
    unpivoted = device_metrics.selectExpr("truth_cnt", unpivot_expr)
    metric_exprs = {
        "precision": F.col("hits") / count,
        "recall": F.col("hits") / F.col("truth_cnt"),
        "ndcg": F.col("ndcg"),
    }
    mean_metrics = unpivoted.groupBy("list").agg(
        *[F.avg(expr).alias(name) for name, expr in metric_exprs.items()]
    )
    workspace.report(f"{MODEL}_backtest", format_iso_day(run_day), mean_metrics)
    return device_metrics


def _union_factors(factors: Factors) -> DataFrame:
    device_factors, push_factors = (
        entities.select(
            F.lit(side).alias("side"),
            "entity_id",
            "entity_index",
            "pair_cnt",
            "factors",
        )
        for side, entities in zip(SIDES, (factors.users, factors.items), strict=True)
    )
    return device_factors.union(push_factors)
