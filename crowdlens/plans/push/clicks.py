"""Push click-through rate (CTR) models, with and without push latent factors as features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.functions.values import is_binary
from crowdlens.operators.classifier import BoostedTrees, TrainingConfig
from crowdlens.operators.encoding import FeatureSpec
from crowdlens.operators.joins import join_dimension
from crowdlens.operators.rows import repartition_if_small
from crowdlens.operators.sampling import (
    DEFAULT_SEED,
    ROW_KEY,
    with_unique_row_key,
    negative_rate,
    downsample_mask,
)
from crowdlens.plans.push import factors
from crowdlens.plans.push.offers import (
    CATEGORIES,
    FEATURES,
    NUMERICS,
    SOURCE,
    filter_labelled,
    read_offers,
    filter_scorable,
)
from crowdlens.plans.training import Model, TrainingRun, report_downsampling
from crowdlens.sources.scratch import materialize
from crowdlens.sources.workspace import Workspace

# Day offsets from the run day: five weekly training snapshots, and one holdout snapshot between them.
TRAINING_OFFSETS = (0, -6, -13, -20, -27)
HOLDOUT_OFFSETS = (-10,)
NEGATIVES_PER_CLICK = 20

FACTOR_COLUMNS = tuple(f"push_factor_{i}" for i in range(factors.SETTINGS.rank))
_TREES = BoostedTrees(trees=20, depth=6)
CLICK_MODEL = Model(
    "push_ctr", TrainingConfig("label", FEATURES, _TREES, components=60)
)
VECTOR_MODEL = Model(
    "push_ctr_vector",
    TrainingConfig(
        "label",
        FeatureSpec(CATEGORIES, NUMERICS + FACTOR_COLUMNS),
        _TREES,
        components=70,
    ),
)


def sample_offers(
    workspace: Workspace, run_day: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag the labelled offers retained by negative downsampling as ``kept``, and report the counts."""
    offers = read_offers(workspace, run_day, TRAINING_OFFSETS)
    labelled = (
        offers.filter(is_binary("label"))
        .dropna(subset="title_length")
        .select("hdid", "doc_id", "dt", "label")
    )
    sampling_rate = negative_rate(labelled, "label", NEGATIVES_PER_CLICK)
    flagged = with_unique_row_key(labelled).withColumn(
        "kept", downsample_mask("label", sampling_rate, seed)
    )
    flagged = materialize(flagged.drop(ROW_KEY))
    report_downsampling(
        workspace, "push_ctr_sample", run_day, flagged, "label", sampling_rate
    )
    return flagged


def build_training_sample(workspace: Workspace, run_day: str) -> DataFrame:
    """Return the push id, label and features of all positives and the downsampled negatives.

    Duplicate rows are sampled independently.
    """
    offers = filter_labelled(read_offers(workspace, run_day, TRAINING_OFFSETS), "label")
    sampling_rate = negative_rate(offers, "label", NEGATIVES_PER_CLICK)
    keyed_offers = with_unique_row_key(
        offers.select("doc_id", "label", *FEATURES.columns)
    )
    return materialize(
        keyed_offers.filter(downsample_mask("label", sampling_rate)).drop(ROW_KEY)
    )


def fit_click_model(workspace: Workspace, run_day: str) -> TrainingRun:
    """Fit the click model and save it under the run day."""
    return CLICK_MODEL.fit(
        workspace, run_day, build_training_sample(workspace, run_day)
    )


def train_click_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit, save and evaluate the click model; return its scores on the holdout day."""
    run = fit_click_model(workspace, run_day)
    holdout_scores = materialize(
        run.classifier.score(
            _read_holdout(workspace, run_day), ["hdid", "doc_id", "label"]
        )
    )
    run.report_quality(holdout=holdout_scores)
    return holdout_scores


def score_clicks(
    workspace: Workspace,
    run_day: str,
    source: str = SOURCE,
    target: str = "push_ctr_score",
) -> DataFrame:
    """Score a day's offers with that day's saved click model and overwrite the day's partition of ``target``."""
    classifier = CLICK_MODEL.load(workspace, run_day)
    offers = repartition_if_small(
        filter_scorable(read_offers(workspace, run_day, source=source))
    )
    scores = classifier.score(offers, ["hdid", F.col("doc_id").alias("docid")])
    return workspace.table(target).replace(scores, format_iso_day(run_day))


def choose_best_pushes(workspace: Workspace, run_day: str) -> DataFrame:
    """Score each device's unsent candidates with the saved model and select the one most likely to be clicked."""
    unsent_offers = (
        read_offers(workspace, run_day)
        .filter(F.col("label").isNull())
        .dropna(subset=["hdid", "doc_id"])
    )
    scores = CLICK_MODEL.load(workspace, run_day).score(
        repartition_if_small(filter_scorable(unsent_offers)), ["hdid", "doc_id"]
    )
    return (
        scores.groupBy("hdid", "doc_id")
        .agg(F.max("probability").alias("probability"))
        .groupBy("hdid")
        .agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "probability"))).alias(
                "rated"
            )
        )
        .selectExpr(
            "hdid", "rated.doc_id AS candidates", "rated.probability AS probabilities"
        )
        .selectExpr(
            "*",
            "candidates[array_position(probabilities, array_max(probabilities)) - 1] AS best_doc_id",
        )
    )


def fit_vector_model(
    workspace: Workspace, run_day: str
) -> tuple[TrainingRun, DataFrame]:
    """Fit and save the click model enriched with the day's saved push factors; return the run and the factors."""
    vectors = _load_push_vectors(workspace, run_day)
    sample = _with_push_vectors(build_training_sample(workspace, run_day), vectors)
    return VECTOR_MODEL.fit(workspace, run_day, sample), vectors


def train_vector_model(workspace: Workspace, run_day: str) -> DataFrame:
    """Fit, save and evaluate the factor-enriched click model; return its scores on the holdout day."""
    run, vectors = fit_vector_model(workspace, run_day)
    offers = _with_push_vectors(_read_holdout(workspace, run_day), vectors)
    holdout_scores = materialize(
        run.classifier.score(offers, ["hdid", "doc_id", "label", "has_vector"])
    )
    run.report_quality(holdout=holdout_scores)
    return holdout_scores


def score_clicks_with_vectors(workspace: Workspace, run_day: str) -> DataFrame:
    """Score a day's offers with that day's saved factors and factor-enriched model, and publish the scores."""
    classifier = VECTOR_MODEL.load(workspace, run_day)
    offers = repartition_if_small(filter_scorable(read_offers(workspace, run_day)))
    offers = _with_push_vectors(offers, _load_push_vectors(workspace, run_day))
    scores = classifier.score(
        offers, ["hdid", F.col("doc_id").alias("docid"), "has_vector"]
    )
    return workspace.table("push_ctr_vector_score").replace(
        scores, format_iso_day(run_day)
    )


def _read_holdout(workspace: Workspace, run_day: str) -> DataFrame:
    return repartition_if_small(
        filter_labelled(read_offers(workspace, run_day, HOLDOUT_OFFSETS), "label")
    )


def _load_push_vectors(workspace: Workspace, run_day: str) -> DataFrame:
    push_factors = factors.load_factors(workspace, run_day).items
    return materialize(push_factors.selectExpr("entity_id AS doc_id", "factors"))


def _with_push_vectors(offers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the push factors as columns, defaulting to zero for pushes with no clicks that day."""
    factor_exprs = [
        f"coalesce(factors[{i}], 0f) AS {name}" for i, name in enumerate(FACTOR_COLUMNS)
    ]
    return join_dimension(offers, vectors, "doc_id", "left").selectExpr(
        "*", "factors IS NOT NULL AS has_vector", *factor_exprs
    )
