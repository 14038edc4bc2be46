"""Push notification jobs and analyses for the May 2021 campaign.

Each scoring query first runs the training job it depends on, then loads the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.values import is_binary, is_finite
from crowdlens.operators.categories import build_frequency_index
from crowdlens.operators.evaluation import feature_aucs, rmse, roc_auc
from crowdlens.operators.rows import repartition_if_small
from crowdlens.plans.push import clicks, factors, histories, offers, retention
from crowdlens.sources.workspace import Workspace

RUN_DAY = "20210528"
RETENTION_RUN_DAY = "20210520"


def auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ROC AUC of a push's 7-day CTR as a click predictor."""
    offers_df = _read_labelled_offers(spark, data_dir).filter(is_finite("wilson_ctr_7"))
    return roc_auc(offers_df, "label", "wilson_ctr_7", by=["dt"])


def feature_auc_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's AUC to within 0.005, as a baseline for the click model."""
    return feature_aucs(
        _read_labelled_offers(spark, data_dir),
        "label",
        offers.NUMERICS,
        tolerance=0.005,
    )


def ctr_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE between the 30-day CTR and the click label for each push."""
    offers_df = _read_labelled_offers(spark, data_dir).filter(
        is_finite("wilson_ctr_30")
    )
    return rmse(
        offers_df.dropna(subset="doc_id"), "label", "wilson_ctr_30", by=["doc_id"]
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical values in the training set and map the holdout set onto that index."""
    return build_frequency_index(
        *_read_training_and_holdout(spark, data_dir), offers.CATEGORIES
    )


def one_hot_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout offers as feature vectors, using an encoder fitted on the training set."""
    training_df, holdout_df = _read_training_and_holdout(spark, data_dir)
    features_df = offers.FEATURES.fit(training_df).with_array(
        repartition_if_small(offers.filter_scorable(holdout_df)), "features"
    )
    return features_df.select("hdid", "doc_id", "features")


def negative_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the training offers retained by downsampling to 20 negatives per click."""
    return clicks.sample_offers(Workspace.temporary(spark, data_dir), RUN_DAY)


def push_ctr_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model and return its holdout scores."""
    return clicks.train_click_model(Workspace.temporary(spark, data_dir), RUN_DAY)


def push_ctr_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the click scores for the run day."""
    workspace = Workspace.temporary(spark, data_dir)
    clicks.fit_click_model(workspace, RUN_DAY)
    return clicks.score_clicks(workspace, RUN_DAY)


def best_push_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsent candidate with the highest click probability for each device."""
    workspace = Workspace.temporary(spark, data_dir)
    clicks.fit_click_model(workspace, RUN_DAY)
    return clicks.choose_best_pushes(workspace, RUN_DAY)


def push_retention_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the retention model and return its holdout scores."""
    return retention.train_retention_model(
        Workspace.temporary(spark, data_dir), RETENTION_RUN_DAY
    )


def push_factor_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and return the device and push latent factors for the run day."""
    return factors.train_factors(Workspace.temporary(spark, data_dir), RUN_DAY)


def push_factor_grid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a preference score for every device-push pair on the run day."""
    return factors.score_grid(_workspace_with_factors(spark, data_dir), RUN_DAY)


def push_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recommended pushes for each device."""
    return factors.recommend_pushes(
        _workspace_with_factors(spark, data_dir), RUN_DAY, count=10
    )


def push_recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest top-10 recommendations from the prior 13 days and a top-10 popularity baseline on the run day."""
    return factors.backtest_recommendations(
        Workspace.temporary(spark, data_dir), "20210515", "20210527", RUN_DAY
    )


def push_ctr_vector_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model with latent factor features and return its holdout scores."""
    return clicks.train_vector_model(_workspace_with_factors(spark, data_dir), RUN_DAY)


def push_ctr_vector_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the run day's scores from the click model with latent factor features."""
    workspace = _workspace_with_factors(spark, data_dir)
    clicks.fit_vector_model(workspace, RUN_DAY)
    return clicks.score_clicks_with_vectors(workspace, RUN_DAY)


def click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered sequence of clicked pushes for each device."""
    return histories.click_histories(Workspace.temporary(spark, data_dir))


def push_embedding_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each push from the click histories."""
    return histories.train_push_embeddings(Workspace.temporary(spark, data_dir))


def similar_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push's two nearest neighbours in embedding space."""
    workspace = Workspace.temporary(spark, data_dir)
    histories.train_push_embeddings(workspace)
    return histories.nearest_pushes(workspace, count=2)


def _read_labelled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Workspace.temporary(spark, data_dir)
        .source(offers.SOURCE)
        .filter(is_binary("label"))
    )


def _read_training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace.temporary(spark, data_dir)
    training_df = offers.read_offers(workspace, RUN_DAY, clicks.TRAINING_OFFSETS)
    return training_df, offers.read_offers(workspace, RUN_DAY, clicks.HOLDOUT_OFFSETS)


def _workspace_with_factors(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.temporary(spark, data_dir)
    factors.fit_factors(workspace, RUN_DAY)
    return workspace
