"""Skip-gram push embeddings: pushes clicked in sequence by the same devices get similar vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.vectors import l2_normalize
from crowdlens.operators.embeddings import SkipGram, export_vectors
from crowdlens.operators.similarity import top_products
from crowdlens.sources import files
from crowdlens.sources.workspace import Workspace

SETTINGS = SkipGram(width=5, window=5, epochs=10)
MODEL = "push_embeddings"


def click_histories(workspace: Workspace) -> DataFrame:
    """Return the clicked ``docs``, ordered by day and push id, for each device with at least two clicks.

    Clicks are deduplicated first, so history length is bounded by days times pushes, not by raw click volume.
    """
    clicks = (
        workspace.source("push_click")
        .select("hdid", "doc_id", "dt")
        .dropna()
        .distinct()
    )
    ordered_docs = F.sort_array(F.collect_list(F.struct("dt", "doc_id")))["doc_id"]
    histories = clicks.groupBy("hdid").agg(ordered_docs.alias("docs"))
    return histories.withColumn("doc_cnt", F.size("docs")).filter(F.col("doc_cnt") >= 2)


def train_push_embeddings(workspace: Workspace) -> DataFrame:
    """Train and save push embeddings, and export them as text for downstream systems."""
    vectors = SETTINGS.fit(
        click_histories(workspace).selectExpr("hdid", "docs AS tokens")
    )
    vectors.write.parquet(workspace.path("models", MODEL), mode="overwrite")
    export_vectors(vectors, workspace.path("exports", MODEL))
    return vectors.withColumnRenamed("token", "doc_id")


def load_push_embeddings(workspace: Workspace) -> DataFrame:
    """Return the saved ``doc_id``, ``occurrences`` and ``vector`` of each push."""
    path = workspace.path("models", MODEL)
    if not files.exists(workspace.spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(
            f"No push embeddings at {path}; run their training first"
        )
    return workspace.spark.read.parquet(path).withColumnRenamed("token", "doc_id")


def nearest_pushes(workspace: Workspace, count: int = 2) -> DataFrame:
    """Return each push's ``count`` nearest neighbours by descending cosine similarity of the saved embeddings."""
    embeddings = load_push_embeddings(workspace)
    unit_vectors = embeddings.select(
        F.col("doc_id").alias("id"),
        l2_normalize(F.col("vector"), SETTINGS.width).alias("vector"),
    )
    # Fetch one extra match, since the top results normally include the push itself.
    matches = top_products(unit_vectors, unit_vectors, count + 1)
    non_self_match = F.when(
        F.col("left_id") != F.col("right_id"), F.struct("place", "right_id", "product")
    )
    top_matches = F.slice(F.sort_array(F.collect_list(non_self_match)), 1, count).alias(
        "best"
    )
    neighbours = matches.groupBy(F.col("left_id").alias("doc_id")).agg(top_matches)
    return embeddings.join(neighbours, "doc_id").selectExpr(
        "doc_id", "vector", "best.right_id AS nearest", "best.product AS similarities"
    )
