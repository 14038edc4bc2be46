"""Similarity jobs. The nickname data covers June to November 2021."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.plans.similarity import vectors, words
from crowdlens.sources.workspace import Workspace

FIRST_DAY = "20210601"
RUN_DAY = "20211109"

NICKNAME_LIMIT = 10.0
EMBEDDING_DISTANCE = 1.1
TASTE_DISTANCE = 0.5


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each document as the mean of its word embeddings."""
    return words.embed_documents(Workspace.temporary(spark, data_dir))


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word embeddings, ranking the two nearest neighbours of the most frequent word."""
    return words.find_synonyms(Workspace.temporary(spark, data_dir))


def embedding_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact range search around the seed vectors (label 0)."""
    return vectors.find_near_seeds(
        Workspace.temporary(spark, data_dir), seed_label=0, radius=EMBEDDING_DISTANCE
    )


def embedding_seed_search_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate range search around the seed vectors using locality-sensitive hashing (LSH)."""
    return vectors.find_most_near_seeds(
        Workspace.temporary(spark, data_dir), seed_label=0, radius=EMBEDDING_DISTANCE
    )


def embedding_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby vectors with an approximate similarity self-join."""
    return vectors.find_close_pairs(
        Workspace.temporary(spark, data_dir), EMBEDDING_DISTANCE
    )


def audience_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use LSH to find non-seed viewers whose preference vector is close to a seed viewer's."""
    return vectors.find_lookalike_viewers(
        Workspace.temporary(spark, data_dir), TASTE_DISTANCE
    )
