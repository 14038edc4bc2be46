"""Range searches in the ``embeddings`` and ``audience_vector`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import is_finite
from crowdlens.operators.similarity import (
    Hashing,
    distance_join,
    nearest_partners,
    similarity_join,
    similarity_self_join,
)
from crowdlens.sources.workspace import Workspace

EMBEDDING_DIM = 64


def find_near_seeds(workspace: Workspace, seed_label: int, radius: float) -> DataFrame:
    """Return all candidate-seed pairs within ``radius``, where seeds are the vectors with ``seed_label``."""
    return distance_join(
        *_split_candidates_and_seeds(workspace, seed_label), radius
    ).toDF("vec_id", "seed_id", "dist")


def find_most_near_seeds(
    workspace: Workspace, seed_label: int, radius: float, recall: float = 0.9
) -> DataFrame:
    """Return candidate-seed pairs within ``radius``, with a recall of roughly ``recall`` or higher.

    Use this approximate search when there are too many seeds for a brute-force comparison.
    """
    pairs_df = similarity_join(
        *_split_candidates_and_seeds(workspace, seed_label), radius, Hashing(recall)
    )
    return pairs_df.toDF("vec_id", "seed_id", "dist")


def find_close_pairs(
    workspace: Workspace, radius: float, recall: float = 0.9
) -> DataFrame:
    """Return vector pairs within ``radius``, with a recall of roughly ``recall`` or higher."""
    return similarity_self_join(
        _read_valid_vectors(workspace), radius, Hashing(recall)
    ).toDF("vec_id1", "vec_id2", "dist")


def find_lookalike_viewers(
    workspace: Workspace, radius: float, recall: float = 0.9
) -> DataFrame:
    """Find non-seed viewers whose preference vector is within ``radius`` of a seed viewer's.

    Return one row per lookalike, with the number of matched seeds and the nearest of them.
    """
    viewers_df = _read_valid_vectors(workspace, "audience_vector")
    is_seed = F.col("is_seed").eqNullSafe(1)
    lookalikes_df = nearest_partners(
        viewers_df.filter(~is_seed), viewers_df.filter(is_seed), radius, Hashing(recall)
    )
    return lookalikes_df.toDF("vec_id", "seed_cnt", "seed_id", "dist")


def _split_candidates_and_seeds(
    workspace: Workspace, seed_label: int
) -> tuple[DataFrame, DataFrame]:
    vectors_df = _read_valid_vectors(workspace)
    is_seed = F.col("label").eqNullSafe(seed_label)
    return vectors_df.filter(~is_seed), vectors_df.filter(is_seed)


def _read_valid_vectors(workspace: Workspace, table: str = "embeddings") -> DataFrame:
    is_valid = (F.size("embedding") == EMBEDDING_DIM) & F.forall("embedding", is_finite)
    return (
        workspace.source(table)
        .filter(is_valid)
        .withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    )
