"""Tests for nearest-neighbour index coverage, candidate pruning and recall."""

import math
from collections import defaultdict

import numpy as np
import pytest

from crowdlens.llm import queries
from crowdlens.llm.kernels import postings
from crowdlens.llm.neighbours import build_index

SCHEMA = "id bigint, vector array<float>"


def brute_force_knn(vectors, query_id, count):
    scores = {
        vec_id: math.fsum(np.multiply(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    return sorted(
        vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:count]


def validate_neighbour_lists(df, vectors):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(map(tuple, df.collect())):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id])
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours.values())
    return {
        query_id: [vec_id for _, vec_id in ranked]
        for query_id, ranked in neighbours.items()
    }


def recall(neighbours, vectors, count):
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert {len(ids) for ids in neighbours.values()} == {count}
    hits = [
        len(set(ids) & set(brute_force_knn(vectors, query_id, count)))
        for query_id, ids in neighbours.items()
    ]
    return np.mean(hits) / count


def make_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((40, 16))[
        rng.integers(40, size=count)
    ] + 0.3 * rng.standard_normal((count, 16))


def test_graph_search_finds_nearest_centroid_with_pruning():
    points = make_clustered_vectors(20_000, 0)
    graph = postings.build_graph(points, 2_000, np.linalg.norm(points, axis=1).max())
    probes = graph.centroids[::10] + 1e-4
    probe_ids, centroid_ids, _ = graph.near(probes, 1.0, 16)
    assert (
        centroid_ids[np.searchsorted(probe_ids, np.arange(200))]
        == np.arange(0, 2_000, 10)
    ).mean() > 0.95
    assert len(probe_ids) < 0.2 * 200 * 2_000


def test_recall_with_mixed_norms_and_small_centroid_sample(table, as_if_large):
    scales = np.random.default_rng(1).lognormal(0, 0.3, (2_000, 1))
    scales[7] = 100
    vectors = dict(
        enumerate(
            (make_clustered_vectors(2_000, 1) * scales).astype(np.float32).tolist()
        )
    )
    df = table(list(vectors.items()), SCHEMA)
    index = build_index(df, sample_rows=400)
    assert (
        index.entries.select("id").distinct().count()
        == 2_000
        < index.list_sizes.sum()
        <= 8_000
    )
    result = index.search(df.filter("id % 20 = 0"), 10, trial_queries=50, tile_rows=64)
    assert (
        recall(validate_neighbour_lists(result.neighbours, vectors), vectors, 10) >= 0.9
    )


def test_duplicate_vectors_break_ties_by_smallest_id(table):
    points = make_clustered_vectors(600, 2).astype(np.float32)
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(list(vectors.items()), SCHEMA)
    neighbours = validate_neighbour_lists(
        build_index(df).search(df.filter("id % 60 = 0"), 5, tile_rows=50).neighbours,
        vectors,
    )
    assert neighbours == {
        query_id: brute_force_knn(vectors, query_id, 5)
        for query_id in range(0, 600, 60)
    }


def test_heavily_duplicated_vector_is_fully_indexed_but_candidates_are_pruned(table):
    points = make_clustered_vectors(3_000, 3).astype(np.float32)
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(list(vectors.items()), SCHEMA)
    index = build_index(df)
    assert index.entries.select("id").distinct().count() == 3_000
    assert (
        index.entries.count()
        == index.entries.select("id", "cell").distinct().count()
        < index.list_sizes.sum()
    )
    candidate_ids = {row.id for row in index.contenders(5).select("id").collect()}
    assert candidate_ids == {vec_id for vec_id in vectors if vec_id % 3 or vec_id <= 15}
    neighbours = validate_neighbour_lists(
        index.search(df.filter("id IN (0, 9, 15, 18, 2997)"), 5).neighbours, vectors
    )
    assert neighbours == {
        query_id: brute_force_knn(vectors, query_id, 5)
        for query_id in (0, 9, 15, 18, 2997)
    }


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [-1.0, 0.5],
        2: [2.0, 2.0],
        -20: [0.0, -0.25],
        3: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        [
            *valid_vectors.items(),
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
        ],
        SCHEMA,
    )
    df = df.selectExpr("*", "1 AS cell", "2 AS score")
    neighbours = validate_neighbour_lists(
        build_index(df).search(df, 20).neighbours, valid_vectors
    )
    assert neighbours == {
        query_id: brute_force_knn(valid_vectors, query_id, 20)
        for query_id in valid_vectors
    }


@pytest.mark.parametrize("records", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(table, records):
    result_df = (
        build_index(table(records, SCHEMA))
        .search(table(records, SCHEMA), 20)
        .neighbours
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "id", "score"],
        [],
    )


def test_nearest_embeddings_query_on_generated_data(spark, data_dir, stored):
    vectors = stored("embeddings", "vec_id", "embedding")
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(validate_neighbour_lists(result_df, vectors), vectors, 20) >= 0.95
