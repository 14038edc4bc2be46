"""Tests for similarity searches against brute-force pairwise comparisons."""

from collections import Counter

import numpy as np
import pytest

from crowdlens.plans.similarity import queries, vectors, words
from tests.support import assert_rows_equal, read_source_as_pandas

FIRST_DAY = "20210601"


@pytest.fixture
def texts(table, workspace_of):
    contents = ["a b b", "b  a b a b b ", "A b\tb", "c " * 3_000 + "end", "", " ", None]
    return workspace_of(
        documents=table(enumerate(contents), "doc_id bigint, text string")
    )


def test_documents_with_same_word_distribution_have_same_embedding(texts):
    rows = words.embed_documents(texts).orderBy("doc_id").collect()
    assert [row.word_cnt for row in rows] == [3, 6, 2, 3_001, 0, 0, 0]
    assert rows[0].vector == pytest.approx(rows[1].vector) and rows[
        0
    ].vector != pytest.approx(rows[2].vector)
    assert [any(row.vector) for row in rows] == [row.word_cnt > 0 for row in rows]


def test_find_synonyms_with_explicit_query_word(texts):
    assert words.find_synonyms(texts, probe="end").where(
        "word = 'end'"
    ).first().similarity == pytest.approx(1)
    with pytest.raises(ValueError, match="absent"):
        words.find_synonyms(texts, probe="absent")


def test_synonyms_default_to_nearest_neighbours_of_most_frequent_word(generated):
    workspace = generated("sf0.001")
    contents = read_source_as_pandas(workspace, "documents").text.dropna()
    word_counts = Counter(word for text in contents for word in text.split(" ") if word)
    synonyms_pdf = words.find_synonyms(workspace).toPandas().set_index("word")
    assert synonyms_pdf.occurrences.to_dict() == word_counts
    query_word = min(word_counts, key=lambda word: (-word_counts[word], word))
    unit_vectors = np.stack(synonyms_pdf.vector) / np.linalg.norm(
        np.stack(synonyms_pdf.vector), axis=1, keepdims=True
    )
    assert np.allclose(
        synonyms_pdf.similarity,
        unit_vectors @ unit_vectors[synonyms_pdf.index.get_loc(query_word)],
    )
    nearest = (
        synonyms_pdf.drop(query_word)
        .sort_values(["similarity", "word"], ascending=[False, True])
        .index
    )
    assert synonyms_pdf.synonym_place.dropna().to_dict() == {
        nearest[0]: 1,
        nearest[1]: 2,
    }


def test_embedding_joins_against_brute_force(spark, generated):
    workspace = generated("sf0.1")
    embeddings_pdf = read_source_as_pandas(workspace, "embeddings")
    points = np.stack(embeddings_pdf.embedding).astype(float)
    ids = embeddings_pdf.vec_id.tolist()
    is_seed = (embeddings_pdf.label == 0).tolist()
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    close_pairs = np.argwhere(distances < 1.1).tolist()
    expected_seed_pairs = [
        (ids[i], ids[j], distances[i, j])
        for i, j in close_pairs
        if is_seed[j] and not is_seed[i]
    ]
    assert_rows_equal(
        queries.embedding_distance_join(spark, workspace.data_dir), expected_seed_pairs
    )
    approximate_df = queries.embedding_seed_search_approximate(
        spark, workspace.data_dir
    )
    hits = {(row.vec_id, row.seed_id) for row in approximate_df.collect()}
    assert_rows_equal(
        approximate_df, [pair for pair in expected_seed_pairs if pair[:2] in hits]
    )
    assert len(hits) >= 0.85 * len(expected_seed_pairs)

    expected = {
        (ids[i], ids[j]): distances[i, j] for i, j in close_pairs if ids[i] < ids[j]
    }
    actual = {
        (a, b): dist
        for a, b, dist in queries.embedding_similarity_join(
            spark, workspace.data_dir
        ).collect()
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.85 * len(expected)


def test_audience_lookalikes_against_brute_force(spark, generated):
    workspace = generated("sf0.1")
    valid_embedding_filter = "len(list_filter(embedding, lambda x: isfinite(x))) = 64 AND len(embedding) = 64"
    seeds, candidates = (
        read_source_as_pandas(
            workspace,
            "audience_vector",
            f"{valid_embedding_filter} AND is_seed {operator} 1",
        )
        .set_index("vec_id")
        .embedding
        for operator in ("=", "IS DISTINCT FROM")
    )
    xs, ys = (np.stack(embeddings).astype(float) for embeddings in (candidates, seeds))
    squared_distances = (
        (xs * xs).sum(axis=1)[:, None] + (ys * ys).sum(axis=1) - 2 * xs @ ys.T
    )
    exact_counts = dict(zip(candidates.index, (squared_distances < 0.25).sum(axis=1)))
    lookalikes = queries.audience_lookalikes(spark, workspace.data_dir).collect()
    for vec_id, seed_cnt, seed_id, dist in lookalikes:
        assert 0 < seed_cnt <= exact_counts[vec_id]
        assert (
            0.5
            > dist
            == pytest.approx(
                np.linalg.norm(candidates[vec_id].astype(float) - seeds[seed_id])
            )
        )
    assert (
        sum(row.seed_cnt for row in lookalikes)
        >= 0.9 * sum(exact_counts.values())
        > 100
    )


def test_malformed_embeddings_are_skipped(table, workspace_of):
    valid = [0.5] * 64
    embeddings = [
        valid,
        valid,
        valid[1:],
        [None, *valid[1:]],
        [float("nan"), *valid[1:]],
        None,
    ]
    rows = [
        (vec_id, embedding, None if vec_id else 0)
        for vec_id, embedding in enumerate(embeddings)
    ]
    workspace = workspace_of(
        embeddings=table(rows, "vec_id bigint, embedding array<float>, label int")
    )
    assert_rows_equal(
        vectors.find_near_seeds(workspace, seed_label=0, radius=1.1), [(1, 0, 0.0)]
    )
    assert_rows_equal(vectors.find_close_pairs(workspace, radius=1.1), [(0, 1, 0.0)])
