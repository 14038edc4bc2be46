"""Word and document embeddings for a corpus of space-delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.text import split_tokens
from crowdlens.functions.values import typed_literal
from crowdlens.functions.vectors import cosine_similarity
from crowdlens.operators.embeddings import SkipGram, mean_vectors
from crowdlens.sources.workspace import Workspace


def embed_documents(workspace: Workspace, width: int = 3) -> DataFrame:
    """Train word vectors on the corpus and embed each document as the mean of its word vectors."""
    documents_df = _tokenize_documents(workspace)
    doc_vectors_df = mean_vectors(
        documents_df, ["doc_id"], SkipGram(width).fit(documents_df), width
    )
    return doc_vectors_df.select(
        "doc_id", F.col("token_cnt").cast("int").alias("word_cnt"), "vector"
    )


def find_synonyms(
    workspace: Workspace, probe: str | None = None, count: int = 2, width: int = 3
) -> DataFrame:
    """Return each word's vector and cosine similarity to ``probe`` (default: the most frequent word).

    ``synonym_place`` ranks the ``count`` most similar words, excluding the probe itself.
    """
    words_df = (
        SkipGram(width)
        .fit(_tokenize_documents(workspace))
        .withColumnRenamed("token", "word")
    )
    candidates_df = (
        words_df if probe is None else words_df.filter(F.col("word") == probe)
    )
    probe_row = candidates_df.orderBy(F.desc("occurrences"), "word").first()
    if probe_row is None and probe is not None:
        raise ValueError(f"The word {probe!r} occurs in no text")
    probe_word, probe_vector = (
        (probe_row.word, probe_row.vector) if probe_row else ("", [0.0] * width)
    )

    scored_df = words_df.withColumn(
        "similarity",
        cosine_similarity(
            F.col("vector"), typed_literal(probe_vector, "array<double>"), width
        ),
    )
    synonyms = (
        scored_df.filter(F.col("word") != probe_word)
        .orderBy(F.desc("similarity"), "word")
        .take(count)
    )
    rank_by_word = typed_literal(
        {row.word: rank for rank, row in enumerate(synonyms, start=1)},
        "map<string,int>",
    )
    return scored_df.withColumn("synonym_place", F.try_element_at(rank_by_word, "word"))


def _tokenize_documents(workspace: Workspace) -> DataFrame:
    return workspace.source("documents").select(
        "doc_id", split_tokens("text", " ").alias("tokens")
    )
