"""TF-IDF weights for token lists, using either the exact vocabulary or feature hashing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.text import split_tokens
from crowdlens.functions.values import typed_literal
from crowdlens.operators.joins import join_dimension
from crowdlens.sources.scratch import ScratchTable


@dataclass(frozen=True)
class HashedList:
    """Feature hashing spec for a delimited text ``column`` whose lowercased tokens are hashed into ``buckets``."""

    column: str
    separator: str
    buckets: int

    @property
    def counts(self) -> str:
        """The name of the term frequency column added by ``with_bucket_counts``."""
        return f"{self.column}_tf"


def compute_tfidf(documents: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    """Return ``tf``, ``df`` and ``tfidf`` per document and ``token``. The corpus size includes empty documents."""
    corpus = ScratchTable(
        documents.select(id_col, tokens.alias("tokens")), documents=F.count("*")
    )
    doc_tokens = corpus.rows.select(id_col, F.explode("tokens").alias("token"))
    term_freqs = doc_tokens.groupBy(id_col, "token").agg(F.count("*").alias("tf"))
    distinct_doc_tokens = corpus.rows.select(
        F.explode(F.array_distinct("tokens")).alias("token")
    )
    freqs = join_dimension(
        term_freqs,
        distinct_doc_tokens.groupBy("token").agg(F.count("*").alias("df")),
        "token",
    )
    return freqs.withColumn(
        "tfidf", F.col("tf") * _idf(F.lit(corpus.measures["documents"]), F.col("df"))
    )


def with_bucket_counts(df: DataFrame, specs: Sequence[HashedList]) -> DataFrame:
    """Add an array column of token counts per hash bucket for each spec."""
    return df.withColumns(
        {spec.counts: _token_buckets(spec) for spec in specs}
    ).withColumns(
        {spec.counts: _count_per_bucket(spec.counts, spec.buckets) for spec in specs}
    )


def fit_idf(df: DataFrame, specs: Sequence[HashedList]) -> dict[str, list[float]]:
    """Return the inverse document frequency per bucket for each spec's column, in one pass over ``df``."""
    if not specs:
        return {}

    def build_idf_vector(spec: HashedList) -> Column:
        doc_freqs = [
            F.count_if(F.array_contains(spec.column, bucket))
            for bucket in range(spec.buckets)
        ]
        return F.array(*[_idf(F.count("*"), doc_freq) for doc_freq in doc_freqs]).alias(
            spec.column
        )

    hashed = df.select(*[_token_buckets(spec).alias(spec.column) for spec in specs])
    return hashed.agg(*[build_idf_vector(spec) for spec in specs]).first().asDict()


def tfidf_vector(spec: HashedList, idf: list[float]) -> Column:
    """Return a token list's TF-IDF vector from its bucket counts."""
    return F.zip_with(
        spec.counts,
        typed_literal(idf, "array<double>"),
        lambda count, weight: count * weight,
    )


def _idf(num_docs: Column, doc_freq: Column) -> Column:
    return F.log((num_docs + 1) / (doc_freq + 1))


def _token_buckets(spec: HashedList) -> Column:
    tokens = split_tokens(F.lower(spec.column), spec.separator)
    return F.transform(tokens, lambda token: F.pmod(F.hash(token), spec.buckets))


def _count_per_bucket(column: str, num_buckets: int) -> Column:
    counts = [
        f"double(size(`{column}`) - size(array_remove(`{column}`, {bucket})))"
        for bucket in range(num_buckets)
    ]
    return F.expr(f"array({', '.join(counts)})")
