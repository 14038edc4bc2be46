"""Queries that run the corpus operators on stored tables with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import stages
from crowdlens.llm.decontamination import Benchmark
from crowdlens.llm.kernels.identifiers import PII_TYPES
from crowdlens.llm.language_model import train_language_model
from crowdlens.llm.licences import scan_licences
from crowdlens.llm.mixing import count_words, classify_topic
from crowdlens.llm.near_duplicates import group_near_duplicates
from crowdlens.llm.neighbours import build_index
from crowdlens.llm.personal_data import find_personal_data
from crowdlens.llm.repeats import remove_repeats
from crowdlens.llm.texts import assign_fold
from crowdlens.llm.token_counts import TokenCountCache, Tokenizer
from crowdlens.operators.rows import repartition_if_small
from crowdlens.sources import scratch
from crowdlens.sources.tables import read_table

CONTEXT_TOKENS = 4096


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on 80% of the documents."""
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id").eqNullSafe(1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the labels."""
    scored = stages.fit_toxicity_model(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", stages.has_held_out_label().alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
    result = build_index(vectors).search(vectors.filter("id % 20 = 0"), count=20)
    return result.neighbours.withColumnRenamed("id", "vec_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents sampled to rebalance sources, languages and topics, with their sampling probabilities."""
    docs = read_table(spark, data_dir, "documents")
    sampled = stages.fit_balanced_mixture(docs).sample(
        docs, stages.IDENTITY_COLUMNS, probability="probability"
    )
    derived_cols = classify_topic("text").alias("topic"), count_words("text").alias(
        "n_tokens"
    )
    return sampled.select("doc_id", "source", "lang", *derived_cols, "probability")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a digest of the remaining text."""
    n_spans = F.size("removed").cast("bigint").alias("n_spans")
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ``doc_id`` in its component (Hamming distance <= 3)."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its detected licences, if any."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licence", "dice", "matches"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts by type and a digest of the unobfuscated spans."""
    counts = [
        _count_spans(kind, "plain_spans").alias(f"n_{kind}") for kind in PII_TYPES
    ]
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans("plain_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, starting from a cold cache."""
    cache = TokenCountCache(
        spark,
        scratch.new_scratch_path(spark, "token-counts"),
        Tokenizer.load("piece_bpe_32k.model"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return cache.count(_read_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlaps = Benchmark(read_table(spark, data_dir, "benchmark")).find_in(
        _read_texts(spark, data_dir)
    )
    n_items = F.size("items").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return overlaps.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _count_spans(kind: str, spans: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
