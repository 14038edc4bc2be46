"""Pipeline stages that prepare a corpus for training.

Each stage takes ``(spark, docs, data_dir)``, processes all of ``docs``, and returns a DataFrame with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.decontamination import Benchmark
from crowdlens.llm.mixing import (
    Mixture,
    TargetDistribution,
    count_words,
    fit_mixture,
    classify_topic,
)
from crowdlens.llm.near_duplicates import drop_near_duplicates
from crowdlens.llm.personal_data import redact_personal_data
from crowdlens.llm.texts import assign_fold, temp_column_name
from crowdlens.llm.toxicity import ToxicityModel, train_toxicity_model
from crowdlens.sources.tables import read_table

IDENTITY_COLUMNS = ("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by the model from ``fit_toxicity_model``. Null text is scored as empty."""
    return fit_toxicity_model(spark, data_dir).remove_toxic(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and empty texts fall into the same group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` passages. Rows with null text are kept."""
    return Benchmark(read_table(spark, data_dir, "benchmark")).remove_documents(docs)


def redact_identifiers(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. All rows are preserved."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    original_col = temp_column_name("original")
    redacted = redact_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents using ``fit_balanced_mixture``. A null source or language is treated as its own category."""
    return fit_balanced_mixture(docs).sample(docs, IDENTITY_COLUMNS)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``documents`` and ``labels`` tables, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~has_held_out_label())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def has_held_out_label() -> Column:
    """Return true for the 20% of documents whose labels are held out to evaluate the toxicity model."""
    return assign_fold("doc_id").eqNullSafe(0)


def fit_balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a sampling mixture that rebalances sources strongly, languages moderately and topics slightly.

    The token budget is the default ``BUDGET_FRACTION``. Categories too rare to meet their target are kept in full.
    """
    targets = [
        TargetDistribution(F.col("source"), exponent=0.5),
        TargetDistribution(F.col("lang"), exponent=0.7),
        TargetDistribution(classify_topic("text"), exponent=0.9),
    ]
    return fit_mixture(docs, targets, count_words("text"))
