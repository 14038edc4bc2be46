"""Index, dummy and multi-hot encoding of categorical columns, with vocabularies of any size."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.dictionary import translate_tokens
from crowdlens.operators.joins import with_group_aggregates
from crowdlens.operators.ordering import with_global_row_number, with_group_row_number


def unpivot_categories(
    df: DataFrame, categorical_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``categorical_cols`` into one (``feature``, ``category``) row per non-null value."""
    string_df = df.select(
        *keep, *[F.col(name).cast("string") for name in categorical_cols]
    )
    return string_df.unpivot(
        list(keep), list(categorical_cols), "feature", "category"
    ).dropna(subset="category")


def count_levels(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``feature`` and ``category``, in one pass over all the columns."""
    return (
        unpivot_categories(df, categorical_cols).groupBy("feature", "category").count()
    )


def build_frequency_index(
    train_df: DataFrame, holdout_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Assign each feature's training values a zero-based index, in descending order of frequency.

    Values that appear only in the holdout set all share the next ``category_index``.
    """
    combined = train_df.select(
        *categorical_cols, F.lit(True).alias("in_train")
    ).unionByName(holdout_df.select(*categorical_cols, F.lit(False).alias("in_train")))
    counts = (
        unpivot_categories(combined, categorical_cols, keep=["in_train"])
        .groupBy("feature", "category")
        .agg(
            F.count_if("in_train").alias("train_cnt"),
            F.count_if(~F.col("in_train")).alias("holdout_cnt"),
        )
    )
    ranked = with_group_row_number(
        counts, "feature", [F.desc("train_cnt"), "category"], "rank"
    )
    ranked = with_group_aggregates(
        ranked, "feature", F.count_if(F.col("train_cnt") > 0).alias("known")
    )
    index = F.least("rank", "known").cast("int").alias("category_index")
    return ranked.select("feature", "category", index, "train_cnt", "holdout_cnt")


def multi_hot_encode(
    df: DataFrame, tokens_col: str, vocabulary_source: DataFrame
) -> DataFrame:
    """Add the vocabulary size as ``width`` and the sorted indexes of each row's known tokens as ``positions``.

    The vocabulary consists of the distinct tokens in ``vocabulary_source``, indexed from 0 in lexicographic order.
    """
    distinct_tokens = vocabulary_source.select(
        F.explode(tokens_col).alias("token")
    ).distinct()
    vocabulary = with_global_row_number(distinct_tokens, ["token"], "value").withColumn(
        "value", F.col("value").cast("int")
    )
    positions = F.sort_array(F.array_distinct(F.array_compact("positions")))
    encoded = translate_tokens(df, tokens_col, vocabulary, "positions")
    return encoded.withColumns(
        {"width": F.lit(vocabulary.count()), "positions": positions}
    )


@dataclass(frozen=True)
class Formula:
    """An additive model formula, written ``label ~ term + term``."""

    label: str
    terms: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> Formula:
        """Parse a formula string, deduplicating repeated terms."""
        if not re.fullmatch(r"\s*\w+\s*~\s*\w+(\s*\+\s*\w+)*\s*", text):
            raise ValueError(f"Expected a formula like 'label ~ a + b', got {text!r}")
        label, *terms = re.findall(r"\w+", text)
        return cls(label, tuple(dict.fromkeys(terms)))


def dummy_encode(df: DataFrame, terms: Sequence[str], train_df: DataFrame) -> DataFrame:
    """Add the design matrix ``width`` and each row's non-zero ``positions``, using the levels in ``train_df``.

    Each term's levels are ordered by descending frequency; the last is the baseline and has no position.
    Rows with a null or unseen level are dropped.
    """
    counts = count_levels(train_df, terms).withColumn(
        "term", F.array_position(F.lit(list(terms)), F.col("feature"))
    )
    levels = with_global_row_number(
        counts, ["term", F.desc("count"), "category"], "rank"
    )
    levels = with_group_aggregates(levels, "term", F.max("rank").alias("baseline"))
    preceding_baselines = F.col("term") - 1
    position = F.when(
        F.col("rank") < F.col("baseline"), F.col("rank") - preceding_baselines
    ).otherwise(-1)
    dictionary = levels.select(
        F.concat_ws("=", "feature", "category").alias("token"),
        position.cast("int").alias("value"),
    )
    level_tokens = F.array(
        *[F.concat(F.lit(f"{term}="), F.col(term).cast("string")) for term in terms]
    )
    encoded = translate_tokens(
        df.withColumn("levels", level_tokens), "levels", dictionary, "positions"
    )
    return encoded.filter(
        F.forall("positions", lambda index: index.isNotNull())
    ).select(
        *df.columns,
        F.lit(dictionary.filter(F.col("value") >= 0).count()).alias("width"),
        F.array_remove("positions", -1).alias("positions"),
    )
