"""Encode categorical, numeric and token list columns as feature vectors."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.operators.categories import count_levels
from crowdlens.operators.joins import join_dimension
from crowdlens.operators.ordering import with_group_row_number
from crowdlens.operators.tfidf import (
    HashedList,
    fit_idf,
    tfidf_vector,
    with_bucket_counts,
)
from crowdlens.sources import files
from crowdlens.sources.scratch import ScratchTable, materialize
from crowdlens.sources.tables import require_columns, create_small_dataframe

# Up to this cardinality, searching an array sorted by descending frequency is faster than a join.
MAX_INLINE_LEVELS = 128

# How to handle a row whose category is null or was not seen in training.
UnseenPolicy = Literal["keep", "skip", "error"]

_LEVEL_SCHEMA = "feature string, category string, count bigint, place bigint"
# Written last, so it also serves as the completion marker for a saved encoder.
_SETTINGS_FILE = "encoding.json"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns. ``drop_rarest`` omits each categorical column's rarest level from the vector."""

    categories: tuple[str, ...] = ()
    numerics: tuple[str, ...] = ()
    lists: tuple[HashedList, ...] = ()
    drop_rarest: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [
            *self.categories,
            *self.numerics,
            *(hashed_list.column for hashed_list in self.lists),
        ]

    def fit(
        self, df: DataFrame, max_inline_levels: int = MAX_INLINE_LEVELS
    ) -> FeatureEncoder:
        """Fit the categorical levels, most frequent first, and the list columns' IDF weights on ``df``.

        Columns with more than ``max_inline_levels`` levels use a lookup table, which affects only the query plan.
        """
        idf = fit_idf(df, self.lists)
        if not self.categories:
            return FeatureEncoder(self, {}, {}, None, idf)
        cardinality_exprs = {
            name: F.count_if(F.col("feature") == name) for name in self.categories
        }
        counts = ScratchTable(count_levels(df, self.categories), **cardinality_exprs)
        inline_levels = {
            name: []
            for name, cardinality in counts.measures.items()
            if cardinality <= max_inline_levels
        }
        is_inline = F.col("feature").isin(list(inline_levels))
        for feature, *level in sorted(
            counts.rows.filter(is_inline).collect(), key=lambda row: (-row[2], row[1])
        ):
            inline_levels[feature].append(level)
        lookup_table = None
        if len(inline_levels) < len(self.categories):
            order_by = [F.desc("count"), "category"]
            lookup_table = materialize(
                with_group_row_number(
                    counts.rows.filter(~is_inline), "feature", order_by, "place"
                )
            )
        counts.discard()
        return FeatureEncoder(self, counts.measures, inline_levels, lookup_table, idf)


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted ``FeatureSpec``. Vectors contain the one-hot, numeric and list features, in that order.

    ``sizes`` holds each categorical column's cardinality. Levels and their counts are stored ``inline`` or in ``table``.
    """

    features: FeatureSpec
    sizes: dict[str, int]
    inline: dict[str, list[list]]
    table: DataFrame | None
    idf: dict[str, list[float]]

    @property
    def widths(self) -> dict[str, int]:
        """The number of consecutive vector entries produced by each input column."""
        spec = self.features
        return {
            **{
                name: max(self.sizes[name] - spec.drop_rarest, 0)
                for name in spec.categories
            },
            **dict.fromkeys(spec.numerics, 1),
            **{hashed_list.column: hashed_list.buckets for hashed_list in spec.lists},
        }

    def levels(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` and ``category`` with its training ``count`` and zero-based index ``place``."""
        records = [
            (name, *level, index)
            for name, levels in self.inline.items()
            for index, level in enumerate(levels)
        ]
        inline_df = create_small_dataframe(spark, records, _LEVEL_SCHEMA)
        return inline_df if self.table is None else inline_df.unionByName(self.table)

    def with_vector(
        self, df: DataFrame, output_col: str, unseen: UnseenPolicy = "keep"
    ) -> DataFrame:
        """Add the MLlib feature vector as ``output_col``, using the sparse format where it is smaller.

        ``unseen`` controls null or unseen categories: encode them as zeros, drop the row, or raise an error.
        """
        spec, widths = self.features, self.widths
        require_columns(df, spec.columns)
        rank_cols = {category: f"{category}_place" for category in spec.categories}
        indexed_df = _handle_unseen(self._with_places(df, rank_cols), rank_cols, unseen)
        categorical_cols = [
            category for category in spec.categories if widths[category]
        ]
        index_cols, one_hot_cols = (
            [f"{category}_{suffix}" for category in categorical_cols]
            for suffix in ("index", "block")
        )
        tfidf_cols = {
            f"{hashed_list.column}_tfidf": hashed_list for hashed_list in spec.lists
        }
        encoded = with_bucket_counts(indexed_df, spec.lists).select(
            "*",
            *[
                _one_hot_index(rank_cols[category], widths[category], alias)
                for category, alias in zip(categorical_cols, index_cols)
            ],
            *[
                self._weights(hashed_list, alias)
                for alias, hashed_list in tfidf_cols.items()
            ],
        )
        if categorical_cols:
            encoded = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *spec.numerics, *tfidf_cols],
            outputCol=output_col,
            handleInvalid="keep",
        )
        temp_cols = [
            *rank_cols.values(),
            *index_cols,
            *one_hot_cols,
            *tfidf_cols,
            *[hashed_list.counts for hashed_list in spec.lists],
        ]
        return assembler.transform(encoded).drop(*temp_cols)

    def with_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the feature vector as an array of doubles."""
        return self.with_vector(df, output_col).withColumn(
            output_col, vector_to_array(output_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder to a model's folder. Call this after writing all other model files."""
        if self.table is not None:
            self.table.write.parquet(f"{folder}/levels", mode="overwrite")
        settings = {
            "features": asdict(self.features),
            "sizes": self.sizes,
            "inline": self.inline,
            "idf": self.idf,
        }
        files.write_text(
            spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(settings, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load a saved encoder, raising ``FileNotFoundError`` if it is missing or incomplete."""
        if not files.exists(spark, f"{folder}/{_SETTINGS_FILE}"):
            raise FileNotFoundError(
                f"No trained model at {folder}; run the training job for that day first"
            )
        settings = json.loads(files.read_text(spark, f"{folder}/{_SETTINGS_FILE}"))
        spec = settings["features"]
        hashed_lists = tuple(HashedList(**params) for params in spec["lists"])
        features = FeatureSpec(
            tuple(spec["categories"]),
            tuple(spec["numerics"]),
            hashed_lists,
            spec["drop_rarest"],
        )
        lookup_table = (
            spark.read.parquet(f"{folder}/levels")
            if len(settings["inline"]) < len(settings["sizes"])
            else None
        )
        return cls(
            features,
            settings["sizes"],
            settings["inline"],
            lookup_table,
            settings["idf"],
        )

    def _with_places(self, df: DataFrame, rank_cols: dict[str, str]) -> DataFrame:
        """Add each categorical value's zero-based frequency rank, or null if the value is null or unseen."""
        inline_lookups = {}
        for category, alias in rank_cols.items():
            value = F.col(category).cast("string")
            if category in self.inline:
                level_array = typed_literal(
                    [level for level, _ in self.inline[category]], "array<string>"
                )
                inline_lookups[alias] = (
                    F.nullifzero(F.array_position(level_array, value)) - 1
                )
            else:
                join_key = f"{category}_level"
                levels_df = self.table.filter(F.col("feature") == category)
                lookup_df = levels_df.select(
                    F.col("category").alias(join_key), F.col("place").alias(alias)
                )
                df = join_dimension(
                    df.withColumn(join_key, value), lookup_df, join_key, "left"
                ).drop(join_key)
        return df.withColumns(inline_lookups)

    def _weights(self, hashed_list: HashedList, alias: str) -> Column:
        vector = array_to_vector(
            tfidf_vector(hashed_list, self.idf[hashed_list.column])
        )
        return vector.alias(
            alias, metadata={"ml_attr": {"num_attrs": hashed_list.buckets}}
        )


def _handle_unseen(
    df: DataFrame, rank_cols: dict[str, str], unseen: UnseenPolicy
) -> DataFrame:
    if unseen == "skip":
        return df.dropna(subset=list(rank_cols.values())) if rank_cols else df
    if unseen == "error":
        messages = [
            F.when(F.isnull(rank_col), F.format_string(f"{name} = %s", name))
            for name, rank_col in rank_cols.items()
        ]
        if (
            first_unseen := df.select(F.coalesce(*messages, F.lit(None).cast("string")))
            .dropna()
            .first()
        ):
            raise ValueError(f"The training rows had no {first_unseen[0]}")
    elif unseen != "keep":
        raise ValueError(
            f"Expected keep, skip or error for unseen values, got {unseen!r}"
        )
    return df


def _one_hot_index(rank_col: str, width: int, alias: str) -> Column:
    """Map null, unseen and dropped levels to the last index, which one-hot encoding omits.

    Declaring the cardinality in the metadata avoids the extra passes MLlib would need to infer it.
    """
    return F.least(rank_col, F.lit(width)).alias(
        alias, metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}}
    )
