"""Token counting with a content-addressed cache, so that each distinct text is tokenized only once.

Counts are keyed by the SHA-256 of the normalised text and a digest of the tokenizer version. Each run joins
its text digests to the cache, tokenizes the deduplicated cache misses, and appends the new counts.
Normalisation never changes a count: it only replaces null with an empty string and invalid UTF-8 with U+FFFD.

When the cache is warm, Bloom filters of bounded size drop unneeded entries and already cached texts before
the shuffles. They become less effective beyond roughly ten million digests, but never affect the result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.kernels import tokens
from crowdlens.llm.texts import (
    apply_kernel,
    broadcast_value,
    text_bytes,
    temp_column_name,
    sanitize_utf8,
)
from crowdlens.operators.joins import join_dimension, bloom_prefilter
from crowdlens.sources import files
from crowdlens.sources.scratch import ScratchTable, materialize
from crowdlens.sources.tables import create_small_dataframe

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class Tokenizer:
    """A loaded tokenizer. Its ``version`` is a hash of the file contents and the library's name and version."""

    version: str
    encoder: Any
    count: Callable[..., dict]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a sentencepiece ``.model`` or a tokenizers ``.json``; ``folder`` defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        content = path.read_bytes()
        if path.suffix == ".model":
            library = sentencepiece
            count_fn = tokens.count_with_sentencepiece
            encoder = sentencepiece.SentencePieceProcessor(model_proto=content)
        elif path.suffix == ".json":
            library = tokenizers
            count_fn = tokens.count_with_tokenizers
            encoder = tokenizers.Tokenizer.from_buffer(content)
            encoder.no_truncation()
            encoder.no_padding()
        else:
            raise ValueError(
                f"A tokenizer is a .model or a .json file, not {path.name}"
            )
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return cls(
            hashlib.sha256(library_version + content).hexdigest(), encoder, count_fn
        )


@dataclass(frozen=True)
class TokenCountCache:
    """A token count cache for one tokenizer, stored in a ``folder`` that all executors can access.

    Multiple tokenizers can share the folder. The cache is append-only, so interrupted or concurrent runs can at
    worst write duplicate entries.
    """

    spark: SparkSession
    folder: str
    tokenizer: Tokenizer

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/tokenizer={self.tokenizer.version}"

    def entries(self) -> DataFrame:
        """Return the cache entries (``digest``, ``n_tokens``)."""
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], _CACHE_ENTRY_SCHEMA)
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self.path)

    def count(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return each row with its text column replaced by ``n_bytes`` (UTF-8) and ``n_tokens``.

        Null and empty texts have zero bytes and tokens. All rows are preserved, including duplicates. Existing
        columns with the output names are overwritten.
        """
        digest_col = temp_column_name("digest")
        derived_cols = {
            digest_col: _digest(text),
            "n_bytes": F.length(text_bytes(text)).cast("bigint"),
        }
        hashed = materialize(docs.withColumns(derived_cols).drop(text, "n_tokens"))
        lookup_keys = hashed.select(F.col(digest_col).alias("digest"))
        is_warm = files.exists(self.spark, self.path)

        def prefilter_if_warm(df: DataFrame, keys: DataFrame) -> DataFrame:
            return bloom_prefilter(df, keys, "digest") if is_warm else df

        uncached_keys = lookup_keys.distinct().join(
            prefilter_if_warm(self.entries(), lookup_keys), "digest", "left_anti"
        )
        cache_misses = ScratchTable(uncached_keys, texts=F.count("*"))
        if cache_misses.measures["texts"]:
            texts = docs.select(
                _digest(text).alias("digest"), sanitize_utf8(text).alias("text")
            )
            self._append(prefilter_if_warm(texts, cache_misses.rows), cache_misses.rows)
        cache_misses.discard()
        by_digest = prefilter_if_warm(self.entries(), lookup_keys).groupBy(
            F.col("digest").alias(digest_col)
        )
        return join_dimension(
            hashed, by_digest.agg(F.min("n_tokens").alias("n_tokens")), digest_col
        ).drop(digest_col)

    def _append(self, texts: DataFrame, cache_misses: DataFrame) -> None:
        # Map-side deduplication limits skew: even a text in a third of the rows is shuffled only once per task.
        uncached_texts = texts.dropDuplicates(["digest"]).join(cache_misses, "digest")
        encoder_bc = broadcast_value(self.spark, self.tokenizer.encoder)
        counts = apply_kernel(
            self.tokenizer.count, [F.col("text")], "n_tokens bigint", [encoder_bc]
        )
        uncached_texts.select(
            "digest", counts["n_tokens"].alias("n_tokens")
        ).write.parquet(self.path, mode="append")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_utf8(text), 256))
