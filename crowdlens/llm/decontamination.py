"""Detect benchmark contamination in training documents and remove the matching passages or whole documents.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
The hashes of the benchmark's word n-grams are broadcast. Each task looks up the n-grams of its own texts
and verifies every hit word by word, so the corpus is never shuffled and hash collisions never cause false
positives. A benchmark too large for one broadcast is split into shards, with one pass per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.kernels import windows
from crowdlens.llm.texts import (
    apply_kernel,
    broadcast_value,
    text_bytes,
    preserve_null,
    temp_column_name,
    expand_struct,
)
from crowdlens.sources.scratch import ScratchTable

_HITS_SCHEMA = "n_words bigint, hit_words array<int>, items array<string>"


@dataclass(frozen=True)
class Benchmark:
    """Test ``items`` (``item_id``, ``text``) that must be excluded from the training data.

    A window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter. A word in a
    document is a hit if it falls within a matching window, and the document is contaminated if at least one
    in ``words_per_hit`` words is a hit. Each broadcast holds about ``shard_bytes`` of item text.

    Null and empty texts have no words. An item with a null id produces hits but is not listed, and duplicate items
    count once. Each document is evaluated independently and as a whole, so duplicate rows get the same result.
    """

    items: DataFrame
    window_words: int = 13
    words_per_hit: int = 20
    shard_bytes: int = 8 << 20

    def find_in(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the columns ``n_words``, ``n_hit``, ``hit_words``, ``items`` and ``contaminated``.

        ``hit_words`` holds zero-based word positions, and ``items`` holds the matched item ids as sorted strings.
        """
        hits_col = temp_column_name("found")
        return expand_struct(
            self._scan(docs, text_col, hits_col), F.col(hits_col)
        ).drop(hits_col)

    def remove_documents(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that are not contaminated, unchanged."""
        hits_col = temp_column_name("found")
        return (
            self._scan(docs, text_col, hits_col)
            .filter(~F.col(hits_col)["contaminated"])
            .drop(hits_col)
        )

    def remove_passages(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return all rows with matching passages removed from their text. Null text stays null."""
        hits_col = temp_column_name("found")
        cleaned = apply_kernel(
            windows.cut_out,
            [text_bytes(text_col), F.col(hits_col)["hit_words"]],
            "kept binary",
        )["kept"]
        return (
            self._scan(docs, text_col, hits_col)
            .withColumn(text_col, preserve_null(text_col, cleaned.cast("string")))
            .drop(hits_col)
        )

    def _scan(self, docs: DataFrame, text_col: str, hits_col: str) -> DataFrame:
        """Add the struct column ``hits_col``, checkpointing between passes so a task holds one shard at a time."""
        checkpoint = None
        for shard_idx, shard in enumerate(self._shards()):
            hits = apply_kernel(
                windows.scan, [text_bytes(text_col)], _HITS_SCHEMA, [shard]
            )
            if shard_idx == 0:
                docs = docs.withColumn(hits_col, hits)
                continue
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(docs)
            temp_col = temp_column_name("hits")
            docs = (
                checkpoint.rows.withColumn(temp_col, hits)
                .withColumn(hits_col, _merge_hits(F.col(hits_col), F.col(temp_col)))
                .drop(temp_col)
            )
            if previous_checkpoint:
                previous_checkpoint.discard()
        return docs.withColumn(hits_col, self._verdict(F.col(hits_col)))

    def _shards(self) -> Iterator[Broadcast]:
        items = self.items.select(
            F.col("item_id").cast("string"), text_bytes("text").alias("text")
        ).distinct()
        total_bytes = items.agg(
            F.sum(F.length("text") + F.octet_length(text_bytes("item_id")))
        ).first()[0]
        n_shards = math.ceil((total_bytes or 1) / self.shard_bytes)
        for shard_idx in range(n_shards):
            shard = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_idx
            ).toArrow()
            ids, texts = (column.combine_chunks() for column in shard.columns)
            yield broadcast_value(
                items.sparkSession,
                windows.build_benchmark_index(ids, texts, self.window_words),
            )

    def _verdict(self, hits: Column) -> Column:
        n_hit = F.size(hits["hit_words"]).cast("bigint")
        return F.struct(
            hits["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            F.sort_array(hits["hit_words"]).alias("hit_words"),
            F.sort_array(F.array_distinct(F.array_compact(hits["items"]))).alias(
                "items"
            ),
            ((n_hit > 0) & (n_hit * self.words_per_hit >= hits["n_words"])).alias(
                "contaminated"
            ),
        )


def _merge_hits(left: Column, right: Column) -> Column:
    merged_arrays = [
        F.array_union(left[name], right[name]).alias(name)
        for name in ("hit_words", "items")
    ]
    return F.struct(left["n_words"].alias("n_words"), *merged_arrays)
