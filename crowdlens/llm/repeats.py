"""Exact substring deduplication across a corpus, using distributed prefix doubling.

The distinct texts are treated as one concatenated byte sequence. A suffix's rank at prefix length ``h`` is the
position where its first ``h`` bytes first occur. Ranks are initialised from short seeds. Each iteration sorts the pairs
of ranks at ``i`` and ``i + h``, and gives equal pairs the same new rank for length ``2h``; the last iteration overlaps
the two halves to end exactly at the threshold. A suffix whose rank is its own position has no earlier match and is
pruned. The remaining suffixes each start a repeat. Ranks compare bytes rather than hashes, so the result is exact.

Two optimisations reduce the cost without changing the result:

* Only candidate suffixes are ranked. A substring with a unique minimizer cannot have a duplicate, which
  filters out most of a corpus while sorting only about one row per 30 bytes.
* Within a repeat, ranks increase in step with positions, so suffixes are run-length encoded as one row per run.

Sorts are range-partitioned with position as the tie-breaker, so a hot key (e.g. a passage in a third of the texts)
is spread over many tasks. When a key spans several sort blocks, each block emits its local first occurrences, and
only those are compared across blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.llm.kernels import suffixes
from crowdlens.llm.texts import (
    apply_kernel,
    text_bytes,
    temp_column_name,
    expand_struct,
)
from crowdlens.operators.joins import join_dimension
from crowdlens.sources.scratch import ScratchTable, eager_shuffle_cleanup, materialize

BLOCK_RUNS = 40_000

_RUN_SCHEMA = "doc bigint, offset int, length int, rank bigint"
_RUN_LIST_TYPE = "array<struct<offset:int,length:int>>"
_RESULT_SCHEMA = (
    "n_removed bigint, removed array<struct<start:int,end:int>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    order: str = "doc_id",
    text: str = "text",
    min_bytes: int = 100,
    seed_bytes: int = 32,
    block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Earlier means in a row with a smaller ``order``, or at a lower offset in the same text. Substrings never span
    texts, may overlap, and are matched against the original input. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed`` spans (byte offsets, end exclusive) and the ``kept`` bytes. A removal may split a multi-byte character.

    All rows are preserved, and existing columns with the output names are overwritten. Null text is treated as empty
    and a null ``order`` sorts last. Rows with the same order and text get the same result; different texts with the
    same order are sorted by SHA-256. ``seed_bytes`` and ``block_runs`` affect only performance.
    """
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("Repeats and seeds must be at least one byte long")
    texts = docs.select(
        _digest(text).alias("digest"),
        F.col(order).alias("owner"),
        text_bytes(text).alias("bytes"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        repeats = _find_repeats_by_text(
            texts.filter(F.length("bytes") >= min_bytes),
            min_bytes,
            seed_bytes,
            block_runs,
        )

    digest_col = temp_column_name("digest")
    entry_col = temp_column_name("entry")
    entries = repeats.select(
        F.col("digest").alias(digest_col), F.struct("owner", "runs").alias(entry_col)
    )
    n_bytes = F.length(text_bytes(text))
    is_duplicate = F.col(entry_col).isNotNull() & ~F.col(entry_col)["owner"].eqNullSafe(
        F.col(order)
    )
    full_text_run = F.array(
        F.struct(F.lit(0).alias("offset"), (n_bytes - min_bytes + 1).alias("length"))
    )
    runs = F.coalesce(
        F.when(is_duplicate, full_text_run),
        F.col(entry_col)["runs"],
        typed_literal([], _RUN_LIST_TYPE),
    )
    result = apply_kernel(
        partial(suffixes.cut_repeats, min_bytes=min_bytes),
        [text_bytes(text), runs],
        _RESULT_SCHEMA,
    )
    joined = join_dimension(
        docs.withColumn(digest_col, _digest(text)), entries, digest_col, "left"
    )
    return expand_struct(
        joined.withColumn("n_bytes", n_bytes.cast("bigint")), result
    ).drop(digest_col, entry_col)


def _find_repeats_by_text(
    texts: DataFrame, min_bytes: int, seed_bytes: int, block_runs: int
) -> DataFrame:
    """Return each distinct text's ``digest``, its first ``owner``, and the ``runs`` of offsets where repeats start."""
    text_offsets = _assign_text_offsets(texts)
    regions = _find_candidate_regions(texts, text_offsets.rows, min_bytes)
    prefix_bytes = min(seed_bytes, min_bytes)
    seeds = regions.rows.mapInArrow(
        partial(suffixes.seed_runs, seed_bytes=prefix_bytes),
        "key int, doc bigint, offset int, bytes binary",
    )
    ranked = _rerank(
        seeds, partial(suffixes.spell_seeds, seed_bytes=prefix_bytes), block_runs
    )
    regions.discard()
    ranks = _resolve_pending_ranks(ranked.rows)
    active_tables = [ranked]
    while prefix_bytes < min_bytes:
        step = min(prefix_bytes, min_bytes - prefix_bytes)
        sorted_ranks = ranks.repartition("doc").sortWithinPartitions(
            F.col("doc") + F.col("offset")
        )
        pairs = ScratchTable(
            sorted_ranks.mapInArrow(
                partial(suffixes.pair_ranks, step=step), f"{_RUN_SCHEMA}, key bigint"
            )
        )
        for table in active_tables:
            table.discard()
        # If the first occurrences of both halves are contiguous, the full substring first occurs there too.
        is_contiguous = F.col("key") == step
        ranked = _rerank(
            pairs.rows.filter(~is_contiguous), suffixes.spell_pairs, block_runs // 2 + 1
        )
        ranks = (
            pairs.rows.filter(is_contiguous)
            .drop("key")
            .unionByName(_resolve_pending_ranks(ranked.rows))
        )
        active_tables = [pairs, ranked]
        prefix_bytes += step
    repeats = materialize(
        text_offsets.rows.join(_group_runs_by_text(ranks), "doc", "left")
    )
    for table in (text_offsets, *active_tables):
        table.discard()
    return repeats


def _assign_text_offsets(texts: DataFrame) -> ScratchTable:
    """Materialize each distinct text's first ``owner`` and its global start offset as ``doc``."""
    distinct = texts.groupBy("digest").agg(
        F.min("owner").alias("owner"), F.max(F.length("bytes")).alias("n_bytes")
    )
    sorted_texts = distinct.orderBy(F.asc_nulls_last("owner"), "digest").withColumn(
        "partition", F.spark_partition_id()
    )
    schema = distinct.select(
        "digest", "owner", F.lit(None).cast("bigint").alias("doc")
    ).schema
    return ScratchTable(sorted_texts.mapInArrow(suffixes.lay_out, schema))


def _find_candidate_regions(
    texts: DataFrame, text_offsets: DataFrame, min_bytes: int
) -> ScratchTable:
    """Materialize all regions of the distinct texts that may contain a duplicate substring of length ``min_bytes``."""
    distinct = texts.select("digest", "bytes").dropDuplicates(["digest"])
    corpus = ScratchTable(distinct.join(text_offsets, "digest").select("doc", "bytes"))
    extract_anchors = partial(suffixes.anchors, min_bytes=min_bytes)
    anchors = ScratchTable(
        corpus.rows.mapInArrow(
            extract_anchors, "key bigint, doc bigint, offset int, length int"
        )
    )
    shared_anchors = _sort_by_key(anchors.rows).mapInArrow(
        suffixes.shared_keys, "doc bigint, offset int, length int"
    )
    candidates = ScratchTable(_group_runs_by_text(shared_anchors))
    anchors.discard()
    extract_regions = partial(suffixes.regions, min_bytes=min_bytes)
    with_texts = corpus.rows.join(candidates.rows, "doc")
    regions = ScratchTable(
        with_texts.mapInArrow(extract_regions, "doc bigint, offset int, bytes binary")
    )
    corpus.discard()
    candidates.discard()
    return regions


def _rerank(runs: DataFrame, spell: Callable, block_runs: int) -> ScratchTable:
    rerank = partial(suffixes.rerank, spell=spell, block_runs=block_runs)
    return ScratchTable(
        _sort_by_key(runs).mapInArrow(
            rerank, f"{_RUN_SCHEMA}, block bigint, pending binary"
        )
    )


def _resolve_pending_ranks(ranked: DataFrame) -> DataFrame:
    """Assign each pending position the minimum rank across all blocks, and propagate it to that position's repeats."""
    pending = ranked.filter("pending IS NOT NULL")
    non_pending = ranked.filter("pending IS NULL")
    min_ranks = pending.groupBy("pending").agg(F.min("rank").alias("rank"))
    rank_updates = join_dimension(pending.drop("rank"), min_ranks, "pending").filter(
        "rank < doc + offset"
    )
    provisional = (
        non_pending.filter("block IS NOT NULL")
        .unionByName(rank_updates)
        .drop("pending")
    )
    corrected = (
        provisional.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(suffixes.follow_ranks, _RUN_SCHEMA)
    )
    return (
        non_pending.filter("block IS NULL").select(corrected.columns).union(corrected)
    )


def _sort_by_key(runs: DataFrame) -> DataFrame:
    return runs.repartitionByRange("key", "doc", "offset").sortWithinPartitions("key")


def _group_runs_by_text(runs: DataFrame) -> DataFrame:
    return (
        runs.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("offset", "length")).alias("runs"))
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text_bytes(text), 256))
