"""Near-duplicate text detection using SimHash fingerprints indexed by BK-trees.

Fingerprints are deduplicated first, so a group of exact duplicates is a single node regardless of its size. Distinct
fingerprints are bucketed by subsets of their bits, so that any two within the Hamming radius share a bucket. Buckets
are grouped into shards, with one BK-tree per bucket. A shard's trees are joined to all of its probes, by broadcast
when the trees are small and by shuffle otherwise. A skewed shard is split into blocks of bounded size, and every pair
of its blocks is compared, so no edge is missed. Tasks emit spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.llm.kernels import hamming
from crowdlens.llm.kernels.hamming import BITS
from crowdlens.llm.texts import apply_kernel, text_bytes, temp_column_name
from crowdlens.operators.graph.components import find_component_roots
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.sources.scratch import ScratchTable, materialize

BLOCK_NODES = 4096
BROADCAST_NODES = 200_000

_FOREST_TYPE = (
    "struct<buckets:array<bigint>,fingerprints:array<bigint>,slots:array<bigint>>"
)


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Return each row with its text column replaced by ``fingerprint`` (bigint) and ``component_id``.

    A shingle is ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased; a shorter text is one
    shingle. Null texts and texts without words have fingerprint 0. Fingerprints within Hamming distance ``max_bits``
    are connected, and ``component_id`` is the smallest ``key`` in the connected component (null only if all keys are).
    All rows are preserved, including duplicates. Existing columns with the output names are overwritten.
    """
    hashed = materialize(
        docs.withColumn("fingerprint", _compute_simhash(text, shingle_words)).drop(
            text, "component_id"
        )
    )
    representatives = _find_group_representatives(
        hashed.select("fingerprint", F.col(key).alias("member")), max_bits
    )
    return join_dimension(
        hashed,
        representatives.withColumnRenamed("first", "component_id"),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per ``group_near_duplicates`` group.

    The row with the smallest ``key`` is kept, with nulls last. Ties are broken by stored row order.
    """
    hash_col, member_col, first_col = (
        temp_column_name(prefix) for prefix in ("fingerprint", "member", "first")
    )
    sort_key = F.struct(
        F.isnull(key).alias("late"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = materialize(
        docs.withColumns(
            {hash_col: _compute_simhash(text, shingle_words), member_col: sort_key}
        )
    )
    representatives = _find_group_representatives(
        hashed.select(hash_col, member_col).toDF("fingerprint", "member"), max_bits
    )
    retained_ids = representatives.select(
        F.col("first.row").alias(first_col)
    ).distinct()
    return hashed.join(
        retained_ids, F.col(member_col)["row"] == F.col(first_col), "left_semi"
    ).drop(hash_col, member_col)


def find_hamming_edges(
    fingerprints: DataFrame,
    count: int,
    max_bits: int,
    block_nodes: int = BLOCK_NODES,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return spanning edges (``src``, ``dst``) of the graph of pairs within Hamming distance ``max_bits``.

    ``fingerprints`` holds ``count`` distinct bigints in its ``fingerprint`` column. ``block_nodes`` and
    ``broadcast_nodes`` affect only the execution plan.
    """
    masks = build_bucket_masks(count, max_bits)
    n_nodes = count * len(masks)
    masked = fingerprints.select(
        "fingerprint", F.explode(typed_literal(masks, "array<bigint>")).alias("mask")
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shard = F.pmod(bucket, 2 * n_nodes // block_nodes + 1)
    members = masked.select("fingerprint", bucket.alias("bucket"), shard.alias("shard"))
    with_block_counts = with_group_aggregates(
        members, "shard", F.ceil(F.count("*") / block_nodes).alias("blocks")
    )
    block = F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
    blocks = with_block_counts.groupBy("shard", block).agg(
        F.collect_list(F.struct("bucket", "fingerprint")).alias("members")
    )
    trees = materialize(
        blocks.mapInArrow(
            hamming.grow_blocks, f"shard bigint, block bigint, forest {_FOREST_TYPE}"
        )
    )

    target_block = F.explode(F.sequence(F.lit(0), "block")).alias("block")
    probes = trees.select("shard", target_block, F.col("forest").alias("probes"))
    tiles = probes.join(
        F.broadcast(trees) if n_nodes <= broadcast_nodes else trees, ["shard", "block"]
    )
    return materialize(
        tiles.mapInArrow(
            partial(hamming.link_blocks, radius=max_bits), "src bigint, dst bigint"
        )
    )


def build_bucket_masks(count: int, max_bits: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``max_bits`` match under at least one.

    The bits are split into ``max_bits + bands_per_mask`` bands, and each mask selects ``bands_per_mask`` of them.
    More bands mean more masks but smaller buckets, so the number of bands grows with the fingerprint ``count``.
    """
    if not 0 <= max_bits < BITS:
        raise ValueError(f"max_bits must lie between 0 and {BITS - 1}")
    bands_per_mask = next(
        (n for n in (1, 2) if count <= 64 * 2 ** (BITS * n // (max_bits + n))), 3
    )
    bands = [
        sum(1 << bit for bit in range(band, BITS, max_bits + bands_per_mask))
        for band in range(max_bits + bands_per_mask)
    ]
    return [
        mask - 2**BITS if mask >> (BITS - 1) else mask
        for mask in map(sum, combinations(bands, bands_per_mask))
    ]


def _compute_simhash(text: str, shingle_words: int) -> Column:
    kernel = partial(hamming.fingerprints, shingle_words=shingle_words)
    return apply_kernel(kernel, [text_bytes(text)], "fingerprint bigint")["fingerprint"]


def _find_group_representatives(members: DataFrame, max_bits: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the smallest ``member`` of its connected component as ``first``."""
    distinct = ScratchTable(
        members.groupBy("fingerprint").agg(F.min("member").alias("member")),
        count=F.count("*"),
    )
    roots = find_component_roots(
        find_hamming_edges(distinct.rows, distinct.measures["count"], max_bits)
    )
    with_roots = distinct.rows.join(
        roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    )
    grouped = with_group_aggregates(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        "root",
        F.min("member").alias("first"),
    )
    return materialize(grouped.select("fingerprint", "first"))
