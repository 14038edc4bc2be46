"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.session import get_shuffle_partition_count

TILE_KEYS = ["cell", "left_block", "right_block"]
FILTER_WORDS = 1 << 20


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with at most one row per key.

    Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed partitions.
    Skew join optimization requires a shuffle on both sides, which Spark skips for a dimension that was just
    grouped by the join key. Passing its keys through a generator forces that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    value_cols = [name for name in dimension.columns if name not in join_keys]
    return facts.join(
        dimension.select(F.inline(F.array(F.struct(*join_keys))), *value_cols),
        join_keys,
        how,
    )


def with_group_aggregates(
    df: DataFrame, on: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without moving a whole group to one task as a window would."""
    return join_dimension(df, df.groupBy(on).agg(*aggregates), on, "left")


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, on: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Keep every row whose ``on`` value occurs in ``keys``, plus some false positives, without shuffling ``df``.

    Use this before an exact join; ``on`` must have the same type on both sides. The keys are broadcast as a
    Bloom filter of at most ``num_words`` 64-bit words, which must be a power of two. The false positive rate
    is about 10% at twelve keys per word and rises with more keys.
    """
    word_index = F.xxhash64(on).bitwiseAND(num_words - 1).alias("filter_word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({salt}, `{on}`) & 63))" for salt in range(3)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("filter_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "filter_word")
    return probed.filter(F.col("filter_bits").bitwiseAND(bitmask) == bitmask).drop(
        "filter_word", "filter_bits"
    )


def salted_join(
    skewed: DataFrame, other: DataFrame, on: str, spread_by: str, block_rows: int = 256
) -> DataFrame:
    """Run a salted inner join for high fan-out keys, which Spark's size-based skew detection misses.

    The rows of ``skewed`` that share a key are salted by ``spread_by`` into blocks of about
    ``block_rows`` rows, and the matching rows of ``other`` are replicated to each block.
    """
    block_counts = _block_counts(skewed, on, block_rows, "blocks")
    salted = join_dimension(skewed, block_counts, on).withColumn(
        "block", _salt(spread_by, "blocks")
    )
    replicated = join_dimension(other, block_counts, on).withColumn(
        "block", _explode_salts("blocks")
    )
    join_keys = [on, "block"]
    num_partitions = get_shuffle_partition_count(skewed.sparkSession)
    salted, replicated = (
        side.drop("blocks").repartition(num_partitions, *join_keys)
        for side in (salted, replicated)
    )
    return salted.join(replicated, join_keys).drop("block")


def partition_into_tiles(
    left: DataFrame, right: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate two (``id``, ``cell``) tables so each left-right pair in a cell shares exactly one tile.

    A tile holds at most roughly ``block_rows`` rows per side, regardless of cell size. Cells missing from
    either side are dropped. Both results are partitioned by ``TILE_KEYS``.
    """
    block_counts = _block_counts(left, "cell", block_rows, "left_blocks").join(
        _block_counts(right, "cell", block_rows, "right_blocks"), "cell"
    )
    num_partitions = get_shuffle_partition_count(left.sparkSession)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Spark underestimates the size of rows exploded across cells; a left join prevents broadcasting them.
        return (
            join_dimension(df, block_counts, "cell", "left")
            .withColumn(f"{side}_block", _salt("id", f"{side}_blocks"))
            .withColumn(f"{other_side}_block", _explode_salts(f"{other_side}_blocks"))
            .drop("left_blocks", "right_blocks")
            .repartition(num_partitions, *TILE_KEYS)
        )

    return assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")


def _block_counts(
    df: DataFrame, key: str, block_rows: int, output_col: str
) -> DataFrame:
    return df.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias(output_col))


def _salt(spread_by: str, block_count_col: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), block_count_col)


def _explode_salts(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))
