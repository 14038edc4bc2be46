"""Consecutive row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a bigint row number as ``output_col``, counting from ``start`` in the given total order.

    The rows are sorted into range partitions and materialized with their index in the partition, so recomputation
    cannot change the numbering. Only the partition sizes are collected to the driver, to compute offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col) % (1 << _ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
        )
    )
    return sorted_df.withColumn(
        output_col, typed_literal(offsets, "array<bigint>")[partition_id] + row_index
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each non-null ``group_col`` value. Scales to groups of any size."""
    numbered = with_global_row_number(df, [group_col, *order_by], output_col)
    with_offsets = with_group_aggregates(
        numbered, group_col, F.min(output_col).alias("group_start")
    )
    return with_offsets.withColumn(
        output_col, F.col(output_col) - F.col("group_start")
    ).drop("group_start")


def with_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``value_col`` as ``total_before``, and its sum as ``group_total``.

    ``order_col`` must be unique within a group. Each window covers only one range partition of a group,
    or one subtotal row per partition.
    """

    def sum_preceding(keys: Sequence[str], sort_col: str) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(running_window) - F.col(value_col)

    partitioned = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias(value_col)
    )
    totals = {
        "range_start": sum_preceding([group_col], "range"),
        "group_total": F.sum(value_col).over(Window.partitionBy(group_col)),
    }
    with_offsets = join_dimension(
        partitioned, subtotals.withColumns(totals).drop(value_col), [group_col, "range"]
    )
    total_before = F.col("range_start") + sum_preceding([group_col, "range"], order_col)
    return with_offsets.withColumn("total_before", total_before).drop(
        "range", "range_start"
    )
