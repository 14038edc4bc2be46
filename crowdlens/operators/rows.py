"""Row filtering, ranking and repartitioning helpers shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import get_core_count


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``."""
    dtypes = dict(df.dtypes)
    finite_checks = [
        f"abs(`{name}`) < double('inf')"
        for name in columns
        if dtypes[name] in ("float", "double")
    ]
    return df.dropna(subset=list(columns)).filter(" AND ".join(finite_checks) or "true")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with their one-based row number in ``place``.

    For small limits, Spark applies the limit both before and after the shuffle, so hot keys shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; return a large one unchanged.

    A small table often has few row groups, which leaves most of its input splits empty.
    """
    num_cores = get_core_count(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df
