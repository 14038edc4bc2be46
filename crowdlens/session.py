"""The Spark session settings that the jobs are tuned for."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These affect query plans, never results. Jobs run in any session and leave its configuration unchanged.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Keep block sizes accurate enough to detect skew in shuffles with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen on the wide feature tables emits methods over 8,000 bytes, which the JVM never JIT-compiles.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to the spark-submit value."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_core_count(spark: SparkSession) -> int:
    """Return the application's default parallelism, used as its number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that is compute-heavy relative to its data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )


def task_count(
    spark: SparkSession, row_count: int, fewest_per_task: int, most_per_task: int
) -> int:
    """Return the number of tasks for ``row_count`` rows: one per core, adjusted for the rows-per-task bounds."""
    parallelism = min(get_core_count(spark), row_count // fewest_per_task)
    return max(1, parallelism, math.ceil(row_count / most_per_task))
