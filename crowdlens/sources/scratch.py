"""Intermediate tables in the cluster's shared checkpoint directory.

Jobs truncate lineage by writing Parquet here. These tables survive executor loss and give Spark accurate
size statistics, so downstream joins broadcast them only when they really are small. Each application
creates its own subdirectory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crowdlens.session import changed_setting
from crowdlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory; only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(_create_application_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside this application's scratch directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = _create_application_folder(spark, checkpoint_dir)
    return f"{_application_folders[key]}/{prefix}-{uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized as Parquet, with aggregate metrics observed during the write."""

    def __init__(self, df: DataFrame, /, **measures: Column) -> None:
        spark = df.sparkSession
        self._path = new_scratch_path(spark, "table")
        observation = Observation()
        if measures:
            df = df.observe(
                observation,
                *[measure.alias(name) for name, measure in measures.items()],
            )
        df.write.parquet(self._path)
        self.rows: DataFrame = spark.read.schema(df.schema).parquet(self._path)
        self.measures: dict[str, Any] = observation.get if measures else {}

    def discard(self) -> None:
        """Delete the files of a table that will not be read again, such as a previous iteration's state."""
        fs, hadoop_path = files.resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    return ScratchTable(df).rows


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage while preserving the exact partitioning, as MLlib's iterative algorithms expect."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as the result is written, without waiting for garbage collection."""
    return changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _create_application_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a directory under ``parent_dir`` that is deleted when the application exits."""
    app_dir = f"{parent_dir.rstrip('/')}/crowdlens-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir
