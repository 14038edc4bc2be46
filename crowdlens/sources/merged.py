"""Crash-safe, merge-on-read Parquet tables whose upsert cost scales with the batch size.

Each upsert writes a separate delta, which becomes visible once its commit marker exists. Reads merge the
deltas with the base partitions. Accumulated deltas are compacted: into a single delta while they are small
relative to the affected partitions, and into those partitions once they are large enough to justify a rewrite.

Compaction overwrites its own input, so its output is fully staged first and reapplied after a crash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.sources import files
from crowdlens.sources.partitioned import PartitionedTable
from crowdlens.sources.tables import create_small_dataframe

# Compact deltas into the base partitions once they reach this fraction of the affected partitions' size in bytes.
_COMPACTION_RATIO = 0.25
_COMPACTING = "settling"


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table with an explicit ``schema``, partitioned by the non-null string column ``key``.

    ``combine`` merges the versions of a row, which all have the same ``key``. It must give the same result
    whether applied all at once or incrementally, like sum, min and max.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    max_deltas: int = 8

    def read(
        self,
        partitions: list[str] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read some or all partitions, returning an empty DataFrame if the table was never written.

        ``row_filter`` is applied before the merge shuffle. It must keep either all versions of a row or none.
        """
        delta_paths = self._deltas()
        df = self._stored([self.path, *delta_paths])
        df = df if partitions is None else df.filter(F.col(self.key).isin(partitions))
        df = row_filter(df).select(df.columns) if row_filter else df
        return self.combine(df).select(df.columns) if delta_paths else df

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.key).distinct().collect()]

    def upsert(self, step: str, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` unless ``step`` is committed. Call ``recover`` before reading the table to build updates."""
        self.recover()
        if not self._is_done(step):
            self._replace(
                f"{self.path}/_deltas/step={step}", self.combine(updates_df), self.key
            )
            self._mark_done(step)
        if len(self._deltas()) > self.max_deltas:
            self.compact()

    def compact(self, settle: bool = False) -> None:
        """Compact the deltas. ``settle`` forces them into the base partitions so any Parquet reader sees all data."""
        self.recover()
        if not (delta_paths := self._deltas()):
            return
        affected_paths = {
            f"{self.path}/{name}"
            for delta_path in delta_paths
            for name in self._partition_folders(delta_path)
        }
        delta_bytes = sum(files.size(self.spark, path) for path in delta_paths)
        base_bytes = sum(files.size(self.spark, path) for path in affected_paths)
        step = f"merging-{uuid4().hex}"
        merged_df = self.combine(self._stored(delta_paths))
        if settle or delta_bytes >= _COMPACTION_RATIO * base_bytes:
            step = f"{_COMPACTING}-{uuid4().hex}"
            merged_df = self.read(self.partitions_of(merged_df))
        self._replace(f"{self.path}/_staged", merged_df)
        files.write_text(self.spark, f"{self.path}/_staged/_step-{step}")
        self.recover()

    def recover(self) -> None:
        """Apply any compaction that is fully staged but not yet committed."""
        names = files.list_names(self.spark, f"{self.path}/_staged")
        step = next(
            (
                name.removeprefix("_step-")
                for name in names
                if name.startswith("_step-")
            ),
            None,
        )
        if step is None or self._is_done(step):
            return
        staged_df = self.spark.read.schema(self.schema).parquet(f"{self.path}/_staged")
        if step.startswith(_COMPACTING):
            PartitionedTable(self.spark, self.path, (self.key,)).load(staged_df)
            staged_df = staged_df.limit(0)
        self._replace(
            f"{self.path}/_deltas",
            staged_df.withColumn("step", F.lit(step)),
            "step",
            self.key,
        )
        self._mark_done(step)

    def _deltas(self) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/_deltas")
        steps = [
            name.removeprefix("step=") for name in names if name.startswith("step=")
        ]
        return [
            f"{self.path}/_deltas/step={step}" for step in steps if self._is_done(step)
        ]

    def _stored(self, paths: list[str]) -> DataFrame:
        empty_df = create_small_dataframe(self.spark, [], self.schema).limit(0)
        dfs = [
            self.spark.read.schema(self.schema).parquet(path)
            for path in paths
            if self._partition_folders(path)
        ]
        # Spark writes empty-string keys to the null partition, so restore them on read.
        return reduce(DataFrame.unionByName, dfs, empty_df).fillna("", [self.key])

    def _partition_folders(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, directory)
            if name.startswith(f"{self.key}=")
        ]

    def _replace(self, directory: str, df: DataFrame, *keys: str) -> None:
        df.write.partitionBy(*keys).option("partitionOverwriteMode", "static").parquet(
            directory, mode="overwrite"
        )

    def _is_done(self, step: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_done/{step}")

    def _mark_done(self, step: str) -> None:
        files.write_text(self.spark, f"{self.path}/_done/{step}")
