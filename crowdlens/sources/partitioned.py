"""Published Parquet tables with partition-level overwrites."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdlens.session import changed_setting
from crowdlens.sources import files
from crowdlens.sources.tables import read_with_text_keys

# A task writing to this many files at once produces small files and holds too many write buffers.
OPEN_FILE_LIMIT = 10

# Characters escaped as %XX in Hive-style partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_name(keys: tuple[str, ...], values: tuple[str, ...]) -> str:
    """Return the Hive-style name of a partition, such as ``dt=2021-05-01/dtype=1``."""
    if len(values) != len(keys) or not all(values):
        raise ValueError(f"Expected a non-empty value for each of {keys}, got {values}")
    escaped = [
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        for value in values
    ]
    return "/".join(f"{key}={value}" for key, value in zip(keys, escaped))


@contextmanager
def ready_to_write(
    rows: DataFrame, keys: tuple[str, ...], most_partitions: int | None
) -> Iterator[DataFrame]:
    """Prepare ``rows`` for a partitioned write inside the ``with`` block.

    Rebalancing writes each small partition as one file and spreads large ones across many writers. If the data is
    known to span few partitions, no shuffle or sort is needed, since each task can keep one file open per partition.
    """
    if most_partitions is None or most_partitions >= OPEN_FILE_LIMIT:
        yield rows.hint("rebalance", *keys)
    else:
        with changed_setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(OPEN_FILE_LIMIT),
        ):
            yield rows


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the string columns ``keys``, with one directory per partition."""

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ("dt",)

    def load(self, rows: DataFrame, most_partitions: int | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        If the input tasks are well sized, ``most_partitions``, an upper bound on partitions written, can avoid a shuffle.
        """
        with ready_to_write(rows, self.keys, most_partitions) as prepared_df:
            self._swap_in(prepared_df)

    def replace(self, rows: DataFrame, *values: str) -> DataFrame:
        """Overwrite the partition ``values`` with ``rows``, even if empty, and return the stored partition.

        The existing data stays readable until the new data is fully computed, so a failed rerun loses no data.
        """
        data_df = rows.drop(*self.keys)
        partition_path = self._folder(values)
        observation = Observation()
        self._swap_in(
            self._with_keys(
                data_df.observe(observation, F.count("*").alias("rows")), values
            )
        )
        if observation.get["rows"]:
            files.write_text(self.spark, f"{partition_path}/_SUCCESS")
        else:
            data_df.limit(0).write.parquet(partition_path, mode="overwrite")
        return self._with_keys(
            self.spark.read.schema(data_df.schema).parquet(partition_path), values
        )

    def is_complete(self, *values: str) -> bool:
        """Return whether the partition has the ``_SUCCESS`` marker written when ``replace`` completes."""
        return files.exists(self.spark, f"{self._folder(values)}/_SUCCESS")

    def partition(self, *values: str) -> DataFrame:
        """Read a partition written by ``replace``, raising ``FileNotFoundError`` if it is missing or incomplete."""
        if not self.is_complete(*values):
            raise FileNotFoundError(f"No complete partition at {self._folder(values)}")
        return self._with_keys(self.spark.read.parquet(self._folder(values)), values)

    def read(self) -> DataFrame:
        """Read all partitions, with the partition columns as strings."""
        return read_with_text_keys(self.spark, self.path, self.keys)

    def _swap_in(self, rows: DataFrame) -> None:
        writer = rows.write.partitionBy(*self.keys).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def _folder(self, values: tuple[str, ...]) -> str:
        return f"{self.path}/{partition_name(self.keys, values)}"

    def _with_keys(self, rows: DataFrame, values: tuple[str, ...]) -> DataFrame:
        return rows.withColumns(
            {key: F.lit(value) for key, value in zip(self.keys, values)}
        )
