"""Published tables registered in the session catalog."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.session import changed_setting
from crowdlens.sources.partitioned import partition_name, ready_to_write
from crowdlens.sources.scratch import ScratchTable


@dataclass(frozen=True)
class CatalogTable:
    """The catalog-backed equivalent of ``PartitionedTable``. The first write creates table ``name`` if needed."""

    spark: SparkSession
    name: str
    keys: tuple[str, ...] = ("dt",)

    def load(self, rows: DataFrame, most_partitions: int | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        If the input tasks are well sized, ``most_partitions``, an upper bound on partitions written, can avoid a shuffle.
        """
        aligned_df = rows.select(self._columns_for(rows))
        # insertInto ignores the writer option, and static mode would truncate the whole table.
        with (
            changed_setting(
                self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
            ),
            ready_to_write(aligned_df, self.keys, most_partitions) as prepared_df,
        ):
            prepared_df.write.insertInto(self.name, overwrite=True)

    def replace(self, rows: DataFrame, *values: str) -> DataFrame:
        """Overwrite the partition ``values`` with ``rows``, even if empty, and return the stored partition.

        The existing data stays readable until the new data is fully computed.
        """
        keyed_df = rows.withColumns(
            {key: F.lit(value) for key, value in zip(self.keys, values, strict=True)}
        )
        staging_table = ScratchTable(
            keyed_df.select(self._columns_for(keyed_df)).drop(*self.keys)
        )
        escaped = [value.replace("\\", "\\\\").replace("'", "\\'") for value in values]
        partition_spec = ", ".join(
            f"`{key}` = '{value}'" for key, value in zip(self.keys, escaped)
        )
        statement = (
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({partition_spec})".replace(
                "{", "{{"
            ).replace("}", "}}")
        )
        self.spark.sql(
            statement + " SELECT * FROM {content}",
            {"name": self.name},
            content=staging_table.rows,
        )
        staging_table.discard()
        return self.partition(*values)

    def is_complete(self, *values: str) -> bool:
        """Return whether the partition is registered in the catalog, which happens once it is written."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        partitions_df = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        )
        return not partitions_df.filter(
            F.col("partition") == partition_name(self.keys, values)
        ).isEmpty()

    def partition(self, *values: str) -> DataFrame:
        """Read a partition, raising ``FileNotFoundError`` if it is missing."""
        if not self.is_complete(*values):
            raise FileNotFoundError(
                f"{self.name} has no partition {partition_name(self.keys, values)}"
            )
        return self.read().filter(
            reduce(and_, [F.col(key) == value for key, value in zip(self.keys, values)])
        )

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self.spark.table(self.name)

    def _columns_for(self, df: DataFrame) -> list[str]:
        """Create the table from ``df``'s schema if needed, validate its partition keys, and return its columns in order."""
        if not self.spark.catalog.tableExists(self.name):
            df.limit(0).write.partitionBy(*self.keys).saveAsTable(
                self.name, format="parquet"
            )
        actual_keys = tuple(
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        )
        if actual_keys != self.keys:
            raise ValueError(
                f"{self.name} is partitioned by {actual_keys}, not by {self.keys}"
            )
        return self.read().columns
