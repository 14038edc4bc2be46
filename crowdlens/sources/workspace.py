"""The directories and databases that a job reads from and publishes to."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.dates import format_iso_day
from crowdlens.sources import files, scratch
from crowdlens.sources.catalog import CatalogTable
from crowdlens.sources.merged import UpsertTable
from crowdlens.sources.partitioned import PartitionedTable
from crowdlens.sources.tables import read_table, read_with_text_keys

LOGGED_REPORT_ROWS = 60
CATALOG_PREFIX = "catalog:"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Reads source tables from ``data_dir`` and writes ``tables``, ``models`` and ``reports`` under ``output_dir``.

    Source and output tables can also use the session catalog: a ``data_dir`` of ``catalog:<database>`` reads
    sources from that database, and partitioned output tables go to the ``publish_to`` database if it is set.
    A qualified table name, such as ``warehouse.push_click``, is resolved through the catalog.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    publish_to: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """Return a workspace whose output directory starts empty and is deleted when the application exits."""
        return cls(spark, data_dir, scratch.new_scratch_path(spark, "workspace"))

    def source(self, name: str) -> DataFrame:
        """Read a source table."""
        if "." in name:
            return self.spark.table(name)
        if self.data_dir.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        return read_table(self.spark, self.data_dir, name)

    def any_table(self, name: str) -> DataFrame:
        """Read ``name`` as a Parquet path, a table in the output directory, or a source table, in that order."""
        path = name if "/" in name else self.path("tables", name)
        if "/" in name or files.exists(self.spark, path):
            return read_with_text_keys(self.spark, path, ["dt"])
        return self.source(name)

    def period(
        self, name: str, first_day: str, last_day: str | None = None
    ) -> DataFrame:
        """Read one day or an inclusive date range from a source table whose ``dt`` is ``yyyy-MM-dd``."""
        return self.source(name).filter(
            F.col("dt").between(
                format_iso_day(first_day), format_iso_day(last_day or first_day)
            )
        )

    def path(self, *parts: str) -> str:
        """Return a path inside the output directory."""
        return "/".join([self.output_dir.rstrip("/"), *parts])

    def table(
        self, name: str, partition_cols: tuple[str, ...] = ("dt",)
    ) -> PartitionedTable | CatalogTable:
        """Return a partitioned output table."""
        if "." in name or self.publish_to:
            return CatalogTable(
                self.spark,
                name if "." in name else f"{self.publish_to}.{name}",
                partition_cols,
            )
        return PartitionedTable(self.spark, self.path("tables", name), partition_cols)

    def merged_table(
        self,
        name: str,
        schema: str,
        partition_col: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> UpsertTable:
        """Return an output table that is maintained by upserts."""
        return UpsertTable(
            self.spark, self.path("tables", name), schema, partition_col, merge_fn
        )

    def model_path(self, name: str, day: str) -> str:
        """Return the directory of the model trained for ``day``."""
        return self.path("models", name, day)

    def reports(self, name: str) -> PartitionedTable:
        """Return a report's history table, partitioned by run date."""
        return PartitionedTable(self.spark, self.path("reports", name))

    def report(self, name: str, day: str, df: DataFrame) -> DataFrame:
        """Overwrite the report's partition for ``day``, log its first rows, and return the saved report."""
        report_df = self.reports(name).replace(df, day)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(LOGGED_REPORT_ROWS):
                log.info("%s: %s", name, row.asDict())
        return report_df
