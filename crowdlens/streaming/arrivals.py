"""Merge a stream of incoming files into a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdlens.sources.merged import UpsertTable


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory of Parquet files and its streaming trigger settings.

    With ``poll_seconds`` the job polls indefinitely; otherwise it stops after processing the available files.
    A backlog is one micro-batch unless ``files_per_batch`` splits it, so that an interruption loses less work.
    With ``settle`` the job compacts all deltas when it finishes, so the table can be read as plain Parquet.
    """

    input_path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    settle: bool = False

    def merge_into(
        self,
        table: UpsertTable,
        schema: str,
        merge_batch: Callable[[DataFrame, str], object],
    ) -> DataFrame:
        """Call ``merge_batch(batch_df, step_id)`` on each batch of unprocessed files; return the table's contents.

        The streaming checkpoint is stored in the table's directory, next to the committed steps, so the two
        cannot be reset independently. A batch that is replayed after a restart keeps the same ``step_id``.
        """
        table.recover()
        reader = table.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = reader.parquet(self.input_path).writeStream.option(
            "checkpointLocation", f"{table.path}/_progress"
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: merge_batch(batch_df, f"batch-{batch_id}")
        )
        writer.trigger(**trigger).start().awaitTermination()
        if self.settle:
            table.compact(settle=True)
        return table.read()
