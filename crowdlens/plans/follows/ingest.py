"""Ingest text exports of the follow graph into a typed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.sources.edge_files import (
    accepted_edges,
    parse_lines,
    read_lines,
    rejected_lines,
    require_well_formed,
)
from crowdlens.sources.tables import require_columns
from crowdlens.sources.workspace import Workspace

EDGE_TABLE = "follow_edge"
QUARANTINE_TABLE = "follow_edge_quarantine"


@dataclass(frozen=True)
class EdgeSource:
    """Edge input config: an ``edge_table`` with integer IDs and weights, or the raw ``edge_line`` text if unset.

    The weight defaults to 1 if it is null or ``weight_column`` is empty. Edges with a null endpoint are dropped.
    """

    edge_table: str | None = None
    src_column: str = "src"
    dst_column: str = "dst"
    weight_column: str = "weight"


def read_follow_edges(
    workspace: Workspace, edges: EdgeSource = EdgeSource()
) -> DataFrame:
    """Read valid edges as ``src``, ``dst`` and ``weight``, where ``src`` follows ``dst``."""
    if edges.edge_table is None:
        return accepted_edges(parse_lines(workspace.source("edge_line")))
    df = workspace.any_table(edges.edge_table)
    require_columns(
        df, filter(None, [edges.src_column, edges.dst_column, edges.weight_column])
    )
    weight = (
        F.coalesce(edges.weight_column, F.lit(1)) if edges.weight_column else F.lit(1)
    )
    cast_columns = [
        column.cast("bigint")
        for column in (F.col(edges.src_column), F.col(edges.dst_column), weight)
    ]
    return df.select(cast_columns).toDF("src", "dst", "weight").dropna()


def ingest_edge_files(
    workspace: Workspace, input_path: str, delimiter: str = ",", strict: bool = False
) -> DataFrame:
    """Load edge files into the edge and quarantine tables; ``strict`` mode fails on any malformed line."""
    return ingest_lines(
        workspace, read_lines(workspace.spark, input_path), delimiter, strict
    )


def ingest_lines(
    workspace: Workspace, lines: DataFrame, delimiter: str = ",", strict: bool = False
) -> DataFrame:
    """Write valid lines to the edge table and quarantine malformed ones with their text and rejection reason.

    In ``strict`` mode a malformed line fails the job before anything is written. Returns each line's ``status``
    and numeric fields, read back from the written tables.
    """
    parsed_lines = parse_lines(lines, delimiter)
    if strict:
        require_well_formed(parsed_lines)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(workspace.path("tables", name), mode="overwrite")
        return workspace.spark.read.schema(df.schema).parquet(
            workspace.path("tables", name)
        )

    edges = write_and_reload(
        EDGE_TABLE,
        parsed_lines.filter(F.col("status") == "ok").drop("line_text", "status"),
    )
    quarantine_df = write_and_reload(
        QUARANTINE_TABLE, rejected_lines(parsed_lines)
    ).drop("line_text")
    return quarantine_df.unionByName(
        edges.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )
