"""Community detection on edge files, with every level of the hierarchy saved."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators.graph.louvain import GainCriterion, Level, find_levels
from crowdlens.sources.edge_files import (
    accepted_edges,
    parse_lines,
    read_lines,
    rejected_lines,
)
from crowdlens.sources.scratch import materialize
from crowdlens.sources.tables import create_small_dataframe
from crowdlens.sources.workspace import Workspace

MEMBER_SCHEMA = "level int, vertex bigint, community bigint, modularity double"

log = logging.getLogger(__name__)


def detect_communities(
    workspace: Workspace,
    input_path: str,
    delimiter: str = ",",
    gain: GainCriterion = GainCriterion(),
) -> DataFrame:
    """Find Louvain communities in edge files; return each vertex's community at each level.

    Output is written under ``communities``. Rejected lines go to ``malformed``. The ``vertices``, ``edges``,
    ``members`` and ``modularity`` tables are partitioned by ``level`` and appended to one level at a time.
    """
    spark = workspace.spark
    output_dir = workspace.path("communities")
    parsed_lines = parse_lines(read_lines(spark, input_path), delimiter)
    malformed_metrics = Observation()
    malformed_lines = rejected_lines(parsed_lines).observe(
        malformed_metrics, F.count("*").alias("lines")
    )
    malformed_lines.write.parquet(f"{output_dir}/malformed", mode="overwrite")
    log.info(
        "Set aside %d malformed lines of %s", malformed_metrics.get["lines"], input_path
    )

    undirected_edges = accepted_edges(parsed_lines).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "weight"
    )
    edges = materialize(
        undirected_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    for level in find_levels(edges, gain):
        _save_level(spark, level, output_dir)
        log.info("Level %d has modularity %.6f", level.number, level.modularity)
    members = spark.read.schema(MEMBER_SCHEMA).parquet(f"{output_dir}/members")
    return members.select("level", "vertex", "community", "modularity")


def _save_level(spark: SparkSession, level: Level, output_dir: str) -> None:
    """Write one Louvain level. The first overwrites each table to remove stale partitions from earlier runs."""
    tables = {
        "vertices": level.vertices,
        "edges": level.edges,
        "members": level.members.withColumn("modularity", F.lit(level.modularity)),
        "modularity": create_small_dataframe(
            spark, [(level.modularity,)], "modularity double"
        ),
    }
    for name, df in tables.items():
        writer = df.withColumn("level", F.lit(level.number)).write.partitionBy("level")
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{output_dir}/{name}", mode="append" if level.number else "overwrite"
        )
