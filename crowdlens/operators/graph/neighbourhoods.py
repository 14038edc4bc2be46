"""A weighted graph partitioned once for message passing, in which every vertex aggregates its neighbours' states.

A naive iteration shuffles every arc three times: to join the state of its ``src``, to aggregate by ``dst`` and
state, and to select the best per ``dst``. Here the arcs are partitioned by ``dst`` and never reshuffled:

* When there are few enough vertices, their states are broadcast.
* Otherwise a vertex's state is sent once to each partition that contains any of its arcs. To limit replication,
  vertices are co-located if they have the same ``anchor``, the minimum hash in their neighbourhood.

This would put all of a hub's incoming arcs in one partition. To avoid that skew, these arcs are stored separately
and partitioned by ``src``, and Spark partially aggregates their messages before each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.graph.edges import weighted_arcs
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.session import task_count
from crowdlens.sources.scratch import ScratchTable


@dataclass(frozen=True)
class PartitioningConfig:
    """Size thresholds for broadcasting and skew handling. They never affect results."""

    broadcast_vertices: int = 500_000
    hub_arcs: int = 50_000


class Neighbourhoods:
    """Context manager that caches a graph's partitioned arcs.

    ``vertices`` holds the ``node_weight`` of each ``vertex``, and ``weight`` is their sum. With
    ``own_state``, every vertex also receives its own state through an extra zero-weight self-loop.
    """

    def __init__(
        self,
        edges: DataFrame,
        layout: PartitioningConfig = PartitioningConfig(),
        own_state: bool = False,
    ) -> None:
        self._arcs = ScratchTable(weighted_arcs(edges), size=F.count("*"))
        degrees = F.sum("weight").alias("node_weight"), F.count("*").alias("arcs")
        anchor = F.min(F.least(F.hash("src"), F.hash("dst"))).alias("anchor")
        self._hub_arcs = layout.hub_arcs
        self._vertices = ScratchTable(
            self._arcs.rows.groupBy("dst")
            .agg(*degrees, anchor)
            .withColumn("is_hub", F.col("arcs") > layout.hub_arcs),
            size=F.count("*"),
            hubs=F.count_if("is_hub"),
            weight=F.sum("node_weight"),
        )
        self.vertices = self._vertices.rows.selectExpr("dst AS vertex", "node_weight")
        self.weight: int = self._vertices.measures["weight"] or 0
        self._broadcasts = self._vertices.measures["size"] <= layout.broadcast_vertices
        arc_count = self._arcs.measures["size"]
        num_partitions = task_count(
            edges.sparkSession,
            arc_count,
            fewest_per_task=10_000,
            most_per_task=2_000_000,
        )
        # Spark would reshuffle both sides of a join if they had a single partition.
        self._tasks = num_partitions if self._broadcasts else max(num_partitions, 2)
        self._parts = self._lay_out(own_state)

    def __enter__(self) -> Neighbourhoods:
        for df in self._parts.values():
            # The planner only uses a cached table's partitioning once the cache is materialized.
            df.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_: object) -> None:
        for df in reversed(self._parts.values()):
            df.unpersist()
        self._arcs.discard()
        self._vertices.discard()

    def addressed(self, states: DataFrame) -> DataFrame:
        """Add the ``tasks`` that need each ``vertex``'s state, unless the column exists or states are broadcast."""
        if self._broadcasts or "tasks" in states.columns:
            return states
        return self._parts["routes"].join(
            states.repartition(self._tasks, "vertex").hint("shuffle_hash"), "vertex"
        )

    def poll(
        self,
        states: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        by_task: bool = False,
    ) -> DataFrame:
        """Send each ``vertex``'s state, one small row of ``states``, along its arcs and aggregate the messages.

        ``aggregate`` groups the messages by ``dst``. A message has the arc's ``src``, ``dst`` and ``weight``,
        the ``node_weight`` and ``task`` of ``dst``, and the state of ``src``. Set ``by_task`` if every grouping
        key includes ``task``, which avoids shuffling the messages.
        """
        states = self.addressed(states).withColumnRenamed("vertex", "src")
        if self._broadcasts:
            states, join_keys = F.broadcast(states), ["src"]
        else:
            replicated = states.withColumn("task", F.explode("tasks")).drop("tasks")
            states = replicated.repartitionById(self._tasks, "task").hint(
                "shuffle_hash"
            )
            join_keys = ["task", "src"]
        messages = self._parts["ordinary"].join(states, join_keys)
        result = aggregate(
            messages
            if by_task or self._broadcasts
            else messages.repartition(self._tasks, "dst")
        )
        if "to hubs" in self._parts:
            return result.union(
                aggregate(
                    self._parts["to hubs"]
                    .join(states, join_keys)
                    .withColumn("task", F.lit(0))
                )
            )
        return result

    def _lay_out(self, own_state: bool) -> dict[str, DataFrame]:
        arcs, vertices, tables = self._arcs.rows, self._vertices.rows, {}
        if own_state:
            arcs = arcs.union(vertices.selectExpr("dst AS src", "dst", "0L AS weight"))
        partition_key = F.col("dst")
        if not self._broadcasts:
            vertices = with_group_aggregates(
                vertices, "anchor", (F.sum("arcs") <= self._hub_arcs).alias("fits")
            )
            partition_key = F.when(F.col("fits"), F.col("anchor")).otherwise(
                partition_key
            )
        arcs = join_dimension(
            arcs,
            vertices.select(
                "dst", "node_weight", "is_hub", partition_key.alias("place")
            ),
            "dst",
        )
        arcs = arcs.withColumn(
            "task", F.expr(f"pmod(hash(if(is_hub, src, place)), {self._tasks})")
        ).drop("place")
        non_hub_arcs, hub_arcs = (
            arcs.filter(condition).drop("is_hub")
            for condition in ("NOT is_hub", "is_hub")
        )
        if self._vertices.measures["hubs"]:
            tables["to hubs"] = hub_arcs.repartitionById(self._tasks, "task")
        if self._broadcasts:
            return {
                "ordinary": non_hub_arcs.repartition(
                    self._tasks, "dst"
                ).sortWithinPartitions("dst"),
                **tables,
            }
        tables["ordinary"] = non_hub_arcs.repartitionById(
            self._tasks, "task"
        ).sortWithinPartitions("dst")
        routes = reduce(
            DataFrame.union,
            [df.select("src", "task").distinct() for df in tables.values()],
        )
        by_vertex = (
            routes.toDF("vertex", "task")
            .repartition(self._tasks, "vertex")
            .groupBy("vertex")
        )
        return {
            **tables,
            "routes": by_vertex.agg(F.sort_array(F.collect_set("task")).alias("tasks")),
        }
