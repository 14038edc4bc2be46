"""Bounded-hop reachability from sources to targets, without enumerating the neighbour pairs of hubs.

A breadth-first search (BFS) from every source would emit one row for each pair of a hub's neighbours. Instead,
the searches from sources skip all hubs, and each hub runs its own search that skips hubs of higher degree.
A shortest path either avoids all hubs or splits into two paths at its highest-degree hub, so the combined
result is exact, as in landmark labelling (Akiba, Iwata and Yoshida, 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.values import hash_key
from crowdlens.operators.graph.edges import symmetrize_edges
from crowdlens.operators.joins import salted_join, join_dimension, with_group_aggregates
from crowdlens.operators.rows import top_n_per_key
from crowdlens.sources.scratch import ScratchTable, materialize

HUB_DEGREE = 32


@dataclass(frozen=True)
class _HubIndex:
    """Distances to hubs in ``gates`` (hub, source, hops_in) and from hubs in ``beyond`` (hub, target, hops_out)."""

    gates: DataFrame
    beyond: DataFrame


@dataclass(frozen=True)
class Reachability:
    """BFS results for a set of sources, queryable as target lists, source-target pairs or target counts."""

    max_hops: int
    direct: DataFrame
    hubs: _HubIndex | None

    @classmethod
    def search(
        cls,
        edges: DataFrame,
        sources: DataFrame,
        targets: DataFrame,
        max_hops: int,
        hub_degree: int = HUB_DEGREE,
    ) -> Reachability:
        """Search to a depth of ``max_hops``. Sources and targets each hold distinct ``vertex`` values.

        Vertices with a degree above ``hub_degree`` are hubs. The threshold affects performance, not the result.
        """
        if max_hops < 1:
            raise ValueError(f"The hop limit must be at least 1, got {max_hops}")
        simple_edges = (
            symmetrize_edges(edges.select("src", "dst")).filter("src != dst").distinct()
        )
        adjacency = ScratchTable(
            with_group_aggregates(simple_edges, "dst", F.count("*").alias("degree")),
            largest=F.max("degree"),
        )
        sources = sources.toDF("source")
        targets = targets.toDF("target")
        roots = sources.withColumn("ceiling", F.lit(hub_degree))
        if (adjacency.measures["largest"] or 0) <= hub_degree:
            distances = _breadth_first_search(roots, adjacency.rows, max_hops).drop(
                "ceiling"
            )
            return cls(
                max_hops,
                join_dimension(distances, targets, "target", "left_semi"),
                None,
            )

        hubs = (
            adjacency.rows.filter(F.col("degree") > hub_degree)
            .select("dst", "degree")
            .distinct()
        )
        distances = materialize(
            _breadth_first_search(roots.union(hubs), adjacency.rows, max_hops)
        )
        direct = distances.filter(F.col("ceiling") == hub_degree).drop("ceiling")
        hub_distances = distances.filter(F.col("ceiling") > hub_degree).drop("ceiling")
        inbound = join_dimension(
            hub_distances.toDF("hub", "source", "hops_in"),
            sources,
            "source",
            "left_semi",
        )
        outbound = join_dimension(
            hub_distances.toDF("hub", "target", "hops_out"),
            targets,
            "target",
            "left_semi",
        )
        direct = join_dimension(direct, targets, "target", "left_semi")
        return cls(
            max_hops, direct, _HubIndex(materialize(inbound), materialize(outbound))
        )

    def lists(self, min_hops: int) -> DataFrame:
        """Return the sorted ``targets`` at least ``min_hops`` from each ``source``, omitting sources with none.

        Targets reached via hubs are collected once per equivalence class (sources with the same hub distances)
        and joined back to the individual sources after the last shuffle.
        """

        def collect_targets(df: DataFrame, key: str) -> DataFrame:
            is_far = F.col("hops") >= min_hops
            far, near = (
                F.flatten(F.collect_list(F.when(mask, F.col("targets"))))
                for mask in (is_far, ~is_far)
            )
            return df.groupBy(key).agg(
                F.array_except(far, near).alias("far"), near.alias("near")
            )

        target_lists = collect_targets(
            self.direct.withColumn("targets", F.array("target")), "source"
        )
        if self.hubs:
            source_classes, class_inbound = _group_by_hub_distances(
                self.hubs.gates, "source", "hops_in"
            )
            targets_by_hop = self.hubs.beyond.groupBy("hub", "hops_out").agg(
                F.collect_list("target").alias("targets")
            )
            # The union adds no targets, but keeps a row for each class whose hubs reach none.
            reachable = self._through_hubs(
                class_inbound, targets_by_hop, 0
            ).unionByName(class_inbound, allowMissingColumns=True)
            class_lists = collect_targets(reachable, "source_class")
            null_to_empty = {
                name: F.coalesce(name, F.array()) for name in ("far", "near")
            }
            direct_lists = materialize(
                target_lists.join(source_classes, "source", "full").withColumns(
                    null_to_empty
                )
            )
            joined = salted_join(
                direct_lists,
                class_lists.toDF("source_class", "hub_far", "hub_near"),
                "source_class",
                spread_by="source",
            )
            far = F.array_except(
                F.concat("far", "hub_far"), F.concat("near", "hub_near")
            )
            target_lists = (
                direct_lists.filter("source_class IS NULL")
                .select("source", "far")
                .union(joined.select("source", far))
            )
        # Drop empty lists with a generator, because a row filter would evaluate each list twice.
        non_empty = F.filter(
            F.array(F.sort_array("far")), lambda targets: F.size(targets) > 0
        )
        return target_lists.select("source", F.explode(non_empty).alias("targets"))

    def farthest_pairs(self) -> DataFrame:
        """Return the (``source``, ``target``) pairs whose shortest path has exactly ``max_hops`` edges.

        Pairs connected via hubs are computed per source class and expanded after the last shuffle.
        """
        direct = self.direct.filter(F.col("hops") == self.max_hops).select(
            "source", "target"
        )
        if not self.hubs:
            return direct
        source_classes, class_inbound = _group_by_hub_distances(
            self.hubs.gates, "source", "hops_in"
        )
        reachable = self._through_hubs(
            class_inbound, self.hubs.beyond, self.max_hops
        ).select("source_class", "target")
        class_pairs = self._without_shortcuts(reachable.distinct(), class_inbound)
        direct_targets = self.direct.groupBy("source").agg(
            F.collect_list("target").alias("known")
        )
        expanded = salted_join(
            materialize(source_classes.join(direct_targets, "source", "left")),
            class_pairs,
            "source_class",
            "source",
        )
        hub_only_pairs = expanded.filter(
            ~F.array_contains("known", F.col("target")).eqNullSafe(True)
        )
        return self._without_shortcuts(direct, self.hubs.gates).union(
            hub_only_pairs.select("source", "target")
        )

    def summary(self) -> DataFrame:
        """Return ``target_cnt`` and the ``nearest`` target for each ``source`` that reaches targets besides itself.

        ``hops`` is the distance to the nearest target. Ties are broken by the smallest target ID.
        """
        paths = self.direct.filter("source != target")
        counts = paths.selectExpr("source", "1L AS found")
        if self.hubs:
            # Keep two targets per hub, since the closest one may be the source itself.
            closest = top_n_per_key(
                self.hubs.beyond, ["hub"], [F.col("hops_out"), F.col("target")], 2
            )
            hub_paths = self._through_hubs(self.hubs.gates, closest, 0).filter(
                "source != target"
            )
            paths = paths.union(hub_paths.select(paths.columns))
            counts = counts.union(self._hub_counts())
        nearest = paths.select(
            "source", F.struct("hops", F.col("target").alias("nearest")).alias("best")
        )
        return (
            counts.unionByName(nearest, allowMissingColumns=True)
            .groupBy("source")
            .agg(F.sum("found").alias("target_cnt"), F.min("best").alias("best"))
            .filter("target_cnt > 0")
            .select("source", "target_cnt", "best.*")
        )

    def _without_shortcuts(self, pairs: DataFrame, inbound: DataFrame) -> DataFrame:
        """Drop the (source or source class, target) pairs that a hub connects in fewer than ``max_hops`` hops."""
        pairs = materialize(pairs)
        hub_paths = join_dimension(
            pairs.join(inbound, pairs.columns[0]), self.hubs.beyond, ["hub", "target"]
        )
        shorter_paths = hub_paths.filter(
            F.col("hops_in") + F.col("hops_out") < self.max_hops
        )
        return pairs.join(shorter_paths, pairs.columns, "left_anti")

    def _through_hubs(
        self, inbound: DataFrame, outbound: DataFrame, min_hops: int
    ) -> DataFrame:
        """Join inbound and outbound paths on their hub, keeping total ``hops`` from ``min_hops`` to ``max_hops``."""
        remaining_hops = self.max_hops - F.col("hops_out")
        valid_hops_in = F.sequence(
            F.greatest(remaining_hops - (self.max_hops - min_hops), F.lit(0)),
            remaining_hops,
        )
        exploded = outbound.withColumn("hops_in", F.explode(valid_hops_in))
        join_key = F.struct("hub", "hops_in")
        sides = (
            side.withColumn("gate", join_key).drop("hub", "hops_in")
            for side in (inbound, exploded)
        )
        joined = salted_join(*sides, "gate", spread_by=inbound.columns[0])
        return joined.withColumn("hops", F.col("gate.hops_in") + F.col("hops_out"))

    def _hub_counts(self) -> DataFrame:
        """Count the targets each source reaches via hubs, with a -1 row for each one it also reaches directly.

        Vertices with the same hub distances are equivalent, so the joins run on equivalence classes. For each
        source class, the targets of its primary hub (the one reaching the most) are counted without being
        enumerated. Its secondary hubs add only the targets that the primary hub misses.
        """
        source_classes, class_inbound = _group_by_hub_distances(
            self.hubs.gates, "source", "hops_in"
        )
        target_classes, class_outbound = _group_by_hub_distances(
            self.hubs.beyond, "target", "hops_out"
        )
        class_keys = ["source_class", "target_class"]
        in_range = F.col("hops_in") + F.col("hops_out") <= self.max_hops
        counts_by_hop = class_inbound.join(
            self.hubs.beyond.groupBy("hub", "hops_out").count(), "hub"
        ).filter(in_range)
        counts_by_hub = counts_by_hop.groupBy("source_class", "hub", "hops_in").agg(
            F.sum("count").alias("found")
        )
        primary_hubs = materialize(
            top_n_per_key(
                counts_by_hub, ["source_class"], [F.desc("found"), F.col("hub")], 1
            )
        )
        secondary_hubs = class_inbound.join(
            primary_hubs, ["source_class", "hub"], "left_anti"
        )
        secondary_paths = salted_join(
            materialize(secondary_hubs), class_outbound, "hub", spread_by="source_class"
        )
        secondary_pairs = materialize(
            secondary_paths.filter(in_range).select(class_keys).distinct()
        )

        def mark_counted(pairs: DataFrame) -> DataFrame:
            paths = join_dimension(
                join_dimension(pairs, primary_hubs, "source_class"),
                class_outbound,
                ["hub", "target_class"],
                "left",
            )
            return paths.withColumn("counted", in_range.eqNullSafe(True))

        uncounted = join_dimension(
            mark_counted(secondary_pairs).filter("NOT counted"),
            target_classes.groupBy(class_keys[1]).count(),
            class_keys[1],
        )
        totals = primary_hubs.select("source_class", "found").union(
            uncounted.select("source_class", "count")
        )
        totals = totals.groupBy("source_class").agg(F.sum("found").alias("found"))
        direct = mark_counted(
            join_dimension(
                join_dimension(self.direct, source_classes, "source"),
                target_classes,
                "target",
            )
        )
        double_counted = join_dimension(
            direct,
            secondary_pairs.withColumn("matched", F.lit(True)),
            class_keys,
            "left",
        ).filter("counted OR matched")
        source_totals = join_dimension(source_classes, totals, "source_class").select(
            "source", "found"
        )
        return source_totals.union(double_counted.selectExpr("source", "-1L AS found"))


def _breadth_first_search(
    roots: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return every ``target`` and its distance in ``hops`` (0 to ``max_hops``) per ``source`` and ``ceiling``.

    Each search skips vertices whose ``degree`` exceeds its ``ceiling``. An edge leads to the next level or to
    one of the last two, so deduplication checks only those, and each level is materialized at most once.
    """
    levels = [roots.selectExpr("source", "ceiling", "source AS target", "0 AS hops")]
    for hops in range(1, max_hops + 1):
        neighbours = levels[-1].withColumnRenamed("target", "src").join(edges, "src")
        frontier = neighbours.filter("degree <= ceiling AND dst != source").selectExpr(
            "source", "ceiling", "dst AS target", f"{hops} AS hops"
        )
        if hops > 1:
            recent_visits = reduce(DataFrame.union, levels[1:][-2:], frontier).groupBy(
                "source", "ceiling", "target"
            )
            frontier = recent_visits.agg(F.min("hops").alias("hops")).filter(
                F.col("hops") == hops
            )
        levels.append(materialize(frontier) if hops < max_hops else frontier)
    return reduce(DataFrame.union, levels)


def _group_by_hub_distances(
    distances: DataFrame, vertex_col: str, hops_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group vertices with equal hub distances; return the vertex-to-class mapping and each class's distances."""
    class_col = f"{vertex_col}_class"
    profile = F.sort_array(F.collect_list(F.struct("hub", hops_col))).alias("profile")
    members = materialize(
        distances.groupBy(vertex_col)
        .agg(profile)
        .withColumn(class_col, hash_key(F.col("profile")))
    )
    return (
        members.select(vertex_col, class_col),
        members.select(class_col, F.inline("profile")).distinct(),
    )
