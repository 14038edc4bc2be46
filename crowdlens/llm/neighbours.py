"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted by balanced clustering of a bounded sample and linked in a graph that every task holds in memory.
Each vector is assigned to its nearest centroid's posting list, and replicated to a few more if it is near a boundary.
A query traverses the graph and probes only the lists whose centroids are within a ratio of the nearest one's distance.

The required ratio depends on the data, so each search calibrates it: a sample of the queries is answered by brute
force, and the smallest ratio that reaches the target recall on that sample is used for all queries.

Neighbouring lists are stored together as a cell. A vector or query is shuffled once per cell, regardless of how many
of the cell's lists it needs, and cells are cogrouped with their queries in tiles of bounded size. For a heavily
duplicated vector (e.g. a third of all rows), only the few copies that can win the tie-break are scored.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.kernels.arrays import to_matrix
from crowdlens.llm.kernels import postings
from crowdlens.llm.kernels.postings import CentroidGraph, RoutingRule
from crowdlens.llm.saved import load_parameters, require_empty_folder, save_parameters
from crowdlens.llm.texts import sample_by_key_hash, broadcast_value
from crowdlens.operators.joins import TILE_KEYS, partition_into_tiles
from crowdlens.operators.rows import top_n_per_key
from crowdlens.session import task_count
from crowdlens.sources.scratch import ScratchTable, materialize
from crowdlens.sources.tables import create_small_dataframe

# Total number of vector elements (rows x dimensions) on one side of a tile.
TILE_ELEMENTS = 1 << 22

_ENTRY_SCHEMA = "id bigint, vector {vector}, cell bigint, lists array<int>"
_TOP_K_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_PROBE_RATIOS = (*(1 + 0.005 * 1.15**step for step in range(50)), math.inf)
_MIN_LISTS = 3
# Posting lists are balanced, so one that exceeds this multiple of the mean size likely contains duplicates.
_LIST_CAPACITY_FACTOR = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` (``query_id``, 1-based ``rank``, ``id``, ``score``), probe ratio and measured recall."""

    neighbours: DataFrame
    ratio: float
    measured_recall: float


@dataclass(frozen=True)
class PostingIndex:
    """An index of all valid ``vectors``, with one row in ``entries`` per vector and assigned cell.

    A cell groups ``cell_lists`` posting lists. ``graph`` is None if the index is empty.
    """

    vectors: DataFrame
    entries: DataFrame
    graph: CentroidGraph | None
    list_sizes: np.ndarray
    cell_lists: int = 1

    def search(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float = 0.96,
        trial_queries: int = 256,
        tile_rows: int | None = None,
    ) -> SearchResult:
        """Find the top ``count`` vectors by inner product for each query (``id``, ``vector``), excluding its own id.

        Each query gets ``count`` results unless the index has fewer. Scores are exact, in double precision, and ties
        go to the smaller id. Queries that fail the validation in ``build_index`` return no rows. Recall is
        measured on at most ``trial_queries`` queries. ``tile_rows`` affects only the execution plan.
        """
        dim = self.graph.centroids.shape[1] - 1 if self.graph else 0
        valid_queries = _prepare_vectors(queries, dim)
        if not valid_queries.measures["count"]:
            return SearchResult(
                _explode_with_rank(
                    create_small_dataframe(queries.sparkSession, [], _TOP_K_SCHEMA)
                ),
                1.0,
                1.0,
            )
        query_sample = sample_by_key_hash(
            valid_queries.rows, "id", valid_queries.measures["count"], trial_queries
        ).toArrow()
        rule, measured_recall = self._calibrate(query_sample, count, target_recall)
        log.info(
            "Lists within %.3f of the nearest give a recall of %.3f",
            rule.ratio,
            measured_recall,
        )
        routed = _route_vectors(valid_queries.rows, self.graph, rule, self.cell_lists)
        probes, entries = partition_into_tiles(
            routed, self.contenders(count), tile_rows or _rows_per_tile(dim)
        )
        tiles = probes.groupBy(*TILE_KEYS).cogroup(entries.groupBy(*TILE_KEYS))
        partial_top_k = tiles.applyInArrow(
            lambda left, right: postings.top_k_in_tile(left, right, count),
            _TOP_K_SCHEMA,
        )
        return SearchResult(
            _explode_with_rank(_merge_top_k(partial_top_k, count)),
            rule.ratio,
            measured_recall,
        )

    def contenders(self, count: int) -> DataFrame:
        """Return candidate entries, pruning duplicates in oversized lists that cannot reach any query's top ``count``.

        Identical vectors tie, so only their ``count`` smallest ids are needed, plus one in case the query is among them.
        """
        oversized_lists = np.flatnonzero(
            self.list_sizes * len(self.list_sizes)
            > _LIST_CAPACITY_FACTOR * self.list_sizes.sum()
        )
        if not len(oversized_lists):
            return self.entries
        is_skewed = F.col("cell").isin(
            np.unique(oversized_lists // self.cell_lists).tolist()
        )
        top_entries = top_n_per_key(
            self.entries.filter(is_skewed),
            ["vector", "lists"],
            [F.col("id")],
            count + 1,
        )
        return self.entries.filter(~is_skewed).union(
            materialize(top_entries.drop("place"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the index to a new folder so it can be reused after the application exits."""
        require_empty_folder(spark, folder)
        self.vectors.write.parquet(f"{folder}/vectors")
        self.entries.write.parquet(f"{folder}/entries")
        graph_params = self.graph._asdict() if self.graph else {}
        save_parameters(
            spark,
            folder,
            list_sizes=self.list_sizes,
            cell_lists=self.cell_lists,
            **graph_params,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PostingIndex:
        """Load a saved index, raising ``FileNotFoundError`` if it is missing or partially written."""
        params = load_parameters(spark, folder)
        graph = None
        if "centroids" in params:
            centroids, starts, links = (
                np.array(params[name]) for name in ("centroids", "starts", "links")
            )
            graph = CentroidGraph(centroids, starts, links, params["longest"])
        vectors, entries = (
            spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "entries")
        )
        return cls(
            vectors,
            entries,
            graph,
            np.array(params["list_sizes"], np.int64),
            params["cell_lists"],
        )

    def _calibrate(
        self, query_sample: pa.Table, count: int, target_recall: float
    ) -> tuple[RoutingRule, float]:
        """Return the routing rule with the smallest ratio that reaches ``target_recall``, and its measured recall."""
        partial_top_k = self.vectors.mapInArrow(
            partial(postings.scan_everything, queries=query_sample, count=count),
            _TOP_K_SCHEMA,
        )
        ground_truth = materialize(
            _explode_with_rank(_merge_top_k(partial_top_k, count)).select(
                "query_id", "id"
            )
        )
        by_neighbour = self.entries.join(ground_truth, "id").groupBy("query_id", "id")
        neighbour_lists = by_neighbour.agg(F.flatten(F.collect_list("lists"))).collect()
        ids = np.asarray(query_sample["id"])
        vectors = to_matrix(query_sample["vector"])
        has_enough_entries = self.list_sizes > count
        for ratio in _PROBE_RATIOS if has_enough_entries.any() else [math.inf]:
            rule = RoutingRule(
                True, ratio, _MIN_LISTS, len(has_enough_entries), has_enough_entries
            )
            query_indices, selected_lists = postings.select_lists(
                vectors, self.graph, rule
            )
            probed = set(zip(ids[query_indices].tolist(), selected_lists.tolist()))
            n_missed = sum(
                all((query_id, list_id) not in probed for list_id in lists)
                for query_id, _, lists in neighbour_lists
            )
            measured_recall = 1 - n_missed / max(len(neighbour_lists), 1)
            if measured_recall >= target_recall:
                break
        return rule, measured_recall


def build_index(
    vectors: DataFrame,
    sample_rows: int = 100_000,
    max_lists: int = 16_384,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
) -> PostingIndex:
    """Index all n valid rows (``id``, ``vector``) into roughly sqrt(n) posting lists.

    Only centroid fitting uses a sample, of at most ``sample_rows`` rows. Each vector is assigned to up to
    ``replicas`` lists whose centroids are within ``boundary_ratio`` times the distance to its nearest centroid.

    A row is dropped if its id is null, or if its vector is null, zero, contains a null or non-finite value, or
    differs from the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    dim_counts = (
        vectors.filter(_is_valid_vector())
        .groupBy(F.size("vector").alias("width"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    valid_vectors = _prepare_vectors(vectors, most_common.width if most_common else 0)
    n_vectors = valid_vectors.measures["count"]
    if not n_vectors:
        empty_entries = create_small_dataframe(
            vectors.sparkSession,
            [],
            _ENTRY_SCHEMA.format(**dict(valid_vectors.rows.dtypes)),
        )
        return PostingIndex(valid_vectors.rows, empty_entries, None, np.zeros(0))
    sample = sample_by_key_hash(
        valid_vectors.rows, "id", n_vectors, sample_rows
    ).toArrow()
    n_lists = min(math.isqrt(n_vectors), max_lists)
    graph = postings.build_graph(
        to_matrix(sample["vector"]),
        n_lists,
        math.sqrt(valid_vectors.measures["longest"]),
    )
    n_cells = task_count(
        vectors.sparkSession,
        n_vectors * replicas,
        1_000,
        _rows_per_tile(most_common.width),
    )
    lists_per_cell = math.ceil(len(graph.centroids) / n_cells)
    entries = _route_vectors(
        valid_vectors.rows,
        graph,
        RoutingRule(False, boundary_ratio, 1, replicas),
        lists_per_cell,
    )
    list_sizes = np.zeros(len(graph.centroids), dtype=np.int64)
    for list_id, entry_count in (
        entries.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .collect()
    ):
        list_sizes[list_id] = entry_count
    return PostingIndex(valid_vectors.rows, entries, graph, list_sizes, lists_per_cell)


def _rows_per_tile(dim: int) -> int:
    return math.ceil(TILE_ELEMENTS / dim)


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _is_valid_vector() -> Column:
    return (
        F.col("id").isNotNull() & (_squared_norm() > 0) & (_squared_norm() < math.inf)
    )


def _prepare_vectors(vectors: DataFrame, dim: int) -> ScratchTable:
    valid_vectors = vectors.filter(_is_valid_vector() & (F.size("vector") == dim))
    deduplicated = valid_vectors.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.min("vector").alias("vector")
    )
    return ScratchTable(
        deduplicated, count=F.count("*"), longest=F.max(_squared_norm())
    )


def _route_vectors(
    vectors: DataFrame, graph: CentroidGraph, rule: RoutingRule, lists_per_cell: int
) -> DataFrame:
    graph_bc = broadcast_value(vectors.sparkSession, graph)
    schema = _ENTRY_SCHEMA.format(**dict(vectors.dtypes))
    routed = vectors.mapInArrow(
        lambda batches: postings.route_to_cells(
            batches, graph_bc.value, rule, lists_per_cell
        ),
        schema,
    )
    return materialize(routed)


def _merge_top_k(partial_top_k: DataFrame, count: int) -> DataFrame:
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(partial(postings.merge_best, count=count), _TOP_K_SCHEMA)


def _explode_with_rank(top_k: DataFrame) -> DataFrame:
    exploded = top_k.select(
        "query_id", "scores", F.posexplode("ids").alias("place", "id")
    )
    return exploded.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "id",
        F.get("scores", "place").alias("score"),
    )
