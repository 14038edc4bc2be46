"""Balanced clustering, centroid graph search and top-k inner product search over posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.kernels.arrays import to_matrix
from crowdlens.llm.kernels.blocks import (
    mark_run_starts,
    group_into_lists,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_by_rows,
    find_runs,
)

_POINTS_PER_STEP = 256
_PAIRS_PER_STEP = 1 << 15
_BLOCK_ROWS = 2048


class CentroidGraph(NamedTuple):
    """A nearest-neighbour graph of centroids in CSR format: the neighbours of ``c`` begin at ``links[starts[c]]``.

    Centroids lie in an augmented space whose extra dimension pads every vector's norm to ``longest``. This
    reduces maximum inner product search to nearest-neighbour search (Bachrach et al., 2014).
    """

    centroids: np.ndarray
    starts: np.ndarray
    links: np.ndarray
    longest: float

    def near(
        self, points: np.ndarray, ratio: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search and return the point index, centroid index and distance of every visited pair.

        Results are sorted by point, then distance. A centroid is expanded if it is among the ``beam_width``
        nearest so far or within ``ratio`` times the smallest distance.
        """
        n_centroids = len(self.centroids)
        visited = np.zeros(len(points) * n_centroids, dtype=bool)
        beam_distances = np.full((len(points), beam_width), np.inf)
        frontier = (
            np.arange(len(points))[:, None] * n_centroids
            + np.arange(0, n_centroids, int(np.sqrt(n_centroids)))
        ).ravel()
        results = []
        while len(frontier):
            visited[frontier] = True
            point_idx, centroid_idx = np.divmod(frontier, n_centroids)
            distances = _centroid_distances(
                points, point_idx, self.centroids, centroid_idx
            )
            results.append((point_idx, centroid_idx, distances))
            order = np.lexsort((distances, point_idx))
            rank = _rank_within_groups(point_idx[order])
            new_distances = np.full_like(beam_distances, np.inf)
            new_distances[
                point_idx[order][rank < beam_width], rank[rank < beam_width]
            ] = distances[order][rank < beam_width]
            beam_distances = np.sort(np.hstack([beam_distances, new_distances]))[
                :, :beam_width
            ]
            should_expand = (distances <= beam_distances[point_idx, -1]) | (
                distances / ratio <= beam_distances[point_idx, 0]
            )
            point_idx = point_idx[should_expand]
            centroid_idx = centroid_idx[should_expand]
            degree = np.diff(self.starts)[centroid_idx]
            frontier = (
                np.repeat(point_idx, degree) * n_centroids
                + self.links[concat_ranges(self.starts[centroid_idx], degree)]
            )
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[mark_run_starts(frontier)]
        point_idx, centroid_idx, distances = map(np.concatenate, zip(*results))
        order = np.lexsort((centroid_idx, distances, point_idx))
        return point_idx[order], centroid_idx[order], distances[order]


class RoutingRule(NamedTuple):
    """Settings for assigning a vector to posting lists.

    Selects the lists within ``ratio`` times the smallest distance, at least ``fewest`` and at most ``most``.
    If the ``is_full`` mask is given and flags none of the selected lists, the first flagged list is added.
    """

    as_query: bool
    ratio: float
    fewest: int
    most: int
    is_full: np.ndarray | None = None
    beam: int = 16


def build_graph(
    sample: np.ndarray, n_lists: int, max_norm: float, degree: int = 12
) -> CentroidGraph:
    """Fit about ``n_lists`` balanced clusters to a sample and build an undirected k-NN graph of their centroids.

    Centroids stay in bisection order, so those with similar indices tend to be close together.
    """
    means = _balanced_bisecting_kmeans(
        _augment_vectors(sample, max_norm), n_lists, np.random.default_rng(0)
    )
    centroids = means[np.sort(np.unique(means, axis=0, return_index=True)[1])]
    n_centroids = len(centroids)
    squared_norms = (centroids * centroids).sum(axis=1)
    count = min(degree + 1, n_centroids)
    chunks = np.array_split(centroids, n_centroids // _POINTS_PER_STEP + 1)
    nearest = np.vstack(
        [
            np.argpartition(squared_norms - 2 * chunk @ centroids.T, count - 1)[
                :, :count
            ]
            for chunk in chunks
        ]
    )
    # A ring through all centroids keeps the graph connected.
    targets = np.column_stack([nearest, np.roll(np.arange(n_centroids), -1)])
    sources = np.arange(n_centroids)[:, None]
    source, target = np.divmod(
        np.union1d(sources * n_centroids + targets, targets * n_centroids + sources),
        n_centroids,
    )
    return CentroidGraph(
        centroids, np.searchsorted(source, np.arange(n_centroids + 1)), target, max_norm
    )


def select_lists(
    vectors: np.ndarray, graph: CentroidGraph, rule: RoutingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ``vectors`` to posting lists using ``rule``, returning parallel arrays of row indices and list IDs."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    points = _augment_vectors(vectors, norms if rule.as_query else graph.longest)
    row_idx, list_ids, distances = graph.near(
        points, rule.ratio if rule.most > rule.beam else 1.0, rule.beam
    )
    rank = _rank_within_groups(row_idx)
    is_close = distances / rule.ratio <= distances[np.arange(len(row_idx)) - rank]
    is_selected = (rank < rule.fewest) | is_close & (rank < rule.most)
    row_idx = row_idx[is_selected]
    list_ids = list_ids[is_selected]
    if rule.is_full is None:
        return row_idx, list_ids
    fallback_rows = np.setdiff1d(row_idx, row_idx[rule.is_full[list_ids]])
    return np.append(row_idx, fallback_rows), np.append(
        list_ids, np.full_like(fallback_rows, rule.is_full.argmax())
    )


def route_to_cells(
    batches: Iterator[pa.RecordBatch],
    graph: CentroidGraph,
    rule: RoutingRule,
    lists_per_cell: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each (``id``, ``vector``) row once per assigned ``cell``, with its posting ``lists`` in that cell.

    A cell is a group of ``lists_per_cell`` consecutive posting lists.
    """
    for block in rebatch_by_rows(batches, _POINTS_PER_STEP):
        row_idx, list_ids = select_lists(to_matrix(block["vector"]), graph, rule)
        order = np.lexsort((list_ids, row_idx))
        row_idx = row_idx[order]
        cell_ids = list_ids[order] // lists_per_cell
        list_ids = list_ids[order].astype(np.int32)
        run_starts, run_lengths = find_runs(row_idx, cell_ids)
        lists = group_into_lists(
            list_ids, lengths_to_parent_indices(run_lengths), len(run_starts)
        )
        for start in range(0, len(run_starts), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            replicated = block.take(row_idx[run_starts[chunk]]).append_column(
                "cell", pa.array(cell_ids[run_starts[chunk]])
            )
            yield from replicated.append_column("lists", lists[chunk]).to_batches()


def top_k_in_tile(queries: pa.Table, entries: pa.Table, count: int) -> pa.Table:
    """Apply ``top_k_in_block`` within each posting list and merge the results into one row per query."""
    entry_rows_by_list, entries = (
        _group_rows_by_list(entries),
        entries.select(["id", "vector"]).combine_chunks(),
    )
    results = [top_k_in_block(queries[:0], entries[:0], count)]
    for block in rebatch_by_rows(queries.to_batches(), _BLOCK_ROWS):
        partial_results = [
            top_k_in_block(
                block.take(query_rows),
                entries.take(entry_rows_by_list[list_id][start : start + _BLOCK_ROWS]),
                count,
            )
            for list_id, query_rows in _group_rows_by_list(block).items()
            for start in range(0, len(entry_rows_by_list.get(list_id, ())), _BLOCK_ROWS)
        ]
        if partial_results:
            results.append(_merge_top_k(partial_results, count))
    return pa.concat_tables(results)


def top_k_in_block(queries: pa.Table, entries: pa.Table, count: int) -> pa.Table:
    """Return the ``ids`` and ``scores`` of the top ``count`` entries per ``query_id``, excluding self-matches.

    Candidates are selected with a matrix product, then rescored one dimension at a time so that identical
    vectors get identical scores.
    """
    query_ids = np.asarray(queries["id"])
    entry_ids = np.asarray(entries["id"])
    if not len(query_ids) or not len(entry_ids):
        return _select_top_k(query_ids[:0], entry_ids[:0], np.zeros(0), count)
    query_vectors, entry_vectors = (
        to_matrix(table["vector"]).astype(np.float64) for table in (queries, entries)
    )
    products = query_vectors @ entry_vectors.T
    kth = max(len(entry_vectors) - count - 1, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(entry_vectors, axis=1).max()
    )
    threshold = np.partition(products, kth)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero(
        (products >= threshold[:, None]) & (query_ids[:, None] != entry_ids)
    )
    scores = np.zeros(len(query_idx))
    for x, y in zip(query_vectors.T, entry_vectors.T):
        scores += x[query_idx] * y[entry_idx]
    return _select_top_k(query_ids[query_idx], entry_ids[entry_idx], scores, count)


def scan_everything(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Run a brute-force ``top_k_in_block`` search over a whole partition of entries for a small set of queries."""
    top_k = []
    for block in rebatch_by_rows(batches, _BLOCK_ROWS):
        top_k = [_merge_top_k([*top_k, top_k_in_block(queries, block, count)], count)]
    for table in top_k:
        yield from table.to_batches()


def merge_best(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Merge ``top_k_in_block`` results that are sorted by query, keeping one batch in memory at a time."""
    pending = []
    for batch in batches:
        merged = _merge_top_k([*pending, pa.table(batch)], count)
        yield from merged[:-1].to_batches()
        pending = [merged[-1:]]
    for table in pending:
        yield from table.to_batches()


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = np.asarray(lists.flatten())
    row_idx = np.asarray(pc.list_parent_indices(lists))
    order = np.argsort(list_ids, kind="stable")
    starts, _ = find_runs(list_ids[order])
    return dict(
        zip(list_ids[order][starts].tolist(), np.split(row_idx[order], starts[1:]))
    )


def _merge_top_k(tables: list[pa.Table], count: int) -> pa.Table:
    query_ids = np.concatenate(
        [
            np.repeat(table["query_id"], pc.list_value_length(table["ids"]))
            for table in tables
        ]
    )
    entry_ids, scores = (
        np.concatenate([pc.list_flatten(table[name]) for table in tables])
        for name in ("ids", "scores")
    )
    return _select_top_k(query_ids, entry_ids, scores, count)


def _select_top_k(
    query_ids: np.ndarray, entry_ids: np.ndarray, scores: np.ndarray, count: int
) -> pa.Table:
    order = np.lexsort((entry_ids, -scores, query_ids))
    order = order[mark_run_starts(query_ids[order], entry_ids[order])]
    order = order[_rank_within_groups(query_ids[order]) < count]
    queries, parent_idx = np.unique(query_ids[order], return_inverse=True)
    lists = [
        group_into_lists(values[order], parent_idx, len(queries))
        for values in (entry_ids, scores)
    ]
    return pa.table([queries, *lists], names=["query_id", "ids", "scores"])


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    return np.arange(len(groups)) - np.repeat(*find_runs(groups))


def _augment_vectors(vectors: np.ndarray, norms: np.ndarray | float) -> np.ndarray:
    scaled = vectors.astype(np.float64) / norms
    extra_dim = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dim])


def _centroid_distances(
    points: np.ndarray,
    point_idx: np.ndarray,
    centroids: np.ndarray,
    centroid_idx: np.ndarray,
) -> np.ndarray:
    squared_distances = np.empty(len(point_idx))
    for start in range(0, len(point_idx), 8 * _POINTS_PER_STEP):
        chunk = slice(start, start + 8 * _POINTS_PER_STEP)
        diffs = points[point_idx[chunk]] - centroids[centroid_idx[chunk]]
        squared_distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(squared_distances)


def _balanced_bisecting_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the points using 2-means with fixed cluster sizes, and return the centroids."""
    if n_clusters == 1 or len(points) < 2:
        return points.mean(axis=0, keepdims=True)
    split_idx = max(1, len(points) * (n_clusters // 2) // n_clusters)
    direction = rng.standard_normal(points.shape[1])
    for _ in range(8):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return np.vstack(
        [
            _balanced_bisecting_kmeans(lower, n_clusters // 2, rng),
            _balanced_bisecting_kmeans(upper, n_clusters - n_clusters // 2, rng),
        ]
    )
