"""Graph kernels that run in memory on the edges of a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def contract_partition(
    batches: Iterator[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``find_local_roots`` to a partition of any size, buffering about ``edges_per_block`` edges at a time."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= edges_per_block:
            yield find_local_roots(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield find_local_roots(pa.Table.from_batches(buffer))


def find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``vertex`` to its ``root``, the lowest-ranked vertex of its connected component within the block."""
    ids = np.concatenate([edges["src"], edges["dst"]])
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    _, first_idx, endpoints = np.unique(ranks, return_index=True, return_inverse=True)
    vertices = ids[first_idx]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"vertex": vertices, "root": vertices[parent]})


def propagate_labels_locally(
    edges: pa.Table, first_iteration: int, last_iteration: int
) -> pa.Table:
    """Run label propagation on whole components, returning ``label_<n>`` for each iteration in the inclusive range."""
    vertices, src = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    dst = np.roll(src, edges.num_rows)
    weights = np.tile(edges["weight"], 2)
    n_vertices = len(vertices)
    labels = np.arange(n_vertices)
    result = {"vertex": vertices}
    for iteration in range(1, last_iteration + 1):
        candidates, candidate_idx = np.unique(
            dst * n_vertices + labels[src], return_inverse=True
        )
        total_weights = _sum_by_group(candidate_idx, weights, len(candidates))
        vertex, label = np.divmod(candidates, n_vertices)
        order = np.lexsort((label, total_weights, vertex))
        labels = label[order][np.cumsum(np.bincount(vertex)) - 1]
        if iteration >= first_iteration:
            result[f"label_{iteration}"] = vertices[labels]
    return pa.table(result)


def has_converged(
    modularities: Sequence[float], min_gain: float, max_stalled_pairs: int
) -> bool:
    """Return whether more than ``max_stalled_pairs`` pairs of sweeps improved modularity by at most ``min_gain``.

    ``modularities`` holds the modularity before each sweep.
    """
    return np.count_nonzero(np.diff(modularities[::2]) <= min_gain) > max_stalled_pairs


def alternating_moves(
    edges: pa.Table, min_gain: float, max_stalled_pairs: int
) -> pa.Table:
    """Run Louvain local moves on an entire small graph, using the same rule as the operator of the same name.

    Edges are directed, and each carries the ``name`` of its ``dst`` vertex.
    """
    vertices, first_idx, dst = np.unique(
        edges["dst"], return_index=True, return_inverse=True
    )
    src = np.searchsorted(vertices, edges["src"])
    weight = np.asarray(edges["weight"])
    n_vertices = len(vertices)
    names = np.asarray(edges["name"])[first_idx]
    vertex_idx = np.arange(n_vertices)
    src = np.append(src, vertex_idx)
    dst = np.append(dst, vertex_idx)
    weight = np.append(weight, 0 * vertex_idx)
    degree = _sum_by_group(dst, weight, n_vertices)
    total_weight = weight.sum() or 1
    community = np.argsort(np.argsort(names))
    modularities = []
    while True:
        volume = _sum_by_group(community, degree, n_vertices)
        modularities.append(
            weight[community[src] == community[dst]].sum() / total_weight
            - ((volume / total_weight) ** 2).sum()
        )
        if has_converged(modularities, min_gain, max_stalled_pairs):
            return pa.table(
                {
                    "vertex": vertices,
                    "community": np.sort(names)[community],
                    "node_weight": degree,
                }
            )
        candidates, candidate_idx = np.unique(
            dst * n_vertices + community[src], return_inverse=True
        )
        vertex, target = np.divmod(candidates, n_vertices)
        target_volume = volume[target] - degree[vertex] * (target == community[vertex])
        gain = (
            _sum_by_group(candidate_idx, weight * (src != dst), len(candidates))
            * total_weight
            - degree[vertex] * target_volume
        )
        best = np.lexsort((target, gain, vertex))[np.cumsum(np.bincount(vertex)) - 1]
        sweep_pair, phase = divmod(len(modularities) - 1, 2)
        community = np.where(
            (gain[best] > 0) & ((names >> sweep_pair % 64 & 1) == phase),
            target[best],
            community,
        )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups, dtype=np.int64)
    np.add.at(totals, group_ids, values)
    return totals
