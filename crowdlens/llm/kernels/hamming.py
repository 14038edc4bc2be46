"""SimHash fingerprints and BK-trees for finding near-duplicates by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from crowdlens.kernels.graphs import find_local_roots
from crowdlens.llm.kernels.blocks import (
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

BITS = 64
SHINGLE_SEED = 42

_PROBES_PER_STEP = 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and the first node of a bucket is its root.

    A node's slot is its parent's index times 65 plus its Hamming distance to the parent. Roots have slot -1.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    slots: np.ndarray


def fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    """Return each text's SimHash ``fingerprint``: the bits set in more than half of its shingle hashes."""
    hashes = [_hash_shingles(text, shingle_words) for text in texts.to_pylist()]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = 256 * lengths_to_parent_indices(shingle_counts)
    fingerprint_bytes = []
    for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        fingerprint_bytes.append(
            np.packbits(
                2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None], axis=1
            )
        )
    return {"fingerprint": np.hstack(fingerprint_bytes).view(np.int64).ravel()}


def build_forest(buckets: np.ndarray, values: np.ndarray) -> BKForest:
    """Bulk-load fingerprints into one BK-tree per bucket, level by level.

    When several fingerprints map to the same slot, the first fills it and the rest are inserted into its subtree.
    """
    order = np.lexsort((values, buckets))
    buckets, values = buckets[order], values[order]
    parents = np.repeat(*find_runs(buckets))
    slots = np.full(len(values), -1)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        target_slots = parents[pending] * (BITS + 1) + _hamming_distance(
            values[pending], values[parents[pending]]
        )
        unique_slots, first_idx, slot_idx = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        slots[pending[first_idx]] = unique_slots
        parents[pending] = pending[first_idx][slot_idx]
        pending = np.delete(pending, first_idx)
    return BKForest(buckets, values, slots)


def search(
    forest: BKForest, buckets: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Search each probe's bucket for other fingerprints within ``radius`` bits, yielding the pairs as 2 x N arrays.

    At a node with distance ``d``, the triangle inequality prunes the search to edges between ``d - radius``
    and ``d + radius``.
    """
    children = np.argsort(forest.slots)
    slots = forest.slots[children]
    searchable_idx = np.flatnonzero(np.isin(buckets, forest.buckets))
    for start in range(0, len(searchable_idx), _PROBES_PER_STEP):
        probe_idx = searchable_idx[start : start + _PROBES_PER_STEP]
        probe = values[probe_idx]
        node = np.searchsorted(forest.buckets, buckets[probe_idx])
        pairs = []
        while len(node):
            distance = _hamming_distance(probe, forest.fingerprints[node])
            pairs.append(
                np.stack([probe, forest.fingerprints[node]])[
                    :, (distance > 0) & (distance <= radius)
                ]
            )
            lo = np.searchsorted(
                slots, node * (BITS + 1) + np.maximum(distance - radius, 0), "left"
            )
            hi = np.searchsorted(
                slots, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right"
            )
            probe = np.repeat(probe, hi - lo)
            node = children[concat_ranges(lo, hi - lo)]
        yield np.hstack(pairs)


def grow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``members`` list with a BK-tree ``forest`` built from it."""
    for batch in batches:
        forests = [
            build_forest(*map(np.asarray, members.values.flatten()))._asdict()
            for members in batch["members"]
        ]
        yield batch.drop_columns("members").append_column("forest", pa.array(forests))


def link_blocks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's ``forest`` for its ``probes``, yielding the fewest match edges that preserve connectivity."""
    for batch in batches:
        for row in zip(batch["forest"], batch["probes"]):
            forest, probes = (
                BKForest(*[np.asarray(field.values) for field in struct.values()])
                for struct in row
            )
            edges = np.empty((2, 0), dtype=np.int64)
            for pairs in search(forest, probes.buckets, probes.fingerprints, radius):
                edges = _spanning_edges(np.hstack([edges, pairs]))
            yield pa.record_batch(list(edges), names=["src", "dst"])


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    src, dst = np.ascontiguousarray(edges)
    vertex, root = map(
        np.asarray,
        find_local_roots(
            pa.table({"src": src, "dst": dst, "src_rank": src, "dst_rank": dst})
        ),
    )
    return np.stack([vertex[vertex != root], root[vertex != root]])
