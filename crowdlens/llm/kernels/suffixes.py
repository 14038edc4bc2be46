"""Ranking of corpus suffixes by their byte prefixes, using run-length encoded positions.

A run covers ``length`` consecutive positions, starting at ``offset`` in the text that begins at corpus position
``doc``. ``rank`` is the rank of its first position and increases by one for each subsequent position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.llm.kernels.blocks import (
    slice_by_size,
    mark_run_starts,
    columns_to_numpy,
    first_occurrence_indices,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_rows,
    find_runs,
    slice_texts_by_bytes,
    rebatch_by_keys,
)
from crowdlens.llm.kernels.words import to_binary_array, get_bytes_and_offsets

RUN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "offset": pa.int32(), "length": pa.int32(), "rank": pa.int64()}
)

_POSITION_SORT_KEYS = [("doc", "ascending"), ("offset", "ascending")]
_PARTITION_BITS = 44
_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


def lay_out(batches: Batches) -> Batches:
    """Assign each text in a sorted ``partition`` its corpus position ``doc``, with a one-byte gap between texts."""
    next_offset = 0
    for batch in batches:
        partition, n_bytes = columns_to_numpy(batch, "partition", "n_bytes")
        starts = next_offset + lengths_to_offsets(n_bytes + 1)
        next_offset = starts[-1]
        doc = (partition.astype(np.int64) << _PARTITION_BITS) + starts[:-1]
        yield batch.select(["digest", "owner"]).append_column("doc", pa.array(doc))


def anchors(batches: Batches, min_bytes: int) -> Batches:
    """Key substrings of length ``min_bytes`` by minimizer. A substring with a unique key has no duplicates."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        (doc,) = columns_to_numpy(batch, "doc")
        for text_idx, start, length, key in _find_minimizer_runs(
            data, offsets, min_bytes, max(1, 2 * min_bytes // 5)
        ):
            offset = (start - offsets[text_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": key,
                    "doc": doc[text_idx],
                    "offset": offset,
                    "length": length.astype(np.int32),
                }
            )


def shared_keys(batches: Batches) -> Batches:
    """Filter rows sorted by ``key`` to those with a duplicate key.

    The first and last rows of each batch are always kept, as their keys may also occur in an adjacent batch.
    """
    for batch in batches:
        is_key_boundary = np.append(
            mark_run_starts(*columns_to_numpy(batch, "key")), False
        )
        is_key_boundary[0] = False
        yield batch.drop_columns("key").filter(
            ~(is_key_boundary[:-1] & is_key_boundary[1:])
        )


def regions(batches: Batches, min_bytes: int) -> Batches:
    """Extract the regions of each text that are covered by the substrings in its ``runs``."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["bytes"]):
            data, offsets = get_bytes_and_offsets(batch["bytes"][rows])
            text_idx, start, end = _find_covered_spans(batch["runs"][rows], min_bytes)
            region_bytes = to_binary_array(
                data[
                    _spans_to_mask(
                        len(data), offsets[text_idx] + start, offsets[text_idx] + end
                    )
                ],
                end - start,
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"][rows].take(text_idx),
                    "offset": start,
                    "bytes": region_bytes,
                }
            )


def seed_runs(batches: Batches, seed_bytes: int) -> Batches:
    """Split regions into runs of seeds that share a minimizer, used as the ``key`` that co-locates equal seeds."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        doc, region_offset = columns_to_numpy(batch, "doc", "offset")
        for region_idx, start, length, key in _find_minimizer_runs(
            data, offsets, seed_bytes, max(1, 2 * seed_bytes // 5)
        ):
            n_bytes = length + seed_bytes - 1
            yield pa.record_batch(
                {
                    "key": (key >> 16).astype(np.int32),
                    "doc": doc[region_idx],
                    "offset": (
                        region_offset[region_idx] + start - offsets[region_idx]
                    ).astype(np.int32),
                    "bytes": to_binary_array(
                        data[concat_ranges(start, n_bytes)], n_bytes
                    ),
                }
            )


def spell_seeds(runs: pa.RecordBatch, seed_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Expand a batch from ``seed_runs``, returning the run lengths and the seed at each position."""
    data, offsets = get_bytes_and_offsets(runs["bytes"])
    length = np.diff(offsets) - seed_bytes + 1
    return (
        length,
        np.lib.stride_tricks.sliding_window_view(data, seed_bytes)[
            concat_ranges(offsets[:-1], length)
        ],
    )


def pair_ranks(batches: Batches, step: int) -> Batches:
    """Pair each rank with the rank ``step`` bytes ahead. A run's ``key`` is the second rank minus the first.

    The input contains only duplicate runs, sorted by position. Any other position is a first occurrence, whose
    rank equals its position. A pair of first occurrences is itself a first occurrence and is omitted.
    """
    for runs in rebatch_by_keys(batches, ["doc"]):
        doc, offset, length, rank = columns_to_numpy(runs, *RUN_SCHEMA.names)
        start = doc + offset
        first_idx, n_runs = find_runs(
            start - rank, start - lengths_to_offsets(length)[:-1]
        )
        doc, lag, end, start = (
            doc[first_idx],
            (start - rank)[first_idx],
            (start + length)[first_idx + n_runs - 1],
            start[first_idx],
        )

        boundaries = np.unique(np.concatenate([start, end, start - step, end - step]))
        pair_positions = np.stack([boundaries[:-1], boundaries[:-1] + step])
        run_idx = np.searchsorted(start, pair_positions, "right") - 1
        is_duplicate = (run_idx >= 0) & (pair_positions < end[run_idx])
        ranks = pair_positions - np.where(is_duplicate, lag[run_idx], 0)
        doc = doc[np.where(is_duplicate[0], run_idx[0], run_idx[1])]
        columns = [
            column[is_duplicate.any(axis=0)]
            for column in (doc, pair_positions[0] - doc, np.diff(boundaries), *ranks)
        ]
        yield pa.record_batch(columns[:-1], schema=RUN_SCHEMA).append_column(
            "key", pa.array(columns[-1] - columns[-2])
        )


def spell_pairs(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Expand a batch from ``pair_ranks``, returning the run lengths and the rank pair at each position."""
    length, rank, key = columns_to_numpy(runs, "length", "rank", "key")
    return length, np.column_stack(
        [concat_ranges(rank, length), concat_ranges(rank + key, length)]
    )


def rerank(batches: Batches, spell: Callable, block_runs: int) -> Batches:
    """Set each position's rank to the first position with the same value, as computed by ``spell``.

    Input runs must be sorted by ``key``. First occurrences are normally omitted. A block's first and last keys
    may span other blocks, so their ranks are provisional: these runs are tagged with their ``block`` ID, and
    their first occurrences are also emitted, with their values in ``pending``.
    """
    for block in rebatch_by_rows(batches, block_runs):
        runs = block.sort_by(_POSITION_SORT_KEYS).combine_chunks().to_batches()[0]
        key, doc, offset = columns_to_numpy(runs, "key", "doc", "offset")
        length, values = spell(runs)
        position = concat_ranges(doc + offset, length)
        doc = np.repeat(doc, length)
        rank = position[first_occurrence_indices(values)]
        is_provisional = np.repeat((key == key.min()) | (key == key.max()), length)
        is_first = rank == position
        block_id = pa.scalar(position[0])

        for mask, block_tag in (
            (~is_first & ~is_provisional, pa.scalar(None, pa.int64())),
            (~is_first & is_provisional, block_id),
        ):
            duplicates = _encode_runs(doc[mask], position[mask], rank[mask])
            duplicates = duplicates.append_column(
                "block", pa.repeat(block_tag, len(duplicates))
            )
            yield duplicates.append_column(
                "pending", pa.nulls(len(duplicates), pa.binary())
            )
        idx = np.flatnonzero(is_first & is_provisional)
        first_occurrences = pa.record_batch(
            [doc[idx], position[idx] - doc[idx], np.ones_like(idx), rank[idx]],
            schema=RUN_SCHEMA,
        )
        first_occurrences = first_occurrences.append_column(
            "block", pa.repeat(block_id, len(idx))
        )
        yield first_occurrences.append_column(
            "pending", to_binary_array(values[idx], np.full(len(idx), values[0].nbytes))
        )


def follow_ranks(batches: Batches) -> Batches:
    """Replace each rank that points to a position in a run of the same ``block`` with that position's rank."""
    for runs in rebatch_by_keys(batches, ["block"]):
        doc, offset, length, rank = columns_to_numpy(
            runs.sort_by(_POSITION_SORT_KEYS), *RUN_SCHEMA.names
        )
        position = concat_ranges(doc + offset, length)
        rank = concat_ranges(rank, length)
        idx = np.searchsorted(position, rank)
        yield _encode_runs(
            np.repeat(doc, length),
            position,
            np.where(position[idx] == rank, rank[idx], rank),
        )


def cut_repeats(texts: pa.Array, runs: pa.Array, min_bytes: int) -> dict:
    """Remove the substrings in ``runs`` from each text, returning their merged spans and the remaining bytes."""
    data, offsets = get_bytes_and_offsets(texts)
    text_idx, start, end = _find_covered_spans(runs, min_bytes)
    n_removed = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    remaining_bytes = data[
        ~_spans_to_mask(len(data), offsets[text_idx] + start, offsets[text_idx] + end)
    ]
    return {
        "n_removed": n_removed,
        "removed": group_into_lists(
            pa.StructArray.from_arrays([start, end], ["start", "end"]),
            text_idx,
            len(texts),
        ),
        "kept": to_binary_array(remaining_bytes, np.diff(offsets) - n_removed),
    }


def _encode_runs(
    doc: np.ndarray, position: np.ndarray, rank: np.ndarray
) -> pa.RecordBatch:
    starts, length = find_runs(position - rank, position - np.arange(len(position)))
    return pa.record_batch(
        [doc[starts], position[starts] - doc[starts], length, rank[starts]],
        schema=RUN_SCHEMA,
    )


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield the text index, start, length and hash of each run of sliding windows that share a minimizer.

    A window's minimizer is its ``ngram_size``-byte substring with the smallest hash, so identical windows have
    the same minimizer.
    """
    chunk_starts = np.arange(0, len(data) - window_size + 1, _CHUNK_BYTES)
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for chunk_slice in slice_by_size(np.ones_like(chunk_starts), 16):
        chunk_runs = []
        for chunk_start in chunk_starts[chunk_slice]:
            chunk = data[
                chunk_start : chunk_start + _CHUNK_BYTES + window_size - 1
            ] * np.uint64(_MULTIPLIER)
            hashes = _sliding_window_reduce(chunk, ngram_size, _combine_hashes)
            indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_window_reduce(
                indexed_hashes,
                window_size - ngram_size + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            is_run_start = mark_run_starts(minimizers)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(is_run_start)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            chunk_runs.append(
                (
                    chunk_start + run_starts,
                    np.diff(run_starts, append=len(is_run_start)),
                    hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64),
                )
            )
        start, length, key = map(np.concatenate, zip(*chunk_runs))
        text_idx = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + window_size <= offsets[text_idx + 1]
        yield [column[in_bounds] for column in (text_idx, start, length, key)]


def _sliding_window_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``window_size`` values by repeated doubling. The combined subwindows may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(_MULTIPLIER, covered, 1 << 64)) + right


def _find_covered_spans(
    runs: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the byte windows of each row's ``runs`` into maximal spans, returning row index, start and end."""
    row_prefix = np.asarray(pc.list_parent_indices(runs)).astype(np.int64) << 32
    offset, length = (
        np.asarray(runs.flatten().field(name)) for name in ("offset", "length")
    )
    starts = np.sort(row_prefix + offset)
    ends = np.sort(row_prefix + offset + length + window_size - 1)
    has_gap = np.ones(len(starts) + 1, dtype=bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
