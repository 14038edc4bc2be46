"""Helpers for splitting a task's rows into bounded blocks and for indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence of items into slices whose total size exceeds ``target_size`` by at most one item."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return [
        slice(start, stop)
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(block_ids)), len(sizes)]
        )
    ]


def slice_texts_by_bytes(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[slice]:
    """Split a column without nulls into slices of about ``block_bytes`` bytes, keeping each text intact."""
    return slice_by_size(np.asarray(pc.binary_length(texts)), block_bytes)


def blockwise(
    kernel: Callable[..., dict],
    schema: pa.StructType,
    broadcasts: Sequence,
    block_bytes: int,
) -> Callable:
    """Wrap ``kernel`` in a function that takes Arrow columns and processes one block of texts at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], schema)]
        for block in slice_texts_by_bytes(columns[0], block_bytes):
            result = kernel(
                *[column[block] for column in columns],
                *[broadcast.value for broadcast in broadcasts],
            )
            arrays = [pa.array(result[field.name], field.type) for field in schema]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(schema)))
        return pa.concat_arrays(chunks)

    return apply


def rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def rebatch_by_keys(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that rows with the same key stay in one table. Groups must be small."""
    buffer = []
    for batch in batches:
        last_group_start = np.flatnonzero(
            mark_run_starts(*columns_to_numpy(batch, *keys))
        ).max(initial=0)
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns as NumPy arrays."""
    return [np.asarray(table[name]) for name in names]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, count: int
) -> pa.Array:
    """Group values that are sorted by ``parent_indices`` into a column of ``count`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), values
    )


def first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row with identical bytes."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )
    codes = np.asarray(rows.dictionary_encode().indices)
    # Dictionary codes are assigned in order of first appearance.
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))[codes]
