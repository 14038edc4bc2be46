"""One iteration of alternating least squares (ALS) for a block of users, given all item factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.kernels.arrays import to_list_array


def solve_symmetric(
    upper_triangles: np.ndarray, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve one small symmetric system per row, given its upper triangle and a ``ridge`` term for its diagonal."""
    count, dim = rhs.shape
    rows, columns = np.triu_indices(dim)
    matrices = np.empty((count, dim, dim))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    # A zero right-hand side solves to zero under any ridge, so use 1 there in case the matrix is singular.
    matrices += np.where(rhs.any(axis=1), ridge, 1.0)[:, None, None] * np.eye(dim)
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]


def solve_normal_equations(
    sums: np.ndarray, gram: np.ndarray, regularisation: float
) -> np.ndarray:
    """Solve the normal equations packed in each row of ``sums``.

    A row holds an upper triangle, a right-hand side and a count of positive scores. The upper triangle of the
    shared Gram matrix, ``gram``, is added to every system.
    """
    return solve_symmetric(
        gram + sums[:, : len(gram)],
        regularisation * sums[:, -1],
        sums[:, len(gram) : -1],
    )


def user_factors(
    batches: Iterator[pa.RecordBatch],
    items: np.ndarray,
    alpha: float,
    regularisation: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the least-squares ``factors`` of each ``user``. All of a user's ``feedback`` must be in one row."""
    for batch, _, factors in _solve_user_factors(batches, items, alpha, regularisation):
        yield pa.record_batch(
            {"user": batch["user"], "factors": to_list_array(factors)}
        )


def item_sums(
    batches: Iterator[pa.RecordBatch],
    items: np.ndarray,
    alpha: float,
    regularisation: float,
) -> Iterator[pa.RecordBatch]:
    """Solve a partition's user factors and yield its partial ``sums`` for the normal equations of each ``item``.

    An extra row after the last item starts with the upper triangle of the user Gram matrix, shared by all items.
    """
    count, rank = items.shape
    sums = np.zeros((count + 1, rank * (rank + 3) // 2 + 1))
    for _, (user, item, score), factors in _solve_user_factors(
        batches, items, alpha, regularisation
    ):
        sums[:count] += _accumulate_normal_equations(
            item, count, factors[user], score, alpha
        )
        sums[count, : -rank - 1] += _gram_upper_triangle(factors)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"item": nonzero_rows, "sums": to_list_array(sums[nonzero_rows])}
    )


def _solve_user_factors(
    batches: Iterator[pa.RecordBatch],
    items: np.ndarray,
    alpha: float,
    regularisation: float,
) -> Iterator[tuple]:
    gram = _gram_upper_triangle(items)
    for batch in batches:
        user = np.asarray(pc.list_parent_indices(batch["feedback"]))
        item, score = map(np.asarray, batch["feedback"].flatten().flatten())
        sums = _accumulate_normal_equations(user, len(batch), items[item], score, alpha)
        yield batch, (user, item, score), solve_normal_equations(
            sums, gram, regularisation
        )


def _accumulate_normal_equations(
    group_ids: np.ndarray,
    count: int,
    fixed_factors: np.ndarray,
    score: np.ndarray,
    alpha: float,
) -> np.ndarray:
    confidence = alpha * np.abs(score)
    preference = score > 0
    columns = np.ascontiguousarray(fixed_factors.T)
    products = (
        confidence * columns[i] * columns[j]
        for i, j in zip(*np.triu_indices(len(columns)))
    )
    sums = [
        np.bincount(group_ids, term, count)
        for terms in (products, preference * (1 + confidence) * columns)
        for term in terms
    ]
    return np.column_stack([*sums, np.bincount(group_ids, preference, count)])


def _gram_upper_triangle(factors: np.ndarray) -> np.ndarray:
    return (factors.T @ factors)[np.triu_indices(factors.shape[1])]
