"""Vector arithmetic on array columns."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column, dim: int) -> Column:
    """Return the dot product in double precision, unrolled so that Spark can use code generation."""
    return reduce(
        add, [left[i].cast("double") * right[i].cast("double") for i in range(dim)]
    )


def l2_norm(vector: Column, dim: int) -> Column:
    """Return the Euclidean norm of a vector with ``dim`` elements."""
    return F.sqrt(dot(vector, vector, dim))


def cosine_similarity(left: Column, right: Column, dim: int) -> Column:
    """Return the cosine similarity of two vectors, or null if either is the zero vector."""
    return F.try_divide(dot(left, right, dim), l2_norm(left, dim) * l2_norm(right, dim))


def l2_normalize(vector: Column, dim: int) -> Column:
    """Scale a non-zero vector to unit length."""
    norm = l2_norm(vector, dim)
    return F.array(*[vector[i] / norm for i in range(dim)])


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors of the same dimension."""
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def weighted_mean(vector: Column, weight: Column, dim: int) -> Column:
    """Aggregate a group's vectors into their weighted mean, or the zero vector if the total weight is 0 or null."""
    means = [
        F.try_divide(F.sum(vector[i].cast("double") * weight), F.sum(weight))
        for i in range(dim)
    ]
    return F.array(*[F.coalesce(mean, F.lit(0.0)) for mean in means])
