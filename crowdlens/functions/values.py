"""Scalar validation and arithmetic expressions that never raise on dirty data."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: Column | str) -> Column:
    """Return true for numbers that are neither NaN nor infinite, and null for null input."""
    return F.abs(column) < math.inf


def is_binary(column: str) -> Column:
    """Return true for 0 and 1, the only valid values of a label or flag."""
    return F.col(column).isin(0, 1)


def is_non_empty(column: str) -> Column:
    """Return true for strings that are neither null nor empty."""
    return F.col(column) != ""


def is_account_number(column: str) -> Column:
    """Return true for ASCII digit strings that parse to a positive 64-bit integer, which excludes guest users."""
    text = F.col(column)
    return text.rlike(r"\A[0-9]+\z") & (text.try_cast("bigint") > 0)


def parse_canonical_long(column: str) -> Column:
    """Parse a 64-bit integer in canonical form (no padding or leading zeros), returning null otherwise."""
    parsed = F.col(column).try_cast("bigint")
    return F.when(parsed.cast("string") == F.col(column), parsed)


def binarize(column: str, threshold: float) -> Column:
    """Return 1 if the value is above ``threshold`` and 0 otherwise, including for null."""
    return F.when(F.col(column) > threshold, 1).otherwise(0)


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Return a list or dict as a single literal of ``data_type``, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def hash_key(value: Column) -> Column:
    """Return a 128-bit hash of a large value for use as a compact join or grouping key."""
    return F.concat_ws("-", *[F.hex(F.xxhash64(F.lit(salt), value)) for salt in (0, 1)])
