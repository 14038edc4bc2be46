"""Shared helpers for corpus operators: reading text columns and adding columns computed by kernels."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any
from uuid import uuid4

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crowdlens.llm.kernels.blocks import BLOCK_BYTES, blockwise


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_bytes(text_col: str) -> Column:
    """Return the raw bytes of the text column, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def sanitize_utf8(text_col: str) -> Column:
    """Return valid UTF-8 text, replacing nulls with empty strings and invalid sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text_col))


def preserve_null(text_col: str, transformed: Column) -> Column:
    """Return ``transformed``, or null where the original text is null."""
    return F.when(F.col(text_col).isNotNull(), transformed)


def assign_fold(key_col: str, n_folds: int = 5) -> Column:
    """Assign rows to folds by the CRC-32 of the key as a string, so other tools can reproduce the split."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % n_folds


def sample_by_key_hash(
    df: DataFrame, key_col: str, count: int, limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes, given ``count`` rows with distinct keys.

    A prefilter keeps slightly more rows than needed, so that tasks do not each send ``limit`` rows.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11) / float(1 << 53)
    return (
        df.where(unit_hash * count < 1.1 * limit + 100)
        .orderBy(unit_hash, key_col)
        .limit(limit)
    )


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name("record")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_kernel(
    kernel: Callable[..., dict],
    inputs: Sequence[Column],
    schema: str,
    broadcasts: Sequence[Broadcast] = (),
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to ``inputs`` and ``broadcasts`` as an Arrow UDF, returning a struct of type ``schema``.

    The first input is the text, which is passed to the kernel in blocks of about ``block_bytes``. Only the input
    columns leave the JVM, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    batch_fn = blockwise(kernel, to_arrow_type(return_type), broadcasts, block_bytes)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(batch_fn, return_type).asNondeterministic()(*inputs)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, supporting instances of classes defined only in ``kernels``."""
    return spark.sparkContext.broadcast(_PortablePickle(value))


class _PortablePickle:
    """A wrapper that unpickles to the wrapped value, even where that value's classes cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
