"""Persistence helpers for fitted models and indexes. Tables are written first and a small parameters file last."""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from crowdlens.sources import files

_PARAMETERS_FILE = "parameters.parquet"


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is not empty. Running jobs may be reading it, so each version needs its own folder."""
    if files.list_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; save each version in a new folder"
        )


def save_parameters(spark: SparkSession, folder: str, **params: Any) -> None:
    """Write numbers, lists and arrays to a single-row Parquet file that also serves as the completion marker."""
    row = {
        name: value.tolist() if isinstance(value, np.ndarray) else value
        for name, value in params.items()
    }
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist([row]), buffer)
    files.write_bytes(
        spark, f"{folder}/{_PARAMETERS_FILE}", buffer.getvalue().to_pybytes()
    )


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the output of ``save_parameters``, with arrays as lists. Raise if the save did not complete."""
    path = f"{folder}/{_PARAMETERS_FILE}"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Nothing was completely saved in {folder}")
    return (
        pq.ParquetFile(pa.BufferReader(files.read_bytes(spark, path)))
        .read()
        .to_pylist()[0]
    )
