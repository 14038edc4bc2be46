"""Readers and column groups for the warehouse's source tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdlens.functions.values import typed_literal


def rolling_column_names(
    counters: Iterable[str], windows: Sequence[int] = (1, 3, 7, 14, 30)
) -> tuple[str, ...]:
    """Return the rolling-window column names for each counter, such as ``start_cnt_d7``."""
    return tuple(f"{counter}_d{days}" for counter in counters for days in windows)


# Categorical device columns shared by push_feature and device_day.
DEVICE_CATEGORIES = (
    "sex",
    "bd_consum",
    "bd_marriage",
    "bd_subconsum",
    "sys",
    *rolling_column_names(["start_period"], (7, 14, 30)),
    "city_level",
    "sjp",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, keeping a ``dt`` partition column as a string."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return read_with_text_keys(spark, path, ["dt"])


def read_with_text_keys(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read Parquet with ``partition_cols`` as strings instead of inferred dates or numbers."""
    df = spark.read.parquet(path)
    if all(dtype == "string" for name, dtype in df.dtypes if name in partition_cols):
        return df
    schema = df.withColumns(
        {name: F.col(name).cast("string") for name in partition_cols}
    ).schema
    return spark.read.schema(schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python records, such as feature importances."""
    row_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(row_type.names, record, strict=True)) for record in records]
    literal = typed_literal(row_dicts, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_cols)}")
