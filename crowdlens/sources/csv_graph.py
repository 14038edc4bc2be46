"""Read and write typed graphs as CSV files with header rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERTEX_SCHEMA = "vertices string, types string"
EDGE_SCHEMA = "src string, dst string, conn string"

# Use RFC 4180 quoting without trimming to preserve commas, quotes and whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files in a new directory."""
    df.write.options(quoteAll=True, **_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files whose header must match ``schema``.

    Values may contain newlines, so each file is read by a single task. Split large graphs across many files.
    """
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.options(**_CSV_OPTIONS).csv(path)
