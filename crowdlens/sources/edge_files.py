"""Edge lists written as delimited text: ``src,dst`` or ``src,dst,weight`` on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.text import split_fields

# IDs fit in 64 bits, and weights are small enough to sum billions of them without overflow.
_ID_PATTERN = r"\A *[0-9]{1,18} *\z"
_WEIGHT_PATTERN = r"\A *[0-9]{1,9} *\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_text``, with each line's source path in ``file``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line_text")
    )


def parse_lines(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse ``line_text``, adding ``status``, ``src``, ``dst`` and ``weight`` columns.

    The status is ``ok``, ``field_count`` or ``bad_number``. The numeric columns are null unless the status
    is ``ok``. An omitted weight defaults to 1. Spaces around fields are allowed.
    """
    if not delimiter:
        raise ValueError("The delimiter must not be empty")
    src, dst = F.get("fields", 0), F.get("fields", 1)
    weight = F.coalesce(F.get("fields", 2), F.lit("1"))
    status = (
        F.when(~F.size("fields").isin(2, 3), "field_count")
        .when(
            src.rlike(_ID_PATTERN)
            & dst.rlike(_ID_PATTERN)
            & weight.rlike(_WEIGHT_PATTERN),
            "ok",
        )
        .otherwise("bad_number")
    )
    numeric_fields = {"src": src, "dst": dst, "weight": weight}
    # The explode blocks predicate pushdown, so filters on the status do not split the line again.
    fields = F.explode(F.array(split_fields("line_text", delimiter)))
    validated_df = lines_df.withColumn("fields", fields).withColumn("status", status)
    return validated_df.withColumns(
        {
            name: F.when(F.col("status") == "ok", field.try_cast("bigint"))
            for name, field in numeric_fields.items()
        }
    ).drop("fields")


def accepted_edges(parsed_df: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and ``weight`` of the well-formed lines."""
    return parsed_df.filter(F.col("status") == "ok").select("src", "dst", "weight")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file, raw text and rejection reason (``status``)."""
    return parsed_df.filter(F.col("status") != "ok").drop("src", "dst", "weight")


def require_well_formed(parsed_df: DataFrame) -> None:
    """Raise ``ValueError`` if any line is malformed, reporting the first in sort order."""
    rejected_df = rejected_lines(parsed_df)
    first_rejected = rejected_df.orderBy(*rejected_df.columns).first()
    if first_rejected is not None:
        raise ValueError(f"Malformed edge line: {first_rejected.asDict()}")
