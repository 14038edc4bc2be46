"""Column expressions for splitting and tokenising text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column | str, separator: str) -> Column:
    """Split on a literal ``separator``, keeping empty fields."""
    return F.split(text, re.escape(separator), -1)


def split_tokens(text: Column | str, separator: str) -> Column:
    """Split into non-empty, untrimmed tokens. Null text returns an empty array."""
    return F.array_remove(split_fields(F.coalesce(text, F.lit("")), separator), "")


def split_code_points(text: Column | str) -> Column:
    """Split into Unicode code points, keeping surrogate pairs such as emoji intact."""
    return split_tokens(text, "")
