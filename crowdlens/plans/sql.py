"""Load the independent DuckDB reference queries used to cross-check results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(query: Callable) -> str | None:
    """Read ``<query name>.sql`` from the query's source directory, or return None if it is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
