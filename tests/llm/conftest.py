"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that creates a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def stored(data_dir):
    """Return a function that reads two columns of a generated table into a dict."""

    def read_as_dict(name="documents", key="doc_id", value="text"):
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(key)
        return dict(zip(arrow_table[key].to_pylist(), arrow_table[value].to_pylist()))

    return read_as_dict
