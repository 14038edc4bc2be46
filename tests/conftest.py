"""Shared fixtures: the Spark session, the generated warehouse, and factories for small test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdlens.session import build_session
from crowdlens.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("crowdlens tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return output_dir


@pytest.fixture(scope="session")
def generated(spark, data_root):
    """Return a factory for temporary workspaces over the generated tables at a given scale factor."""
    return lambda scale="sf0.01": Workspace.temporary(spark, str(data_root / scale))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_dataframe(records, schema):
        row_type = StructType.fromDDL(schema)
        row_dicts = [
            dict(zip(row_type.names, record, strict=True)) for record in records
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(row_type)), row_type
        )

    return create_dataframe


@pytest.fixture
def workspace_of(spark, tmp_path):
    """Return a factory that creates a workspace with the given DataFrames as source tables."""

    def create_workspace(**sources):
        for name, df in sources.items():
            df.coalesce(1).write.parquet(
                str(tmp_path / "data" / f"{name}.parquet"), mode="overwrite"
            )
        return Workspace(spark, str(tmp_path / "data"), str(tmp_path / "output"))

    return create_workspace


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
