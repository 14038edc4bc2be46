"""Tests for published tables, scratch storage and file formats."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from crowdlens.plans.devices.queries import class_balance
from crowdlens.session import RECOMMENDED_SETTINGS
from crowdlens.sources import csv_graph, edge_files, scratch
from crowdlens.sources.merged import UpsertTable
from crowdlens.sources.partitioned import PartitionedTable
from crowdlens.sources.tables import read_table, create_small_dataframe
from crowdlens.sources.workspace import Workspace
from tests.support import assert_rows_equal, get_executed_plan

COUNTS_SCHEMA = "name string, total bigint, dt string"


def add_up(rows):
    return rows.groupBy("name", "dt").agg(F.sum("total").alias("total"))


def test_partition_overwrite_preserves_other_partitions(spark, table, tmp_path):
    target = PartitionedTable(spark, str(tmp_path / "t"), ("dt", "kind"))
    schema = "n int, dt string, kind string"
    target.load(
        table(
            [
                (1, "2021-05-01", "0"),
                (2, "2021-05-01", "a/b:c"),
                (3, "2021-05-02", "a/b:c"),
            ],
            schema,
        )
    )
    for _ in range(2):
        published_df = target.replace(table([(9,)], "n int"), "2021-05-01", "a/b:c")
    assert_rows_equal(published_df, [(9, "2021-05-01", "a/b:c")])
    assert_rows_equal(
        target.read(),
        [
            (1, "2021-05-01", "0"),
            (9, "2021-05-01", "a/b:c"),
            (3, "2021-05-02", "a/b:c"),
        ],
    )


def test_empty_overwrite_clears_partition(spark, table, tmp_path):
    target = PartitionedTable(spark, str(tmp_path / "t"))
    target.load(table([(1, "20210501"), (2, "00210502")], "n int, dt string"))
    target.replace(table([], "n int"), "20210501")
    assert_rows_equal(target.read(), [(2, "00210502")])


def test_failed_overwrite_preserves_published_partition(spark, tmp_path):
    target = PartitionedTable(spark, str(tmp_path / "t"))
    target.replace(spark.range(2), "2021-05-01")
    with pytest.raises(ArithmeticException):
        target.replace(spark.range(2).selectExpr("1 DIV id AS id"), "2021-05-01")
    assert_rows_equal(
        target.partition("2021-05-01"), [(0, "2021-05-01"), (1, "2021-05-01")]
    )


def test_reading_missing_partition_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dt=2021-05-01"):
        PartitionedTable(spark, str(tmp_path)).partition("2021-05-01")


def test_partitioned_source_is_pruned_and_dt_remains_string(spark, table, tmp_path):
    df = table(
        [(1, "a", "2021-05-01"), (2, "b", "2021-05-02")],
        "n int, unused string, dt string",
    )
    df.write.partitionBy("dt").parquet(str(tmp_path / "t.parquet"))
    assert dict(read_table(spark, str(tmp_path), "t").dtypes)["dt"] == "string"
    day_df = (
        Workspace.temporary(spark, str(tmp_path)).period("t", "20210502").select("n")
    )
    assert_rows_equal(day_df, [(2,)])
    assert "PartitionFilters: [isnotnull(dt" in get_executed_plan(day_df)
    assert "ReadSchema: struct<n:int>" in get_executed_plan(day_df)


def get_data_file_sizes(table_dir):
    return {
        path: path.stat().st_size
        for path in table_dir.rglob("*.parquet")
        if "_staged" not in path.parts
    }


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    target = UpsertTable(
        spark, str(tmp_path / "t"), COUNTS_SCHEMA, "dt", add_up, max_deltas=0
    )
    assert target.read().count() == 0
    target.upsert(
        "first", table([("a", 1, "01"), ("a", 1, "02"), ("a", 1, "")], COUNTS_SCHEMA)
    )
    original_files = sorted((tmp_path / "t" / "dt=01").iterdir())
    for _ in range(2):
        target.upsert(
            "second", table([("a", 2, "02"), ("b", 5, ""), ("a", 3, "")], COUNTS_SCHEMA)
        )
    assert_rows_equal(
        target.read(), [("a", 1, "01"), ("a", 3, "02"), ("a", 4, ""), ("b", 5, "")]
    )
    assert sorted((tmp_path / "t" / "dt=01").iterdir()) == original_files


def test_small_batches_are_compacted_without_rewriting_base_files(spark, tmp_path):
    def make_batch(count):
        return spark.range(count).selectExpr(
            "md5(string(id)) AS name", "1L AS total", "'01' AS dt"
        )

    target = UpsertTable(
        spark, str(tmp_path), COUNTS_SCHEMA, "dt", add_up, max_deltas=2
    )
    target.upsert("load", make_batch(50_000))
    target.compact(settle=True)
    sizes_before = get_data_file_sizes(tmp_path)
    for batch_id in range(5):
        target.upsert(f"batch-{batch_id}", make_batch(10))
    sizes_after = get_data_file_sizes(tmp_path)
    assert (
        sizes_before.items() <= sizes_after.items()
        and len(sizes_after) == len(sizes_before) + 1
    )
    assert sum(sizes_after.values()) < 1.01 * sum(sizes_before.values())
    assert_rows_equal(target.read().groupBy("total").count(), [(1, 49_990), (6, 10)])


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, table, tmp_path, monkeypatch
):
    target = UpsertTable(
        spark, str(tmp_path / "t"), COUNTS_SCHEMA, "dt", add_up, max_deltas=0
    )
    target.upsert("first", table([("a", 1, "01"), ("b", 1, "01")], COUNTS_SCHEMA))
    original_load = PartitionedTable.load

    def fail_after_partial_load(self, rows):
        original_load(self, rows.filter("name = 'a'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "load", fail_after_partial_load)
        target.upsert("second", table([("a", 2, "01")], COUNTS_SCHEMA))
    target.upsert("second", table([("a", 2, "01")], COUNTS_SCHEMA))
    assert_rows_equal(target.read(), [("a", 3, "01"), ("b", 1, "01")])


def test_delta_is_ignored_until_committed(spark, table, tmp_path):
    target = UpsertTable(spark, str(tmp_path / "t"), COUNTS_SCHEMA, "dt", add_up)
    df = table(
        [("a", 1, "01"), ("a", 1, "01"), ("a", 2, "02"), ("b", 3, "01")], COUNTS_SCHEMA
    )
    df.write.partitionBy("dt").parquet(str(tmp_path / "t" / "_deltas" / "step=killed"))
    assert target.read().isEmpty()
    target.upsert("killed", df)
    assert_rows_equal(target.read(), [("a", 2, "01"), ("a", 2, "02"), ("b", 3, "01")])


def test_query_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    for key in RECOMMENDED_SETTINGS:
        if session.conf.isModifiable(key):
            session.conf.unset(key)
    original_conf = session.conf.getAll
    assert class_balance(session, str(data_root / "sf0.001")).count()
    assert session.conf.getAll == original_conf


def test_scratch_table_is_stored_in_checkpoint_dir_until_discarded(spark):
    scratch_table = scratch.ScratchTable(spark.range(5), total=F.sum("id"))
    files = [
        Path(uri.removeprefix("file://")) for uri in scratch_table.rows.inputFiles()
    ]
    assert scratch_table.measures == {"total": 10}
    assert all(
        file.is_relative_to(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
        for file in files
    )
    scratch_table.discard()
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_small_dataframe_preserves_exact_values(spark):
    records = [("😀\"'\\", 0.1 + 0.2), (None, None)]
    assert [
        tuple(row)
        for row in create_small_dataframe(
            spark, records, "name string, x double"
        ).collect()
    ] == records


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_edge_lines_are_parsed_or_rejected_with_reason(table, delimiter):
    # Synthetic lines, most of them deliberately malformed.
    valid_lines = {
        "1,2": (1, 2, 1),
        " 01 , 2 , 0 ": (1, 2, 0),
        f"{'9' * 18},1,{'9' * 9}": (10**18 - 1, 1, 10**9 - 1),
    }
    bad_field_count_lines = ["", "1", "1;2", "1,2,3,4", "1,2,3,"]
    bad_number_lines = [
        "1,",
        "1,2,",
        "-1,2",
        "1,2,1.5",
        "1,2\n",
        "1 1,2",
        "src,dst",
        f"{'9' * 19},1",
        f"1,2,{'9' * 10}",
    ]
    expected = [
        *((line, "ok", *fields) for line, fields in valid_lines.items()),
        *((line, "field_count", None, None, None) for line in bad_field_count_lines),
        *((line, "bad_number", None, None, None) for line in bad_number_lines),
    ]
    expected = [(line.replace(",", delimiter), *rest) for line, *rest in expected]
    lines_df = table([row[:1] for row in expected], "line_text string")
    assert_rows_equal(edge_files.parse_lines(lines_df, delimiter), expected)


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        " padded\t",
        "two\nlines",
        "one\r\nbreak",
        "back\\slash\\",
        "#tag",
        "主播😀",
        '""',
    ]
    rows = [(f"nick:{name}", "nick") for name in names]
    csv_graph.write_csv(table(rows, csv_graph.VERTEX_SCHEMA), str(tmp_path / "v"))
    assert_rows_equal(
        csv_graph.read_csv(spark, str(tmp_path / "v"), csv_graph.VERTEX_SCHEMA), rows
    )
