"""Tests for reading and publishing tables in the session catalog."""

import pytest
from pyspark.errors import ArithmeticException

from crowdlens.plans.push.counters import publish_click_counters
from crowdlens.sources.catalog import CatalogTable
from crowdlens.sources.workspace import Workspace
from tests.support import assert_rows_equal, collect_stage_metrics


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path / 'shop'}'")
    yield "shop"
    spark.sql("DROP DATABASE shop CASCADE")


def test_catalog_table_partitions_are_overwritten_independently(spark, table, database):
    target = CatalogTable(spark, f"{database}.scores", ("dt", "kind"))
    original_conf = spark.conf.getAll
    target.load(
        table([("01", 1, "a"), ("01", 2, "it's {b}")], "dt string, n int, kind string")
    )
    target.load(
        table([("a", "02", 3), ("a", "03", 4)], "kind string, dt string, n int")
    )
    assert_rows_equal(
        target.replace(table([(9,)], "n int"), "01", "it's {b}"),
        [(9, "01", "it's {b}")],
    )
    target.replace(table([], "n int"), "03", "a")
    with pytest.raises(ArithmeticException):
        target.replace(spark.range(2).selectExpr("int(1 DIV id) AS n"), "02", "a")
    assert_rows_equal(
        spark.table(target.name),
        [(1, "01", "a"), (9, "01", "it's {b}"), (3, "02", "a")],
    )
    assert target.is_complete("03", "a") and not target.is_complete("04", "a")
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["shop.scores", "scores"])
@pytest.mark.parametrize(
    ("most_partitions", "rebalanced"), [(3, False), (365, True), (None, True)]
)
def test_load_skips_shuffle_and_sort_only_for_small_partition_counts(
    spark, database, tmp_path, name, most_partitions, rebalanced
):
    target = Workspace(spark, str(tmp_path), str(tmp_path)).table(name)
    original_conf = spark.conf.getAll
    df = spark.range(60, numPartitions=2).selectExpr("id", "string(id % 3) AS dt")
    stages = collect_stage_metrics(spark, lambda: target.load(df, most_partitions))
    assert any(stage.shuffleWriteRecords() for stage in stages) == rebalanced
    assert any(stage.peakExecutionMemory() for stage in stages) == rebalanced
    assert_rows_equal(target.read(), df.collect())
    assert spark.conf.getAll == original_conf


def test_load_rejects_unpartitioned_table(spark, table, database):
    df = table([(1, "01")], "n int, dt string")
    df.write.saveAsTable(f"{database}.flat")
    with pytest.raises(ValueError, match="partitioned"):
        CatalogTable(spark, f"{database}.flat").load(df)


def test_click_counters_read_and_write_catalog_tables(spark, table, database, tmp_path):
    def publish(clicks, first_day, last_day):
        source_df = table(clicks, "hdid string, doc_id string, dt string")
        source_df.write.saveAsTable(f"{database}.push_click", mode="overwrite")
        publish_click_counters(
            Workspace(spark, f"catalog:{database}", str(tmp_path), database),
            first_day,
            last_day,
        )
        return spark.table(f"{database}.click_counter").select(
            "dt", "push_click_cnt_d1", "push_click_cnt_d30"
        )

    clicks = [
        ("d", "p", "2021-01-01"),
        ("d", "p", "2021-01-01"),
        ("d", "q", "2021-01-31"),
        ("d", "q", "2021-01-1x"),
    ]
    assert_rows_equal(
        publish(clicks, "20210130", "20210131"),
        [("2021-01-30", 0, 1), ("2021-01-31", 1, 1)],
    )
    assert_rows_equal(
        publish(clicks[:1], "20210131", "20210131"), [("2021-01-30", 0, 1)]
    )
