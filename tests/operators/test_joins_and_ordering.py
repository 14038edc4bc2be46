"""Tests for join and row numbering correctness and data distribution under key skew."""

import math
import random

from pyspark.sql import functions as F

from crowdlens.operators.joins import (
    TILE_KEYS,
    partition_into_tiles,
    salted_join,
    join_dimension,
    bloom_prefilter,
    with_group_aggregates,
)
from crowdlens.operators.ordering import with_global_row_number, with_group_row_number
from crowdlens.operators.rows import filter_complete_rows, top_n_per_key
from tests.support import assert_rows_equal, get_executed_plan


def test_dimension_join_preserves_duplicates_and_does_not_match_null_keys(table):
    facts = table([("a",), ("a",), ("b",), (None,)], "key string")
    dimension = table([("a", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        join_dimension(facts, dimension, "key", "left"),
        [("a", 1), ("a", 1), ("b", None), (None, None)],
    )


def test_group_aggregates_trigger_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    assert "skew=true" not in get_executed_plan(
        df.join(df.groupBy("key").count(), "key", "left")
    )
    assert "skew=true" in get_executed_plan(
        with_group_aggregates(df, "key", F.count("*"))
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, table):
    skewed_df = spark.range(900).selectExpr(
        "if(id < 800, 'hot', string(id % 7)) AS key", "id"
    )
    right_df = table(
        [("hot", 1), ("hot", 2), ("3", 3), ("absent", 4)], "key string, value int"
    )
    joined = salted_join(skewed_df, right_df, "key", spread_by="id", block_rows=20)
    assert_rows_equal(joined, skewed_df.join(right_df, "key").collect())
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < joined.count() / 2
    )


def test_tiled_join_matches_cell_join_with_bounded_tile_size(spark):
    left = spark.range(300).selectExpr("id", "if(id < 250, 0, id % 5) AS cell")
    right = spark.range(120).selectExpr("id", "if(id < 100, 0, 3 + id % 4) AS cell")
    tiled_left, tiled_right = partition_into_tiles(left, right, block_rows=40)
    joined = tiled_left.join(
        tiled_right.withColumnRenamed("id", "other"), TILE_KEYS
    ).select("cell", "id", "other")
    assert_rows_equal(
        joined, left.join(right.withColumnRenamed("id", "other"), "cell").collect()
    )
    assert tiled_left.groupBy(TILE_KEYS).count().agg(F.max("count")).first()[0] < 80


def test_global_row_numbers_are_consecutive_in_code_point_order(table, as_if_large):
    names = [f"n{random.Random(seed).random()}" for seed in range(500)] + [
        "",
        "Ｚ",
        "😀",
        "Z",
    ]
    numbered = with_global_row_number(
        table([(name,) for name in names], "name string").repartition(5),
        ["name"],
        "id",
        start=7,
    )
    assert_rows_equal(
        numbered, [(name, index) for index, name in enumerate(sorted(names), start=7)]
    )
    assert "SinglePartition" not in get_executed_plan(numbered)


def test_global_row_number_handles_empty_input(table):
    assert with_global_row_number(table([], "name string"), ["name"], "id").count() == 0


def test_group_row_number_handles_groups_spanning_partitions(spark, as_if_large):
    df = spark.range(200).selectExpr("if(id < 190, 'hot', 'cold') AS kind", "id")
    expected = [
        ("hot", n, 189 - n) if n < 190 else ("cold", n, 199 - n) for n in range(200)
    ]
    assert_rows_equal(
        with_group_row_number(df, "kind", [F.desc("id")], "place"), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 1
    )
    assert_rows_equal(top_df, [(0, 98, 1), (1, 99, 1)])
    assert "Partial" in get_executed_plan(top_df)


def test_filter_complete_rows_drops_null_and_non_finite_values(table):
    rows = [
        (1.0, 1, ""),
        (math.nan, 1, "a"),
        (-math.inf, 1, "a"),
        (1.0, None, "a"),
        (1.0, 1, None),
    ]
    assert_rows_equal(
        filter_complete_rows(table(rows, "x double, n int, s string"), ["x", "n", "s"]),
        rows[:1],
    )


def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS name")
    keys = df.filter("id < 768").select("name")
    for num_words, max_false_positives in ((1, 20_000), (64, 2_500), (4_096, 20)):
        filtered_df = bloom_prefilter(df, keys.union(keys), "name", num_words)
        ids = sorted(row.id for row in filtered_df.collect())
        assert (
            filtered_df.columns == df.columns
            and ids[:768] == list(range(768))
            and len(ids) - 768 <= max_false_positives
        )
    assert bloom_prefilter(df, keys.limit(0), "name").isEmpty()
