"""Tests that skew-aware joins and windows match standard Spark results and spread a hot key across partitions.

The hot key accounts for a third of the rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import lookup, filter_by_key_ranges
from tablegate.core.ordered import ordered_groups
from tablegate.core.scratch import keep
from tablegate.plans import reports
from tests.compare import get_executed_plan, collect_sorted_rows

ROWS = 6000


def skewed_df(spark) -> DataFrame:
    return spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 7, id % 500) AS key")


def max_partition_fraction(df: DataFrame) -> float:
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(large, how):
    df = skewed_df(large).selectExpr(
        "id", "if(id % 5 = 0, NULL, if(id % 7 = 0, 8, key)) AS key"
    )
    parent_df = large.range(1, 600, 2).selectExpr(
        "CAST(id AS INT) AS key", "id * 10 AS value"
    )
    assert collect_sorted_rows(
        lookup(df, parent_df, "key", how)
    ) == collect_sorted_rows(df.join(parent_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(large):
    df = skewed_df(large)
    parent_df = large.range(500).groupBy(F.col("id").alias("key")).count()
    assert max_partition_fraction(df.join(parent_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup(df, parent_df, "key")) < 1 / 5


def test_lookup_with_small_input_prefilters_parents_with_semi_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    parent_df = keep(session.range(ROWS).selectExpr("id", "-id AS value"), "parents")
    result_df = lookup(session.range(ROWS - 1, ROWS + 1), parent_df, "id")
    assert collect_sorted_rows(result_df) == [(ROWS - 1, 1 - ROWS), (ROWS, None)]
    assert "LeftSemi, BuildRight" in get_executed_plan(result_df)


def test_key_range_filter_is_pushed_down_to_scan(large):
    stored_df = keep(
        large.range(-5, 1000).union(large.range(2**40, 2**40 + 5)), "stored"
    )
    incoming_df = large.createDataFrame(
        [(-1,), (None,), (997,), (999,), (2**40,)], "id long"
    )
    filtered_df = filter_by_key_ranges(stored_df, incoming_df, "id")
    assert collect_sorted_rows(filtered_df) == [(-1,), (997,), (998,), (999,), (2**40,)]
    assert "PushedFilters: [Or(" in get_executed_plan(filtered_df)


def test_ordered_groups_match_standard_window_functions(large):
    df = skewed_df(large).selectExpr(
        "*", "if(id % 11 < 9 OR id BETWEEN 900 AND 2500, NULL, id) AS value"
    )
    value_col = F.col("value")
    groups = ordered_groups(df, ["key"], [F.col("id")])
    result_df = (
        groups.with_row_number("place")
        .with_previous(before=value_col)
        .with_next(after=value_col)
        .rows
    )

    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.expr("lag(value) IGNORE NULLS").over(window).alias("before"),
        F.expr("lead(value) IGNORE NULLS").over(window).alias("after"),
    )
    assert collect_sorted_rows(
        result_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_are_correct_for_ids_beyond_double_precision(large):
    df = large.range(2**62, 2**62 + ROWS)
    numbered_df = ordered_groups(df, [], [F.col("id")]).with_row_number("place").rows
    assert collect_sorted_rows(
        numbered_df.select(F.col("id") - F.col("place")).distinct()
    ) == [(2**62 - 1,)]


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot group", "whole table"])
def test_large_group_is_sorted_across_multiple_partitions(large, keys):
    numbered_groups = ordered_groups(
        skewed_df(large), keys, [F.col("id")]
    ).with_row_number("place")
    assert max_partition_fraction(numbered_groups.rows) < 0.3


def test_passive_rows_with_same_sort_key_are_distributed_and_forward_filled(large):
    values_df = large.range(0, 100, 10).selectExpr(
        "-1L AS id", "id AS at", "id AS value"
    )
    passive_df = large.range(ROWS).selectExpr("id", "50L AS at", "NULL AS value")
    is_passive = F.col("id") >= 0
    groups = ordered_groups(
        values_df.union(passive_df), [], [F.col("at"), is_passive], passive=is_passive
    )
    result_df = groups.with_previous(seen=F.col("value")).rows.where(is_passive)
    assert collect_sorted_rows(result_df.groupBy("seen").count()) == [(50, ROWS)]
    assert max_partition_fraction(result_df) < 0.3
