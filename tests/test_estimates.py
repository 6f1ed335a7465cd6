"""Tests that estimates and samples match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablegate.operators.profiling import sample_per_group
from tablegate.operators.sketches import (
    KeyBloomFilter,
    frequent_values,
    running_distinct,
    sketch_per_period,
)
from tablegate.plans import deliveries, estimates
from tablegate.plans.deliveries_sql import REJECTED_LINES
from tablegate.plans.reports_sql import NAMED_ORDERS, SPEND_PER_USER
from tests.compare import query_duckdb_rows, collect_sorted_rows


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_buyers_per_product_is_within_tolerance(spark, any_dir):
    sql = "SELECT product_id, count(*), count(DISTINCT user_id) FROM stored_orders GROUP BY 1 ORDER BY 1"
    expected = query_duckdb_rows(any_dir, sql)
    actual = collect_sorted_rows(estimates.approx_buyers_per_product(spark, any_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_within_tolerance(row[2], expected_row[2])
        for row, expected_row in zip(actual, expected, strict=True)
    )


def test_per_batch_and_cumulative_user_counts_are_within_tolerance(spark, any_dir):
    orders = query_duckdb_rows(
        any_dir, "SELECT batch_id, user_id FROM staged_orders WHERE user_id IS NOT NULL"
    )
    actual = collect_sorted_rows(estimates.approx_users_per_batch(spark, any_dir))
    assert [row[:1] for row in actual] == query_duckdb_rows(
        any_dir, "SELECT batch_id FROM load_batches ORDER BY 1"
    )
    cumulative_users = set()
    for batch_id, order_count, approx_users, approx_cumulative_users in actual:
        batch_users = [
            user_id for order_batch_id, user_id in orders if order_batch_id == batch_id
        ]
        cumulative_users.update(batch_users)
        assert order_count == len(batch_users)
        assert is_within_tolerance(
            approx_users, len(set(batch_users))
        ) and is_within_tolerance(approx_cumulative_users, len(cumulative_users))


def test_merged_sketches_preserve_precision(spark):
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id % 4 AS day", "if(id % 4 = 1, NULL, id DIV 3) AS user"
    )
    result_df = running_distinct(sketch_per_period(df, "day", "user"), "day")
    exact = [(100_000, 100_000), (0, 100_000), (100_000, 133_333), (100_000, 133_334)]
    estimated = [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("day", "approx_distinct", "approx_distinct_so_far")
        )
    ]
    assert estimated == [pytest.approx(counts, rel=0.025) for counts in exact]


def test_spend_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    sql_by_measure = {
        "order_value": f"SELECT total_price_per_order FROM ({NAMED_ORDERS}) ORDER BY 1",
        "user_spend": f"SELECT total_spent FROM ({SPEND_PER_USER}) ORDER BY 1",
    }
    actual = collect_sorted_rows(estimates.approx_spend_quantiles(spark, any_dir))
    for measure, sql in sql_by_measure.items():
        values = [value for (value,) in query_duckdb_rows(any_dir, sql)]
        rows = [row[1:] for row in actual if row[0] == measure]
        assert [row[0] for row in rows] == (
            list(estimates.PERCENTILES) if values else []
        )
        assert [row[2] for row in rows] == sorted(row[2] for row in rows)
        for percentile, count, value in rows:
            rank = count * percentile / 100
            tolerance = 0.001 * count + 1
            assert count == len(values) and value in values
            assert (
                bisect_left(values, value) <= rank + tolerance
                and bisect_right(values, value) >= rank - tolerance
            )


def assert_frequent_items_match(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated_counts = {value: count for value, count, _ in actual}
    assert all(row[2] == total for row in actual)
    assert all(
        value in estimated_counts
        for value, count in exact_counts.items()
        if count >= 0.001 * total
    )
    for value, count in estimated_counts.items():
        assert (
            exact_counts[value] >= 0.0005 * total
            and abs(count - exact_counts[value]) <= 0.0005 * total
        )


def test_hot_key_counts_are_within_tolerance(spark, any_dir):
    actual = collect_sorted_rows(estimates.approx_hot_keys(spark, any_dir))
    for column in ("user_id", "product_id"):
        sql = f"SELECT {column}, count(*) FROM staged_orders WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts = Counter(dict(query_duckdb_rows(any_dir, sql)))
        assert_frequent_items_match(
            [row[1:] for row in actual if row[0] == column], exact_counts
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 300 THEN -1 WHEN id % 997 = 0 THEN -2 WHEN id % 2500 = 1 THEN -3 ELSE id END"
    df = spark.range(0, 300_000, 1, 6).selectExpr(f"{key_expr} AS key")
    exact_counts = Counter(df.toArrow()["key"].to_pylist())
    assert_frequent_items_match(
        [row[1:] for row in collect_sorted_rows(frequent_values(df, ["key"], 0.001))],
        exact_counts,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, any_dir):
    sql = "SELECT DISTINCT id, id IN (SELECT id FROM stored_orders) FROM staged_orders WHERE id IS NOT NULL"
    is_stored = dict(query_duckdb_rows(any_dir, sql))
    actual = collect_sorted_rows(estimates.approx_key_conflict_screen(spark, any_dir))
    assert [key for key, _ in actual] == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in actual if is_stored[key])
    new_key_flags = [maybe_stored for key, maybe_stored in actual if not is_stored[key]]
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 5


def test_saved_bloom_filter_is_compact_and_reusable(spark, tmp_path):
    KeyBloomFilter.build(spark.range(100_000), "id", str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * 100_000
    )
    candidates_df = (
        KeyBloomFilter.open(spark, str(tmp_path))
        .screen(spark.range(200_000), "id")
        .where("maybe_stored")
    )
    assert candidates_df.where("id < 100000").count() == 100_000
    assert candidates_df.where("id >= 100000").count() < 1000


def test_samples_up_to_twenty_rejected_lines_per_reason(spark, any_dir):
    reason_expr = "if(reason SIMILAR TO '(rejected|unknown)_.*', 'missing_parent', reason) AS reason"
    rejected = set(
        query_duckdb_rows(
            any_dir, f"SELECT * REPLACE ({reason_expr}) FROM ({REJECTED_LINES})"
        )
    )
    group_sizes = Counter((row[0], row[4]) for row in rejected)
    sample = collect_sorted_rows(deliveries.sample_rejected_lines(spark, any_dir))
    assert len(set(sample)) == len(sample)
    assert all(
        row[:5] in rejected and row[5] == group_sizes[row[0], row[4]] for row in sample
    )
    sample_sizes = Counter((row[0], row[4]) for row in sample)
    assert sample_sizes == {group: min(size, 20) for group, size in group_sizes.items()}


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "id DIV 100 AS group")
    sample_df = sample_per_group(df, ["group"], ["id"], 20)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_per_group(df.repartition(7), ["group"], ["id"], 20)
    )
    decile_counts = collect_sorted_rows(
        sample_df.groupBy(F.expr("id % 100 DIV 10")).count()
    )
    assert len(decile_counts) == 10 and all(
        330 < count < 470 for _, count in decile_counts
    )
