"""Tests that foreign key checks are exact and avoid shuffling child rows for dense keys. The data is synthetic."""

from __future__ import annotations

import pytest
from tablegate.core.scratch import keep
from tablegate.core.session import create_summary_df
from tablegate.operators.validation import validate_load
from tablegate.shop.tables import TABLES
from tests.compare import get_executed_plan, get_plan_subtrees, collect_sorted_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
EDGE_KEYS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**38 + 63, 2**63 - 1]


def validated_orders(spark, broadcast_threshold: int, stride: int):
    """Build and validate two batches of orders, with parent ids spaced ``stride`` apart.

    The orders reference valid, rejected, duplicate, unknown and null parent keys.
    """
    spark.conf.set(BROADCAST_THRESHOLD_KEY, str(broadcast_threshold))
    edge_keys_df = create_summary_df(
        spark, enumerate([*EDGE_KEYS, None]), "n bigint, id bigint"
    )
    keys_df = (
        spark.range(6000)
        .selectExpr("id AS n", f"(id % 4001 - 2000) * {stride} AS id")
        .union(edge_keys_df)
    )
    parent_df = keys_df.where("n % 7 != 5")
    batch_expr = "n % 3 DIV 2 AS batch_id"
    tables = {
        "users": parent_df.selectExpr(
            "id",
            "'Ann' AS name",
            "if(n % 5 = 4, 'none', 'a@shop.test') AS email",
            batch_expr,
        ),
        "products": parent_df.selectExpr(
            "id", "'Pen' AS name", "double(10 - n % 11) AS price", batch_expr
        ),
        "orders": keys_df.selectExpr(
            "n AS id",
            "id AS user_id",
            "id ^ (n % 2) AS product_id",
            "1 AS quantity",
            "n % 4 DIV 3 AS batch_id",
        ),
    }
    materialized_tables = {name: keep(df, name) for name, df in tables.items()}
    orders_df = validate_load(materialized_tables, TABLES, ["batch_id"])["orders"].rows
    return orders_df.select(sorted(orders_df.columns))


@pytest.mark.parametrize(
    ("stride", "shuffled"), [(1, False), (1000, True)], ids=["in sequence", "scattered"]
)
def test_orders_are_shuffled_only_when_large_parent_tables_have_sparse_ids(
    spark, stride, shuffled
):
    result_df = validated_orders(spark.newSession(), 6000, stride)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        validated_orders(spark.newSession(), 10 << 20, stride)
    )
    assert collect_sorted_rows(result_df.select("user_seen", "user_ok").distinct()) == [
        (False, False),
        (True, False),
        (True, True),
    ]
    shuffle_subtrees = get_plan_subtrees(
        get_executed_plan(result_df), "Exchange hashpartitioning"
    )
    assert any("quantity" in subtree for subtree in shuffle_subtrees) == shuffled
