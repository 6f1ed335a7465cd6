"""Tests for row-level rules, foreign keys and type conversion. The names and emails are synthetic."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from tablegate import validate, validate_load
from tablegate.operators.conversion import cast_to_stored_types
from tablegate.plans.dataset import ShopData
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES, USERS
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.datasets import create_table_df, create_table_dfs


def test_emails_are_validated_by_format_only(spark):
    valid = [
        "a@b.c",
        "A@B.C",
        "é@ü.de",
        "a@...",
        "a@b.c.",
        "a@b.c\n",
        "a\N{NO-BREAK SPACE}b@c.d",
    ]
    invalid = [
        "",
        "a@b",
        "a@.c",
        "a@@b.c",
        "a b@c.d",
        " a@b.c",
        "a@b.c ",
        "a@b.c\n\n",
        "a\v@b.c",
    ]
    validated = validate(
        create_table_df(
            spark, USERS, [(1, "", email) for email in [*valid, *invalid, None]]
        ),
        USERS,
    )
    assert dict(validated.rows.select("email", "status").collect()) == {
        **dict.fromkeys(valid, "valid"),
        **dict.fromkeys(invalid, "invalid"),
        None: "incomplete",
    }


def test_prices_are_validated_before_rounding_and_partitioned_by_status(
    spark, tmp_path
):
    prices = [0.004, math.inf, 0.0, -0.0, -math.inf, math.nan, None]
    products_df = create_table_df(
        spark, PRODUCTS, [(key, "Pen", price) for key, price in enumerate(prices)]
    )
    validated, counts = validate(products_df, PRODUCTS).save(f"{tmp_path}/verdicts")
    assert collect_sorted_rows(validated.valid.select("id")) == [(0,), (1,)]
    assert collect_sorted_rows(validated.invalid.select("id")) == [(2,), (3,), (4,)]
    assert counts == {"valid": 2, "invalid": 3, "incomplete": 2}
    assert spark.read.parquet(f"{tmp_path}/verdicts/status=invalid").count() == 3


def test_parent_rejection_cascades_to_orders_and_duplicate_parents_do_not_fan_out(
    either,
):
    input_dfs = create_table_dfs(
        either,
        users=[
            (1, "Ann", "ann@shop.test"),
            (1, "Ann", "ann@shop.test"),
            (1, "Ann", "no"),
            (2, "Bo", "no"),
        ],
        products=[(1, "Pen", 1.0), (2, "Cap", 0.0)],
        orders=[
            (1, 1, 1, 1),
            (2, 2, 1, 1),
            (3, 9, 2, 1),
            (4, 1, 2, 1),
            (5, 1, 9, 1),
            (6, 9, 9, 0),
        ],
    )
    validated = validate_load(input_dfs, TABLES)["orders"]
    assert collect_sorted_rows(validated.valid) == [(1, 1, 1, 1)]
    assert collect_sorted_rows(
        validated.rejected.select("id", "status", validated.detailed_reason())
    ) == [
        (2, "invalid", "rejected_user"),
        (3, "invalid", "unknown_user"),
        (4, "invalid", "rejected_product"),
        (5, "invalid", "unknown_product"),
        (6, "low_quantity", "low_quantity"),
    ]


def test_foreign_keys_can_reference_stored_rows(spark):
    stored_dfs = create_table_dfs(
        spark, users=[(1, "Ann", "not checked")], products=[(1, "Pen", 1.0)]
    )
    orders_df = create_table_df(spark, ORDERS, [(1, 1, 1, 1), (2, 2, 1, 1)])
    assert collect_sorted_rows(validate(orders_df, ORDERS, stored_dfs).valid) == [
        (1, 1, 1, 1)
    ]


def test_rejected_rows_equal_input_minus_valid_rows_including_duplicates(
    spark, awkward_dir
):
    staged_dfs = ShopData(spark, awkward_dir).all_staged()
    for name, validated in validate_load(staged_dfs, TABLES).items():
        expected_df = staged_dfs[name].exceptAll(validated.valid)
        rejected_df = validated.rejected.select(validated.columns)
        assert expected_df.count() == rejected_df.count() > 0
        assert expected_df.exceptAll(rejected_df).isEmpty()


def test_row_level_rules_avoid_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        validate(ShopData(spark, sample_dir).staged(USERS), USERS).invalid
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_prices_round_half_up_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    integer_parts = [
        rng.randrange(10**digits) for digits in range(10) for _ in range(500)
    ]
    ties = [
        float(f"{integer_part}.{rng.randrange(100):02d}5")
        for integer_part in integer_parts
    ]
    prices = [
        1.005,
        2.675,
        0.004,
        -1.005,
        5e-324,
        *ties,
        *[math.nextafter(tie, 0) for tie in ties],
    ]
    products_df = create_table_df(
        spark, PRODUCTS, [(key, "Pen", price) for key, price in enumerate(prices)]
    )
    expected = [
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in prices
    ]
    assert [
        price
        for _, _, price in collect_sorted_rows(
            cast_to_stored_types(products_df, PRODUCTS)
        )
    ] == expected


def test_out_of_range_values_are_cast_to_null(spark):
    prices = [9999999999.99, 9999999999.995, 1e10, -1e300, math.inf, math.nan]
    products_df = create_table_df(
        spark, PRODUCTS, [(key, "Pen", price) for key, price in enumerate(prices)]
    )
    assert collect_sorted_rows(
        cast_to_stored_types(products_df, PRODUCTS).dropna()
    ) == [(0, "Pen", Decimal("9999999999.99"))]
    orders_df = create_table_df(
        spark, ORDERS, [(1, 1, 1, 2**31 - 1), (2, 1, 1, 2**31), (3, 1, 1, -(2**31))]
    )
    assert [
        row[-1] for row in collect_sorted_rows(cast_to_stored_types(orders_df, ORDERS))
    ] == [2**31 - 1, None, -(2**31)]
