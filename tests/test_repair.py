"""Tests for repairing CSV lines. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tablegate.operators.repair import repair_lines
from tablegate.plans import deliveries
from tablegate.plans.dataset import ARCHIVES, SCHEMAS, ShopData
from tablegate.plans.deliveries_sql import REJECTED_LINES
from tablegate.shop.tables import ORDERS, PRODUCTS, TABLES, USERS
from tests.compare import query_duckdb_rows, collect_sorted_rows
from tests.datasets import archive, write_tables

REPAIR_CASES = {
    USERS: {
        " 1, Ann ,ann@shop.test\t": "1, Ann ,ann@shop.test",
        '2.0,"Lee, \\"Bo\\"", bo@shop.test': '2,"Lee, \\"Bo\\"",bo@shop.test',
        "3,Cy, not an email ": None,
        '"4","Di",di@shop.test,extra': None,
    },
    PRODUCTS: {
        "1,Pen,$4.50": "1,Pen,4.50",
        '2,Pen,"4,50 €"': "2,Pen,4.50",
        '3,Pen,"1,000"': None,
        "4,Pen,on request": None,
        "5,$Pen, 2.5 ": None,
    },
    ORDERS: {
        "1.0, 2,3 ,4.00": "1,2,3,4",
        "1,,3,2.0": "1,,3,2",
        "1,2,3,1.000": None,
        "1,2,3,2.5": None,
        ",,": None,
    },
}


@pytest.mark.parametrize("table", REPAIR_CASES, ids=lambda table: table.name)
def test_repairs_only_unambiguous_errors(spark, table):
    lines_df = spark.createDataFrame(
        archive("feed.csv", ["header", *REPAIR_CASES[table]]), SCHEMAS["user_feed"]
    )
    repaired = dict(
        repair_lines(lines_df, table).select("original_line", "line").collect()
    )
    assert repaired == {
        line: expected or line for line, expected in REPAIR_CASES[table].items()
    }


def test_reorders_swapped_columns_and_validates_against_repaired_parents(
    either, tmp_path
):
    tables = {
        "user_feed": archive("u.csv", ["Email, ID ,name", "ann@shop.test,1,Ann"]),
        "product_feed": archive("p.csv", ["id,name,price", "10,Pen,1"]),
        "order_feed": archive(
            "o.csv", ["id,product_id,user_id,quantity", "1,10,1,2", "", "2,11,1,2"]
        ),
    }
    assert collect_sorted_rows(
        deliveries.repair_feed_lines(either, write_tables(tmp_path, tables))
    ) == [
        ("orders", "o.csv", 2, "1,10,1,2", "1,1,10,2", None),
        ("orders", "o.csv", 4, "2,11,1,2", "2,1,11,2", "missing_parent"),
        ("users", "u.csv", 2, "ann@shop.test,1,Ann", "1,Ann,ann@shop.test", None),
    ]


def test_predicted_rejection_reasons_match_after_resubmitting_repaired_lines(
    spark, any_dir, tmp_path
):
    repairs = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(deliveries.repair_feed_lines(spark, any_dir))
    }
    resubmitted = {name: [] for name in ARCHIVES.values()}
    for entity, name in ARCHIVES.items():
        for file_name, line_no, line in query_duckdb_rows(
            any_dir, f"SELECT file_name, line_no, line FROM {name}"
        ):
            original, repaired, _ = repairs.get(
                (entity, file_name, line_no), (line, line, None)
            )
            assert original == line
            resubmitted[name].append((file_name, line_no, repaired))

    reason_expr = "regexp_replace(reason, '(rejected|unknown)_.*', 'missing_parent')"
    sql = f"SELECT entity, file_name, line_no, {reason_expr} FROM ({REJECTED_LINES})"
    actual_reasons = {
        row[:3]: row[3]
        for row in query_duckdb_rows(write_tables(tmp_path, resubmitted), sql)
    }
    assert all(
        predicted == actual_reasons.get(line_key)
        for line_key, (_, _, predicted) in repairs.items()
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_repair_is_idempotent(spark, sample_dir, table):
    repaired_df = repair_lines(ShopData(spark, sample_dir).archive(table), table)
    assert not repaired_df.where("line != original_line").isEmpty()
    assert (
        repair_lines(repaired_df.drop("original_line"), table)
        .where("line != original_line")
        .isEmpty()
    )
