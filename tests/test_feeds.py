"""Tests for reading CSV feeds and their archives. The malformed lines are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablegate import read_feed
from tablegate.shop.tables import ORDERS, PRODUCTS, USERS
from tablegate.sources.archives import (
    archive_files,
    field_count,
    parse_archive,
    restore_files,
)
from tests.compare import get_executed_plan, collect_sorted_rows

PRODUCT_LINES = {
    "1,plain,1.5": (1, "plain", 1.5),
    "2.0,fraction,1": (None, "fraction", 1.0),
    " 3,padded id,1": (None, "padded id", 1.0),
    "9223372036854775808,beyond 64 bits,1": (None, "beyond 64 bits", 1.0),
    "+004,signed,1e2": (4, "signed", 100.0),
    "5,,1": (5, None, 1.0),
    '6,"",1': (6, None, 1.0),
    "7, ,1": (7, " ", 1.0),
    "8,infinite,Inf": (8, "infinite", math.inf),
    "9,short": (9, "short", None),
    "10,long,4,50": (10, "long", 4.0),
    '11,"a,b", 2.5 ': (11, "a,b", 2.5),
    '12,"say ""hi""",1': (12, '"say ""hi"""', 1.0),
    '13,"say \\"hi\\"",1': (13, 'say "hi"', 1.0),
    "14,currency,$4.50": (14, "currency", None),
    "15,suffix,4f": (15, "suffix", None),
    "id,name,price": (None, "name", None),
    ",,": (None, None, None),
}


@pytest.fixture
def product_file(tmp_path) -> str:
    path = tmp_path / "products.csv"
    path.write_text("\n".join(["any,thing,at all", "", " \t", *PRODUCT_LINES]))
    return str(path)


def test_malformed_field_becomes_null_without_affecting_other_fields(
    spark, product_file
):
    rows = collect_sorted_rows(read_feed(spark, PRODUCTS, product_file))
    assert len(rows) == len(PRODUCT_LINES)
    assert set(rows) == set(PRODUCT_LINES.values())


def test_parsed_archive_matches_source_files(spark, product_file):
    parsed_df = parse_archive(archive_files(spark, product_file), PRODUCTS)
    assert {
        row.line: (row.id, row.name, row.price) for row in parsed_df.collect()
    } == PRODUCT_LINES


def test_restored_files_yield_same_rows_as_originals(spark, product_file, tmp_path):
    restored_dir = str(tmp_path / "restored")
    restore_files(
        archive_files(spark, product_file).repartition(5), restored_dir, head_lines=4
    )
    assert collect_sorted_rows(
        read_feed(spark, PRODUCTS, restored_dir)
    ) == collect_sorted_rows(read_feed(spark, PRODUCTS, product_file))


def test_restored_file_preserves_original_header(spark, product_file, tmp_path):
    restore_files(
        archive_files(spark, product_file).repartition(5), str(tmp_path / "restored")
    )
    (restored_file,) = [
        path for path in tmp_path.glob("restored/*/part-*") if path.stat().st_size
    ]
    assert restored_file.read_text() == (tmp_path / "products.csv").read_text() + "\n"


def test_read_feed_splits_large_files_and_skips_one_header_per_file(either, tmp_path):
    for file_index, line_count in enumerate([500, *[2] * 30]):
        (tmp_path / f"{file_index}.csv").write_text(
            "".join(f"{file_index},{i},1,1\n" for i in range(line_count))
        )
    either.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    either.conf.set("spark.sql.files.openCostInBytes", "1")
    either.conf.set("spark.sql.files.maxPartitionNum", "2")
    orders_df = read_feed(either, ORDERS, str(tmp_path))
    assert orders_df.agg(F.count("*"), F.min("user_id")).first() == (499 + 30, 1)
    assert (
        orders_df.where("id = 0").select(F.spark_partition_id()).distinct().count() > 3
    )
    assert "Exchange" not in get_executed_plan(orders_df)


def test_line_numbers_are_preserved_across_file_splits(either, tmp_path):
    for name, line_count in (("long", 400), ("short", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, line_count + 1))
        )
    either.conf.set("spark.sql.files.maxPartitionBytes", "500")
    either.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = archive_files(either, str(tmp_path)).collect()
    assert len(lines) == 403
    assert all(
        row.line == f"{row.file_name.rpartition('/')[2]} {row.line_no}" for row in lines
    )


def test_fields_are_mapped_by_position_regardless_of_header(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(
        b"\xef\xbb\xbfquantity,product_id,user_id,id\r\n1,2,3,4\r\n5,6,7,2147483648\r\n"
    )
    assert collect_sorted_rows(read_feed(spark, ORDERS, str(path))) == [
        (1, 2, 3, 4),
        (5, 6, 7, None),
    ]


def test_read_feed_forwards_reader_options(spark, tmp_path):
    path = tmp_path / "users.csv"
    path.write_bytes("1;Zoë;ann@shop.test\n".encode("latin-1"))
    users_df = read_feed(
        spark, USERS, [str(path)], sep=";", header="false", encoding="ISO-8859-1"
    )
    assert collect_sorted_rows(users_df) == [(1, "Zoë", "ann@shop.test")]


def test_field_count_handles_empty_fields_and_quoted_commas(spark):
    expected_counts = {"a": 1, "a,": 2, ",,": 3, "a,b,c,": 4, ",,,,,,": 4}
    expected_counts |= {
        '"a,b"': 1,
        '"a,b",': 2,
        '"a,b",,""': 3,
        '"a",b,c,': 4,
        '"a",,,,,,': 4,
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in expected_counts], "line string"
    )
    assert (
        dict(lines_df.select("line", field_count(F.col("line"), 3)).collect())
        == expected_counts
    )
