"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections import Counter
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.plans.dataset import SCHEMAS
from tablegate.shop.tables import TABLES


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the shop's Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return as_tuples(query_duckdb(data_dir, sql))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_tables(target) -> dict[str, list[tuple]]:
    """Collect the sorted rows of each shop table from a warehouse or database."""
    return {
        table.name: collect_sorted_rows(target.read(table.name)) for table in TABLES
    }


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, as_tuples(table)))
        for table in (df.toArrow(), expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_approx_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"extra: {extra[:5]}, lacking: {missing[:5]}"
    for row, expected_row in zip(extra, missing, strict=True):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_row


def _to_hashable(row: tuple) -> tuple:
    def normalise_value(value):
        is_nan = isinstance(value, float) and math.isnan(value)
        return repr(value) if is_nan or isinstance(value, (list, dict)) else value

    return tuple(map(normalise_value, row))


def _approx_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_subtrees(plan: str, node: str) -> list[str]:
    """Return the subtree below each line of a plan string that contains ``node``."""

    def get_depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    def get_subtree(root: str, *remaining_lines: str) -> str:
        return "\n".join(
            takewhile(lambda line: get_depth(line) > get_depth(root), remaining_lines)
        )

    lines = plan.splitlines()
    return [get_subtree(*lines[i:]) for i, line in enumerate(lines) if node in line]
